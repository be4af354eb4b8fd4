"""Spans of personal data against the plain patterns, and terms that stand for one person. All data here are made up."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tally.llm.private_data import base_spans, document_private_data, luhn, sanitise, without_private_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = {
        "email": lambda m: True,
        "ip": lambda m: all(int(x) <= 255 for x in m[0].split(".")),
        "card": lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m)),
        "phone": lambda m: 8 <= len(digits(m)) <= 15,
    }
    return {k: [m.span() for m in re.finditer(p, text) if checks[k](m)] for k, p in PLAIN.items()}


@settings(max_examples=800, deadline=None)
@given(st.text(alphabet="aZ01259.@+-% ()é\n", max_size=60))
def test_spans_match_the_plain_patterns(text):
    assert base_spans(text) == plain(text)


def test_check_digit():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_every_document(spark, medium):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    for r in document_private_data(spark, medium).collect():
        want = plain(texts.pop(r.doc_id))
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(spans) for spans in want.values()]
        base = ",".join(f"{kind}:{a}:{b}" for kind, spans in want.items() for a, b in spans)
        assert r.spans.startswith(base)
    assert not texts


def test_telling_terms_go(spark):
    rows = [(i, f"note {i} about the patient Zyxwv room r{i} mail jo.do@example.org from day{i} on ward w{i}", "x") for i in range(12)]
    rows += [(100 + i, f"the patient in room r{i} had note {i} about mail from ward w{i}", None) for i in range(200)]
    rows += [(500, "é Zyxwv again", None), (501, None, None), (501, "", None), (502, "call +1 (499) 555-6503 now", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in sanitise(docs.drop("spans")).collect()}
    assert found[3].n_term == 1 and "Zyxwv" not in found[3].text and "patient" in found[3].text
    assert found[500].spans == "term:2:7"
    assert found[502].text == "call [PHONE] now"
    assert found[100].spans == "" and found[501].n_term == 0
    kept = without_private_data(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows)
    assert {r.spans for r in kept.collect()} == {"x", None}
    assert sanitise(docs.limit(0)).count() == 0


def test_names_in_a_fixed_signature_go(spark):
    # Made-up names and addresses: one address in many texts, and one domain with another address in every text.
    rows = [(i, f"report {i} on topic{i} Contact Zyxwv jo@example.org for details") for i in range(12)]
    rows += [(100 + i, f"report {i} on matter{i} Contact Qwert desk{i}@example.com for details") for i in range(12)]
    rows += [(200 + i, f"report {i} has details for you and a contact") for i in range(200)]
    rows += [(500 + i, "Contact Asdfg al@example.net for details") for i in range(12)]
    found = {r.doc_id: r for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "Zyxwv" not in found[3].text and "Qwert" not in found[103].text
    assert found[3].n_term == found[103].n_term == 1
    assert found[203].n_term == found[503].n_term == 0
