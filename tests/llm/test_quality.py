"""Counts of the quality rules against plain Python, and verdicts on made-up documents."""

import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from tally.llm.quality import assess, clean_lines, document_quality, keep_clean

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    found = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
    repeated = {j for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for j in range(i, i + 8)}
    return {
        "n_words": len(found),
        "word_chars": sum(map(len, found)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(found) < 20 or 100 * len(repeated) > 30 * len(found),
    }


ODD = ["", None, " ", "\n", "a\n\na\na ", "é ü x\n", "x " * 30, "\n".join(["one two three"] * 9), "a|b|c > d", "last\n"]


def test_counts_match_plain_python(medium):
    texts = pq.read_table(f"{medium}/documents.parquet").column("text").to_pylist()[:400] + ODD
    for sliced in (pa.array(texts, pa.string()), pa.array(["x y", *texts], pa.string()).slice(1)):
        got = assess(sliced)
        for i, text in enumerate(texts):
            want = counted(text)
            assert {name: got[name][i].as_py() for name in want} == want


def test_failed_lines_go_and_documents_that_lose_too_much_are_rejected(spark):
    prose = " ".join(f"word{i}" for i in range(30)) + "."
    rows = [
        (1, f"Home | News | Sport | About\n{prose}\nAccept all cookies to go on", "x"),
        (2, f"{'Home | News | ' * 20}\nword one two", "x"),
        (3, " ".join(f"loud{i}!!" for i in range(40)), "x"),
        (4, None, "x"),
        (5, prose, None),
        (5, prose, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Kept string")
    result = clean_lines(docs).orderBy("doc_id").collect()
    assert [r.kept for r in result] == [True, False, False, False, True, True]
    assert result[0].text == prose
    assert keep_clean(docs.drop("Kept")).count() == 3
    assert clean_lines(docs.limit(0)).count() == 0


def test_a_long_line_that_names_a_phrase_once_stays():
    prose = " ".join(f"word{i}" for i in range(300))
    texts = [f"{prose} the privacy policy of the town {prose[::-1]}", f"{prose}\nRead our Privacy Policy and Terms of Use"]
    found = assess(pa.array(texts))
    assert found["text"].to_pylist() == [texts[0], prose]
    assert found["kept"].to_pylist() == [True, True]


def test_every_document_gets_a_row(spark, odd):
    assert document_quality(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
