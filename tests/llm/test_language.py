"""Language identification on held-out documents and odd texts."""

import numpy as np

from tally.llm.language import _tables, document_languages, identify, keep_identified, train


def test_held_out_accuracy(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang", "n_chars")
    rows = document_languages(spark, medium).join(docs, "doc_id").where("held_out and n_chars >= 40").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def escape_chance(text, context, symbol, size, min_seen):
    """The chance of ``symbol`` after ``context`` by the definition, from all places in ``text``."""
    if context is None:
        return 1 / size

    def shorter(other):
        return escape_chance(text, context[1:] if context else None, other, size, min_seen)

    after = [text[i] for i in range(3, len(text)) if text[i - len(context) : i] == context]
    kinds = len(set(after)) if len(set(after)) < size else 0
    if len(after) < min_seen:
        return shorter(symbol)
    escape = kinds / (len(after) + kinds)
    if symbol in after:
        return (1 - escape) * after.count(symbol) / len(after)
    return escape * shorter(symbol) / sum(shorter(x) for x in range(size) if x not in after)


def test_code_lengths_follow_the_definition():
    rng = np.random.default_rng(1)
    texts = [rng.choice(5, 300, p=p).tolist() for p in ([0.5, 0.3, 0.1, 0.1, 0], [0.1, 0.1, 0.2, 0.2, 0.4])]
    cells = [np.array([int("".join(map(str, text[i - 3 : i + 1])), 5) for i in range(3, 300)]) for text in texts]
    found = [np.unique(cell, return_counts=True) for cell in cells]
    rows, bits = _tables([cell for cell, _ in found], [n for _, n in found], 5, 3)
    assert np.allclose(np.exp2(-bits).sum(1), 1, atol=1e-5)
    for language, text in enumerate(texts):
        for context in range(0, 125, 7):
            digits = [context // 25, context // 5 % 5, context % 5]
            for symbol in range(5):
                chance = escape_chance(text, digits, symbol, 5, 3)
                assert np.isclose(bits[rows[context], symbol, language], -np.log2(chance), atol=1e-4)


def test_odd_texts(spark):
    rows = [(1, "the cat sat on the mat", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "12 !?", None)]
    docs = spark.createDataFrame([*rows, (5, "", "de"), (1, "the cat sat on the mat", "en"), (6, "żźć", None)], "doc_id long, text string, lang string")
    model = train(docs)
    assert model.languages == ["de", "en"]
    found = {r.doc_id: r for r in identify(docs, model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "de", "und", "und", "und"]
    assert found[6].lang_pred != "und"
    assert {r.doc_id for r in keep_identified(docs).collect()} >= {1, 2}
    nothing = docs.limit(0)
    assert identify(docs, train(nothing)).where("lang_pred != 'und'").count() == 0
    assert keep_identified(nothing).count() == 0
