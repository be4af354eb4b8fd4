"""Subword ids and decoded texts against the tokenizers library itself."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tally.llm.bpe import decoder, document_round_trip, encoder, read_definition

ODD = [
    None, "", " ", "\n\n a  b\t c ", "Don't STOP 123 l'été!?", "x" * 3000, "é" * 700 + " é ́a", "a\x1cb \x1d c",
    "<|endoftext|> is <|startoftext|>special", "<| not |>", " non breaking　", "日本語 テキスト ١٢٣ ½ ǅ İ", "a" * 900 + "\n" + "b" * 900, "🙂👍🏽 ok",
    "ΟΔΟΣ ΑΣ. ςΣ", "a\u058b \u058bb 1\u0558", "\u088f\ua7cb x\u1c89y",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(spark, medium, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    texts = [r.text for r in spark.read.parquet(f"{medium}/documents.parquet").select("text").collect()] + ODD
    own = encoder(read_definition(path))
    found = own.encode(pa.array(texts, pa.string()))
    for text, ids in zip(texts, found, strict=True):
        ids = np.frombuffer(ids, "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids, text
        assert decoder(read_definition(path))(ids) == library.decode(ids, skip_special_tokens=False)


def test_digests_of_every_document(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = document_round_trip(spark, odd, path).collect()
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows[:200]:
        ids = library.encode(docs[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
