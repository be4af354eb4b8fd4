"""Token files give back exactly what was written, in order."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tally.llm.files import write_blocks
from tally.llm.token_files import document_tokens, read_blocks, read_tokens, write_block, write_tokens


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("most", [1, 5, 300, 70_000, 20_000_000])
def test_blocks_round_trip(most):
    rng = np.random.default_rng(most)
    content, want = b"", []
    for size in (0, 1, 3, 4, 5000):
        ids = rng.integers(0, most, size).astype("<u4")
        lengths = np.array([size // 3, size - size // 3])
        content += write_block(np.array([7, 9]), lengths, ids)
        want.append((lengths.tolist(), ids.tolist()))
    assert [(n.tolist(), ids.tolist()) for _, n, ids in read_blocks(content)] == want


def test_every_document_in_order(spark, medium):
    library, start = Tokenizer.from_file(path()), 0
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in document_tokens(spark, medium, path()).collect()}
    for r in spark.read.parquet(f"{medium}/documents.parquet").orderBy("doc_id").collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert found.pop(r.doc_id) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found


def test_odd_rows(spark, scratch_dir):
    rows = [(3, None), (3, None), (None, "no id"), (1, ""), (2, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as start")
    write_tokens(docs, path(), f"{scratch_dir}/a", 2)
    found = read_tokens(spark, f"{scratch_dir}/a").orderBy("part", "start").collect()
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 3]
    assert [len(r.tokens) // 4 for r in found] == [3, 1, 3, 1, 1]
    write_tokens(docs.limit(0), path(), f"{scratch_dir}/b", 2)
    assert read_tokens(spark, f"{scratch_dir}/b").count() == 0


def test_files_of_few_blocks_keep_the_order(spark, scratch_dir):
    blocks = [write_block(np.array([i]), np.array([1]), np.array([i], "<u4")) for i in range(9)]
    write_blocks(spark.createDataFrame([(bytes(b),) for b in blocks], "block binary").coalesce(1), "block", f"{scratch_dir}/a", 2)
    found = read_tokens(spark, f"{scratch_dir}/a").orderBy("part", "start").collect()
    assert [r.doc_id for r in found] == list(range(9)) and len({r.part for r in found}) == 5
