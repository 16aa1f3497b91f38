"""Token files: round trips of small texts that the tests make up, and the number lists in them."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from learnlytics.llm import token_files
from learnlytics.llm.elias_fano import EliasFano, encode
from learnlytics.llm.packing import default_tokenizer


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**64 - 1)), max_size=1500))
def test_sorted_numbers_are_read_back_one_by_one(values):
    values = np.sort(np.array(values, np.uint64))
    stored = encode(values) + encode(values[:3])
    found = EliasFano(np.frombuffer(stored, np.uint8))
    assert np.array_equal(found[np.arange(len(values))[::-1]], values[::-1])
    assert np.array_equal(EliasFano(np.frombuffer(stored, np.uint8), found.end)[np.arange(len(values[:3]))], values[:3])


def test_sorted_numbers_take_little_room():
    assert len(encode(np.arange(100_000, dtype=np.uint64) * np.uint64(600))) < 100_000 * 12 / 8


@pytest.mark.parametrize("part_bytes", [1 << 27, 700])
def test_documents_come_back_in_order(spark, tmp_path, part_bytes):
    texts = {7: "a b\n\nc", -3: "", 5: None, 2**62: "é日本 " * 50, 8: "x" * 3000, 9: "<|endoftext|> text"}
    rows = [(i, text, "n") for i, text in texts.items()] + [(None, "no id", "n"), (None, None, "n")] + [(6, "copy", "n")] * 60
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(7)
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(docs, folder, default_tokenizer(), part_bytes=part_bytes)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda row: row.start)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    encoded = [(i, tokenizer.encode(text or "", add_special_tokens=False).ids + [2]) for i, text, _ in rows]

    def order(item):
        return item[0] is not None, item[0] or 0, item[1]
    assert sorted(((row.doc_id, row.ids) for row in found), key=order) == sorted(encoded, key=order)
    assert [row.doc_id for row in found] == [i for i, _ in sorted(encoded, key=order)]
    assert [row.start for row in found] == [sum(row.n_tokens for row in found[:i]) for i in range(len(found))]
    assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes()) for row in found)
    parts = spark.read.parquet(f"{folder}/parts").orderBy("start").collect()
    assert len(parts) == 1 if part_bytes > 700 else len(parts) > 3
    part = token_files.TokenPart.open(f"{folder}/{parts[-1].part}", parts[-1].id_type, parts[-1].first_id)
    assert part.tokens_of(parts[-1].documents - 1).tolist() == dict(encoded)[2**62]


def test_no_documents_and_text_ids(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, str(tmp_path / "none"), default_tokenizer())
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    with pytest.raises(ValueError, match="integers"):
        token_files.write_token_files(docs.selectExpr("'a' AS doc_id", "text"), str(tmp_path / "b"), default_tokenizer())
