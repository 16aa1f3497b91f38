"""Packing: documents as token sequences of a fixed length with little padding.

Every text becomes token ids with an end id behind them. Long documents are cut
into full sequences; the rests are placed by first-fit decreasing, which takes the
longest piece first and puts it into the first sequence with room. A tournament
tree over the sequences' free room finds that sequence in logarithmic time. The
pieces are dealt at random into groups of about ``group_pieces``; each group is
packed by itself, so the work spreads over the cluster and no task grows with the
corpus. A group leaves about one sequence partly filled.
"""

from __future__ import annotations

import functools
import json
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.batches import id_and_text, text_slices
from learnlytics.session import shared_dir
from learnlytics.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_PIECES = 2048

# How byte-level BPE vocabularies split a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the others for U+0100 onwards."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def load_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE vocabulary file of the ``tokenizers`` library;
    it gives the same ids several times faster."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level vocabulary")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    alphabet = byte_level_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Each document's token ids, cut into pieces of at most ``sequence_tokens``.

    Returns doc_id, start, length, ids_crc32 (of the ids as little-endian unsigned
    32-bit numbers), doc_tokens and, if asked for, the ids. A null or empty text is
    one piece with the end id alone; a repeated row gives its pieces again.
    """
    source = id_and_text(docs, id_col, text_col)
    id_type = source.schema["doc_id"].dataType.simpleString()
    ids_field = ", ids array<int>" if with_ids else ""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_file)
        for batch in text_slices(batches):
            rows, pieces, starts, totals = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"),
                                np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), sequence_tokens):
                    rows.append(row)
                    pieces.append(ids[start:start + sequence_tokens])
                    starts.append(start)
                    totals.append(len(ids))
            lengths = np.array([len(p) for p in pieces], np.int64)
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths),
                "ids_crc32": pa.array([zlib.crc32(p) for p in pieces], pa.int64()),
                "doc_tokens": pa.array(totals, pa.int64())}
            if with_ids:
                offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(np.concatenate(pieces).astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    return source.mapInArrow(cut, f"doc_id {id_type}, start long, length long, ids_crc32 long, "
                                  f"doc_tokens long{ids_field}")


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every item, longest items placed first, each
    into the first bin with room.

    The tournament tree's leaves hold the free room of the bins and each inner node
    the larger of its two children, so the way down to the first fit is one
    comparison a level.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place pieces (with a ``length`` of 1 to ``sequence_tokens``) into sequences.

    Adds ``sequence_id`` and ``offset``, the piece's first position there; offsets
    have no gaps. All other columns pass through. ``pieces`` is counted and then
    read again, so it should be a written table. No pieces give no sequences.
    """
    if {"sequence_id", "offset", "packing_group"} & set(pieces.columns):
        raise ValueError("pieces already have a column that packing adds")
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    names = [c for c in ("doc_id", "start", "ids_crc32") if c in pieces.columns] or pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def place(table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), sequence_tokens)
        group = table.column("packing_group")[0].as_py()
        return (table.drop_columns(["packing_group"])
                .append_column("sequence_id", pa.array((group << 32) + bins))
                .append_column("offset", pa.array(offsets)))

    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64(*names), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   sequence_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES,
                   with_ids: bool = True) -> DataFrame:
    """Tokenise documents and pack them into sequences: one row per piece, with its ids."""
    shared_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_file, id_col, text_col, sequence_tokens, with_ids)
    return pack(pieces.checkpoint(), sequence_tokens, group_pieces)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def run_sequence_packing(spark: SparkSession, source: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece lies and
    a checksum of its ids, without the ids themselves."""
    return pack_documents(read_table(spark, source, "documents"), default_tokenizer(), with_ids=False)
