"""SentencePiece encoding and decoding with a BPE model, by suffix-array matching.

A batch's distinct words are laid out as one text and its suffixes are sorted. Every
piece of the vocabulary is looked up in them by binary search, which gives all places
where it occurs. Each occurrence is an edge from where it starts to where it ends. The
edges are taken by end position and relaxed: a place is reached by the one edge whose
piece can follow the last piece on the way to its start.

Two pieces can follow each other if merging their characters by the model's scores ends
in just these two. Merges depend on their surroundings only through such neighbours, so
the path found is the encoding that the merges of the whole word would give.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from learnlytics.llm.batches import id_and_text, text_slices
from learnlytics.sources.tables import read_table

SPACE_MARK = "▁"
NORMAL, BYTE = 1, 6  # types of pieces in a model file
# No piece goes on from another character to a space, so words are encoded by themselves.
WORD = re.compile(rb" +[^ ]*|[^ ]+")
BREAK = b"\xff"  # between words; no UTF-8 text holds it
SLICE_BYTES = 4 << 20


class PieceModel:
    """The pieces of a SentencePiece BPE model file that falls back to bytes."""

    def __init__(self, model_file: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        normal = model.normalizer_spec
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback
                or normal.precompiled_charsmap or normal.remove_extra_whitespaces):
            raise ValueError(f"{model_file} is not a BPE model with byte fallback and plain normalisation")
        self.prefix = b" " if normal.add_dummy_prefix else b""
        self.text = [piece.piece.replace(SPACE_MARK, " ").encode() if piece.type == NORMAL else
                     bytes([int(piece.piece[3:5], 16)]) if piece.type == BYTE else b"" for piece in model.pieces]
        self.score = {self.text[i]: piece.score for i, piece in enumerate(model.pieces) if piece.type == NORMAL}
        if any(b" " in text.lstrip(b" ") for text in self.score):
            raise ValueError(f"{model_file} has pieces over several words")
        self.first_byte = next(i for i, piece in enumerate(model.pieces) if piece.type == BYTE)
        ids = np.array([i for i, piece in enumerate(model.pieces) if piece.type == NORMAL])
        self.ids = ids[np.argsort([len(self.text[i]) for i in ids], kind="stable")]
        self.other = len(model.pieces)  # stands for a character that is no piece
        self.pairs, self.fits = np.zeros(0, np.int64), np.zeros(0, bool)

    def merge(self, text: bytes) -> list[bytes]:
        """The pieces of a short text: join the neighbours that form the best piece, the
        first of equal ones, until none do."""
        parts = [char.encode() for char in text.decode()]
        while True:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            if not scores or max(scores) == -np.inf:
                return parts
            at = scores.index(max(scores))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def can_follow(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether each piece can stand right behind the other; answers are remembered."""
        codes, place = np.unique(before * (self.other + 1) + after, return_inverse=True)
        at = np.minimum(np.searchsorted(self.pairs, codes), max(len(self.pairs) - 1, 0))
        new = codes[self.pairs[at] != codes] if len(self.pairs) else codes
        if len(new):
            fits = []
            for a, b in zip(*(part.tolist() for part in np.divmod(new, self.other + 1))):
                fits.append(self.other in (a, b) or self.merge(self.text[a] + self.text[b]) == [self.text[a], self.text[b]])
            order = np.argsort(np.concatenate((self.pairs, new)), kind="stable")
            self.pairs = np.concatenate((self.pairs, new))[order]
            self.fits = np.concatenate((self.fits, np.array(fits, bool)))[order]
            at = np.searchsorted(self.pairs, codes)
        return self.fits[at][place]


@functools.lru_cache(maxsize=2)
def load_model(model_file: str) -> PieceModel:
    return PieceModel(model_file)


def occurrences(model: PieceModel, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and id of every occurrence of every piece, from the sorted suffixes.

    Suffixes are sorted by their first eight bytes; what a longer piece has beyond them
    is compared at each place in its range.
    """
    padded = np.append(text, np.zeros(8 + max(map(len, model.text)), np.uint8))
    heads = np.zeros(len(text), np.uint64)
    for i in range(8):
        heads = (heads << np.uint64(8)) | padded[i:i + len(text)]
    suffixes = np.argsort(heads)
    heads = heads[suffixes]
    pieces = [model.text[i] for i in model.ids]
    low = np.array([int.from_bytes(p[:8].ljust(8, b"\0"), "big") for p in pieces], np.uint64)
    high = np.array([int.from_bytes(p[:8].ljust(8, b"\xff"), "big") for p in pieces], np.uint64)
    first, last = np.searchsorted(heads, low), np.searchsorted(heads, high, "right")
    counts = last - first
    ids = np.repeat(model.ids, counts)
    starts = suffixes[np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)]
    sizes = np.repeat([len(p) for p in pieces], counts)
    right = np.ones(len(starts), bool)
    done = np.cumsum(counts)
    for piece, begin, end in zip(pieces, done - counts, done):
        if len(piece) > 8 and end > begin:
            tail = np.frombuffer(piece[8:], np.uint8)
            right[begin:end] = (padded[starts[begin:end, None] + 8 + np.arange(len(tail))] == tail).all(axis=1)
    return starts[right], (starts + sizes)[right], ids[right]


def encode_words(model: PieceModel, words: list[bytes]) -> list[bytes]:
    """The ids of each distinct word, as little-endian 32-bit numbers."""
    if not words:
        return []
    text = np.frombuffer(BREAK.join(words) + BREAK, np.uint8)
    sizes = np.array([len(word) for word in words])
    begins = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    starts, ends, ids = occurrences(model, text)
    # Characters that are no piece get an edge of their own.
    chars = np.flatnonzero((text & 0xC0) != 0x80)
    chars, after = chars[:-1], chars[1:]
    single = np.zeros(len(text), bool)
    width = np.zeros(len(text) + 1, np.int64)
    width[chars] = after - chars
    single[starts[ends - starts == width[starts]]] = True
    lone = ~single[chars] & (text[chars] != 0xFF)
    starts, ends = np.append(starts, chars[lone]), np.append(ends, after[lone])
    ids = np.append(ids, np.full(lone.sum(), model.other))

    word_of = np.repeat(np.arange(len(words)), sizes + 1)
    depth = ends - begins[word_of[starts]]
    order = np.argsort(depth, kind="stable")
    starts, ends, ids, depth = starts[order], ends[order], ids[order], depth[order]
    piece, origin = np.full(len(text) + 1, -1), np.full(len(text) + 1, -1)
    start_mark = -2
    piece[begins] = start_mark
    steps = np.flatnonzero(np.diff(depth, prepend=-1))
    for a, b in zip(steps, np.append(steps[1:], len(depth))):
        before = piece[starts[a:b]]
        fits = before == start_mark
        known = np.flatnonzero(before >= 0)
        fits[known] = model.can_follow(before[known], ids[a:b][known])
        piece[ends[a:b][fits]] = ids[a:b][fits]
        origin[ends[a:b][fits]] = starts[a:b][fits]

    # Walk back from the end of every word at once.
    found_at, found = [], []
    at = (begins + sizes)[sizes > 0]
    while len(at):
        found_at.append(origin[at])
        found.append(piece[at])
        at = origin[at]
        at = at[piece[at] != start_mark]
    found_at, found = np.concatenate(found_at), np.concatenate(found)
    order = np.argsort(found_at)
    found_at, found = found_at[order], found[order]
    other = found == model.other
    repeats = np.where(other, width[found_at], 1)
    offsets = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    at, found, other = np.repeat(found_at, repeats), np.repeat(found, repeats), np.repeat(other, repeats)
    found = np.where(other, model.first_byte + text[at + offsets].astype(np.int64), found).astype("<i4")
    bounds = np.searchsorted(at, np.append(begins, len(text))).tolist()
    return [found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


def encode(model: PieceModel, texts: list[bytes]) -> list[bytes]:
    """The ids of each UTF-8 text, as little-endian 32-bit numbers."""
    split = [WORD.findall(model.prefix + text.replace(SPACE_MARK.encode(), b" ")) if text else [] for text in texts]
    distinct = list(set().union(*split))
    ids = dict(zip(distinct, encode_words(model, distinct)))
    return [b"".join(map(ids.__getitem__, words)) for words in split]


def decode(model: PieceModel, ids: np.ndarray) -> str:
    """The text of a sequence of ids."""
    return b"".join(map(model.text.__getitem__, ids.tolist())).removeprefix(model.prefix).decode(errors="replace")


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, ``ids``, and ``restored``: whether decoding them gives the text again.

    A null or empty text has no ids. A text with the space mark itself comes back with a
    space in its place, which counts as not restored. Repeated rows are encoded alike.
    """
    source = id_and_text(docs, id_col, text_col)
    id_type = source.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_file)
        for batch in text_slices(batches, limit=SLICE_BYTES):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            found = [np.frombuffer(ids, "<i4") for ids in encode(model, [text.encode() for text in texts])]
            offsets = np.concatenate(([0], np.cumsum([len(ids) for ids in found]))).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found))),
                "restored": [decode(model, ids) == text for ids, text in zip(found, texts)]})

    return source.mapInArrow(run, f"doc_id {id_type}, ids array<int>, restored boolean")


def run_piece_encoding(spark: SparkSession, source: str) -> DataFrame:
    """All documents as piece ids."""
    return encode_texts(read_table(spark, source, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
