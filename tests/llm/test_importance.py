"""Importance resampling against a plain computation over small texts that the test makes up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from learnlytics.llm import importance

SCHEMA = "doc_id long, text string, key string, rank int"


def features(text: str | None, longest: int) -> tuple[list[int], int]:
    lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % importance.BUCKETS for run in runs], len(words)


def made_up_texts() -> list[str | None]:
    source = random.Random(4)
    words = ["Alpha", "beta", "Ärger", "été", "delta9", "{x}", "日本", "a-b", "the", "of"]
    return [None, "", "!!!", *[" ".join(source.choices(words, k=source.randint(1, 60))) for _ in range(300)], "beta " * 9000]


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_matches_plain_computation(spark, longest):
    texts, target = made_up_texts(), ["the beta of delta9", None, "été the the"]
    docs = spark.createDataFrame([(i, text, "k", 0) for i, text in enumerate(texts)], SCHEMA).repartition(5)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    found = {row.doc_id: row for row in importance.resample(docs, wanted, longest=longest).collect()}

    runs = [features(text, longest) for text in texts]
    s, t = Counter(b for held, _ in runs for b in held), Counter(b for text in target for b in features(text, longest)[0])
    n_s, n_t = s.total(), t.total()

    def gain(b: int) -> int:
        return math.floor(1000 * math.log((t[b] + 1) * (n_s + 10000) / ((s[b] + 1) * (n_t + 10000))))
    scores = {}
    for i, (held, _) in enumerate(runs):
        weight = sum(map(gain, held)) // len(held) if held else 0
        share = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        scores[i] = weight + math.floor(-1000 * math.log(-math.log(share)))
        assert (found[i].n_features, found[i].weight, found[i].score) == (len(held), weight, scores[i])
    able = sorted((i for i, (_, n) in enumerate(runs) if n >= 20), key=lambda i: (-scores[i], i))
    drawn = able[:len(able) // 10]
    assert len(drawn) > 10
    assert {i: row.rank for i, row in found.items() if row.rank} == {i: place for place, i in enumerate(drawn, 1)}


def test_repeated_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two " * 15, "k", 0)] * 200, SCHEMA).repartition(4)
    none = spark.createDataFrame([], SCHEMA)
    assert sorted(r.rank for r in importance.resample(docs, none).collect() if r.rank) == list(range(1, 21))
    assert importance.resample(none, docs).count() == 0


def test_every_position_is_found(spark):
    values = random.Random(1).choices(range(50), k=400)
    rows = (spark.createDataFrame([(v if v else None, i) for i, v in enumerate(values)], "v long, i long")
            .select(F.struct("v", "i").alias("key")).checkpoint())
    order = sorted((v, i) for i, v in enumerate(values))
    for position in (1, 2, 199, 400):
        key = importance.select_key(rows, position, pivots=3)
        assert (key.v or 0, key.i) == order[position - 1]
    with pytest.raises(ValueError):
        importance.select_key(rows, 401)
