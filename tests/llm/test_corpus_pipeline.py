"""The corpus pipeline on small documents that the tests make up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from learnlytics.llm.suffix_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, doc string, kept string"
WORDS = [a + b for a in ("lo", "mi", "ta", "re", "su", "né") for b in ("ran", "del", "fix", "gom", "pet", "a", "日")]


def prose(seed: int, words: int) -> str:
    source = random.Random(seed)
    return " ".join(source.choices(WORDS, k=words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    passage = prose(1000, 60)
    found = {i: prose(i, 150) for i in range(40)} | {40: None, 41: "", 42: "short", 44: prose(44, 500_000)}
    return found | {7: found[6].replace(" ", "  "), 8: prose(80, 60) + passage + prose(81, 60), 9: prose(90, 70) + passage}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", "web", len(text or ""), "r", "d", "k") for i, text in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3).checkpoint()


def test_stages_keep_the_columns_and_clean_documents(spark, texts, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    held = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        held = stage(spark, held, str(tmp_path)).checkpoint()
        assert held.schema.names == docs.schema.names, name
        assert all(row.n_chars == len(row.text or "") for row in held.collect())
    kept = {row.doc_id: row.text for row in held.collect()}
    assert len(kept) == held.count() and not {40, 41, 42} & kept.keys()
    assert len({6, 7} & kept.keys()) == 1 and {8, 9, 44} <= kept.keys()
    assert prose(1000, 60)[20:-20] not in kept[8] + kept[9]
    assert all(kept[i] == texts[i] for i in kept if i not in (6, 7, 8, 9))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed.select("doc_id").collect()} == kept.keys()


def test_every_stage_takes_an_empty_table(spark, docs, tmp_path):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0, name


def test_passages_go_in_whole_characters_and_other_texts_stay(spark):
    shared = "日本語" * 40
    rows = [(1, "é�" + shared + "ü"), (2, "ñ" + shared), (3, "x � y"), (4, None), (5, "ab" + shared.encode()[1:].decode("utf-8", "ignore"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stage = dict(corpus_pipeline.STAGES)["suffix_dedup"]
    found = {row.doc_id: row.text for row in stage(spark, docs, "").collect()}
    assert found == {1: "é�ü", 2: "ñ", 3: "x � y", 4: None, 5: "ab"}
    exact = {row.doc.doc_id: bytes(row.kept) for row in remove_repeated_passages(docs.where("doc_id < 3"), length=100).collect()}
    assert exact == {1: "é�ü".encode(), 2: "ñ".encode()}
