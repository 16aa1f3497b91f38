"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept, and its result is written and read again, so
a failure repeats one stage only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.line_dedup import remove_repeated_lines
from learnlytics.llm.packing import default_tokenizer, pack_documents
from learnlytics.llm.quality import keep_good
from learnlytics.llm.simhash import keep_one_of_each
from learnlytics.llm.suffix_dedup import remove_repeated_passages
from learnlytics.session import scratch_path
from learnlytics.sources.tables import read_table

PASSAGE_BYTES = 250  # fifty words of four letters


def with_new_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the documents, with the length of the changed text where it is one."""
    length = F.length("text").cast("long")
    return docs.select(*[length.alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike their language."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of three lines that an earlier document has."""
    return with_new_text(remove_repeated_lines(docs).select("doc.*"), docs.columns)


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of some fifty words or more that occur elsewhere byte for byte, and
    with them the characters that a cut divides. A null text stays null."""
    found = remove_repeated_passages(docs, length=PASSAGE_BYTES, whole_characters=True)
    text = F.when(~F.col("no_text"), F.col("kept").cast("string"))
    return with_new_text(found.select("doc.*", text.alias("text")), docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of a fixed length."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("suffix_dedup", suffix_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
