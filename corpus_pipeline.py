"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes ``(spark, docs, sf_dir)``, with all documents that the stage
before it kept, and is written as Parquet before the next one starts, so a
failed run costs one stage.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import language, lines, packing, simhash, toxicity
from rollcall.llm.bpe import default_vocabulary
from rollcall.sources.sinks import checkpoint_dir
from rollcall.sources.tables import read_table

TOXIC_FROM = 0.3


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.scores(F.col("text"), model)["score"] < TOXIC_FROM)


def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read like none of the corpus's languages, or have no letter."""
    return docs.where(language.identified(F.col("text"), language.fit(docs))["accepted"])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has; ``n_chars`` follows the text."""
    kept = lines.without_repeated_lines(docs).drop("dropped_lines")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    groups = simhash.near_duplicates(docs, words=4, max_distance=4)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents in sequences of 2048, one row for each piece."""
    return packing.packed(docs, default_vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_a_known_language),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
