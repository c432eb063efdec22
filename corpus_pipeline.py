"""From raw documents to training tokens, stage by stage.

Each stage takes all that the one before it kept, written as Parquet, and
returns rows with the columns of ``documents``; the last returns tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downside.llm.bpe import encode, read_vocabulary
from downside.llm.mixing import mixed_documents
from downside.llm.near_duplicates import near_duplicates
from downside.llm.repeated_text import without_repeats
from downside.llm.shared import cut, table
from downside.llm.toxicity import fit_toxicity, without_toxic
from downside.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score under 0.5 for toxicity; the model learns from the folder's ``labels``."""
    return without_toxic(docs, fit_toxicity(docs, table(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group whose texts share 80% of their five-word shingles, that of the least ``doc_id``.

    Rows are told apart by ``doc_id`` and text, so different texts under one ``doc_id``, or under none, all stay.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    found = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    found = found.groupBy(F.col("doc_id").alias("key")).agg(F.max("kept").alias("kept"), F.count("*").alias("copies"))
    found = cut(found.where("NOT kept OR copies > 1"))
    once = rows.join(found.where("kept"), "key", "left_semi").dropDuplicates(["key"])
    return rows.join(found, "key", "left_anti").unionByName(once).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that repeat earlier text; those with nothing else left go."""
    return without_repeats(docs).where("text IS NOT NULL AND trim(text) <> ''")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the numbers in which the weighted mix of sources takes them."""
    return mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id`` and packed token ids of every document."""
    return encode(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix),
    ("bpe", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``; stages are written to the shared checkpoint folder."""
    docs = table(spark, tables_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
