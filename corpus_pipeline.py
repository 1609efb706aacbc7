"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before it kept and returns documents with the same
columns; the last one returns the packed pieces. ``run`` writes every stage as Parquet
to shared storage and reads it again, so a lost executor never repeats earlier stages.
A stage's files are deleted once the next stage is written; those of the last one stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careflow.llm.decontamination import drop_contaminated
from careflow.llm.jobs import read_table
from careflow.llm.language import keep_known_languages
from careflow.llm.near_copies import keep_one_copy
from careflow.llm.packing import pack_documents
from careflow.llm.secrets import redact_secrets
from careflow.session import remove_scratch, scratch_dir


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without a letter or in no known language."""
    return keep_known_languages(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_copy(spark, docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a placeholder in the place of every secret."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", language),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs, last = read_table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_dir(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if last:  # its only reader is written
            remove_scratch(spark, last)
        last = path
    return docs
