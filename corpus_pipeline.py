"""Prepare a document table for training: filter, deduplicate, mask and pack it.

Every stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``; the last returns packed token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.packing import pack_documents
from demandcast.llm.passages import repeated_passages
from demandcast.llm.pii import mask_personal_data
from demandcast.llm.queries import TOXIC_FROM, toxicity_lexicon
from demandcast.llm.simhash import keep_one_each
from demandcast.llm.spans import cut_spans
from demandcast.llm.toxicity import score_texts
from demandcast.runtime import fresh_dir
from demandcast.sources.tables import table_path


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date after a change of the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    scored = score_texts(docs, toxicity_lexicon(spark, sf_dir), score_col="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_each(docs)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier one has."""
    return _counted(cut_spans(docs, repeated_passages(docs), removed_col=None))


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by the name of its kind."""
    return _counted(mask_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, with their places in sequences of fixed length."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_text),
    ("personal_data", mask_pii),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written and read again before the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
