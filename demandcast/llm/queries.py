"""Ready-made jobs over a folder of parquet tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.bytepairs import encode_bytes
from demandcast.llm.lexical import ranked_search
from demandcast.llm.lines import drop_repeated_units
from demandcast.llm.neighbours import nearest
from demandcast.llm.packing import pack_pieces, packing_groups, token_pieces
from demandcast.llm.passages import drop_repeated_passages
from demandcast.llm.pieces import encode_pieces
from demandcast.llm.pii import BASE_KINDS, personal_data
from demandcast.llm.sharding import interleave
from demandcast.llm.simhash import near_duplicates
from demandcast.llm.toxicity import Lexicon, learn_lexicon, score_texts
from demandcast.sources.tables import table_path

SHARDS = 24
TOXIC_FROM = 0.7
PHRASES_CHARS = 200  # least length of repeated phrases in a row: what a passage of 50 words keeps between its ragged ends


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each token piece of every document lies in packed sequences of 1024 tokens."""
    docs = _table(spark, tables_dir, "documents")
    pieces = token_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces, packing_groups(docs))


def encode_pieces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encode_pieces(_table(spark, tables_dir, "documents"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest(_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = personal_data(_table(spark, tables_dir, "documents"))
    kinds = F.array(*map(F.lit, BASE_KINDS))
    base = F.filter("findings", lambda s: F.array_contains(kinds, s["kind"]))

    def number(kind):
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(number, BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with row counts at most one apart and an equal mix of sources."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return interleave(docs, "source", F.col("doc_id"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def _held_out(doc_id: str = "doc_id"):
    """A third of all documents, by a checksum of their id, whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    """The lexicon learnt from the tables' labels, without those held out."""
    labels = _table(spark, tables_dir, "labels").where(~_held_out())
    return learn_lexicon(_table(spark, tables_dir, "documents"), labels)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, and whether its label was held out from learning."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, toxicity_lexicon(spark, tables_dir)).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def drop_repeated_phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of phrases that it or an earlier one already has, and where they were."""
    return drop_repeated_units(_table(spark, tables_dir, "documents").select("doc_id", "text"), "phrase", PHRASES_CHARS)


def drop_repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 or more words that an earlier one has, and where they were."""
    return drop_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def ranked_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    return ranked_search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def encode_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level token counts of every document, with digests of its ids and of the text they decode to."""
    encoded = encode_bytes(_table(spark, tables_dir, "documents"), with_decoded=True)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
