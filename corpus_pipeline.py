"""Prepares a text corpus for language-model training, stage by stage.

Documents of poor quality go, one of each group of near copies stays, the
sources are mixed to their target weights in training order, and what is left is
encoded to token ids.  Each stage works on what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almacen.llm import bpe, mixing, near_copies, quality
from almacen.llm.common import read, stored, text_hash

MOST_FILES = 100_000  # whose names and sizes are sent to every executor, some megabytes


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects.

    Each row is judged by its own text, also where ids are repeated or null.
    Null and empty texts are judged like others.
    """
    verdicts = quality.score_quality(docs, read(spark, folder, "labels"))
    rejected = verdicts.filter("predicted = 0").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("document"), text_hash().alias("text_hash"))
    same = F.col("document.doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    return rows.join(rejected, same, "left_anti").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies.

    Of repeated rows one stays.  Null and empty texts are copies of nothing, and
    neither are rows without an id.
    """
    return near_copies.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that sources meet their weights, in training order.

    Documents without a source make a source of their own; those without words
    are used once.
    """
    return mixing.mixed_documents(docs)


def in_written_order(docs: DataFrame) -> DataFrame:
    """(place, doc_id, text), `place` being the number of each row (from 0) in the order in which sorted rows were written.

    `docs` must come straight from files.  Spark reads those in an order of its
    own; the numbers in their names and the rows in each keep the one written.
    """
    rows = docs.select("doc_id", "text", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    part = F.regexp_extract("name", r"part-(\d+)", 1)
    before = Window.orderBy(F.length(part), part, "name").rowsBetween(Window.unboundedPreceding, -1)
    files = docs.groupBy(F.col("_metadata.file_name").alias("name")).count()
    starts = files.select("name", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    if len(docs.inputFiles()) <= MOST_FILES:  # else the planner's way, which moves the texts
        starts = F.broadcast(starts)
    return rows.join(starts, F.col("file") == F.col("name")).select((F.col("start") + F.col("row")).alias("place"), "doc_id", "text")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its place in training order.

    Null and empty texts have no tokens; repeated rows are encoded each.
    """
    return bpe.encode_documents(in_written_order(docs), keep=["place"]).select("place", "doc_id", "n_tokens", "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
