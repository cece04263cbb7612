"""The corpus pipeline: what its stages hand on."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from almacen.llm.common import text_hash


def test_encoding_keeps_the_training_order(spark, documents, scratch):
    """Later files are larger, so Spark reads them first."""
    ids = [(i * 7919) % 1000 for i in range(1000)]
    rows = documents([(i, f"{place} " * (1 + place // 5)) for place, i in enumerate(ids)])
    place = "cast(split(text, ' ')[0] as int)"
    ordered = rows.selectExpr("*", f"{place} as place").repartitionByRange(5, "place").sortWithinPartitions("place").drop("place")
    ordered.write.parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    assert len(mixed.inputFiles()) == 5 and [r["doc_id"] for r in mixed.collect()] != ids
    found = corpus_pipeline.encode(spark, mixed, scratch).toPandas().sort_values("place")
    assert found["doc_id"].to_list() == ids and found["place"].to_list() == list(range(1000))


CLASHING = ["positions", "position", "id", "hash", "text_hash", "component", "kept", "document", "place", "file", "row", "start", "_id", "_hash", "_source", "_position", "_file", "_row", "_start"]


@pytest.fixture()
def folder(spark, documents, prose, scratch):
    """Invented prose of good quality beside invented junk, with odd rows and columns of any name."""
    junk = ["$$ >> ## 1234 " * (20 + i) for i in range(30)]
    rows = [(i, prose(i, 60), "abc"[i % 3]) for i in range(60)] + [(100 + i, text, "a") for i, text in enumerate(junk)]
    rows += [(200, prose(1, 60)), (201, prose(2, 60) + " y más"), (5, prose(300, 60)), (5, prose(5, 60)), (None, prose(301, 60)), (None, junk[3]), (7, junk[4]), (202, None), (203, "")]
    docs = documents(rows)
    for name in CLASHING:
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} of "), "doc_id"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 100), 0) for i in [*range(60), *range(100, 130)] if i not in (5, 7)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def rows_of(df):
    return [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]


def test_quality_judges_each_row_by_its_text(spark, folder, prose):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert kept.columns == docs.columns and kept.filter("position <> concat('position of ', doc_id)").isEmpty()
    found = rows_of(kept)
    assert not [i for i, text in found if text and "$$" in text]
    good = [row for row in rows_of(docs) if row[1] and "$$" not in row[1]]
    assert sorted(found, key=str) == sorted(good + [row for row in found if not row[1]], key=str)


def test_one_row_of_each_group_of_copies_stays(spark, folder, prose):
    docs = spark.read.parquet(f"{folder}/documents.parquet").filter("text is null or text not like '%$$%'")
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    expected = [(i, prose(i, 60)) for i in range(60)] + [(5, prose(300, 60)), (None, prose(301, 60)), (202, None), (203, "")]
    assert sorted(rows_of(kept), key=str) == sorted(expected, key=str)


def test_all_stages(spark, folder):
    found = corpus_pipeline.run(spark, folder).toPandas()
    assert sorted(found["place"]) == list(range(len(found))) and len(found) > 50
    assert not set(range(100, 130)) & set(found["doc_id"].dropna())
