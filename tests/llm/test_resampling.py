"""Importance resampling: held-out labels, exact sample size and odd texts."""

from pyspark.sql import functions as F

from tessera.llm.jobs import held_out, quality_sample
from tessera.llm.resampling import highest, resample
from tessera.sources.tables import read_table


def test_good_documents_are_kept_and_bad_ones_left(spark, mid_dir):
    out = quality_sample(spark, mid_dir)
    labels = read_table(spark, mid_dir, "labels").where(held_out(F.col("doc_id")))
    kept = {r["quality"]: r["kept"] for r in out.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.9 and kept[0] < 0.35
    assert out.count() == read_table(spark, mid_dir, "documents").count()


def test_highest_keys(spark):
    rows = spark.createDataFrame([(float(i % 500) / 7,) for i in range(2000)], "key double")
    for k, expected in ((0, 0), (1, 4), (400, 400), (401, 404), (2000, 2000), (9999, 2000)):
        assert rows.where(highest(rows, k)).count() == expected


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "good words", 0), (3, "good words", 0), (None, "bad", 0)], "doc_id long, text string, key int")
    out = resample(docs, docs.where("doc_id = 3"), 0.4).collect()
    assert len(out) == 5 and sum(r["kept"] for r in out) == 2
    assert all(r["kept"] == (r["doc_id"] == 3) for r in out)
    assert resample(docs.limit(0), docs.limit(0), 0.5).count() == 0
