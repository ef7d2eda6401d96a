"""Joins with some of the keys: exact results, and rows without a match are not shuffled."""

from pyspark.sql import functions as F

from merchlens.llm.screen import likely_matches, without_keys


def test_screened_joins_equal_the_plain_ones(spark):
    rows = spark.range(2000).select(F.when(F.col("id") % 50 != 0, F.col("id") % 700).alias("key"), F.col("id").alias("n"))
    keys = spark.range(0, 1400, 7).select(F.when(F.col("id") != 70, F.col("id")).alias("key"))
    plain = rows.join(keys, "key", "left_anti").select("key", "n")
    kept = without_keys(rows, keys, "key")
    assert kept.columns == rows.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    likely = {r["n"] for r in likely_matches(rows, keys, "key").collect()}
    assert likely >= {r["n"] for r in rows.join(keys, "key", "left_semi").collect()}
    # A few strangers may share a bit with a key, but most rows without a match are left out.
    assert len(likely) < 2000 / 7 + 100


def test_no_keys_keep_every_row(spark):
    rows = spark.range(10).withColumnRenamed("id", "key")
    assert without_keys(rows, rows.where("key < 0"), "key").count() == 10
    assert likely_matches(rows, rows.where("key < 0"), "key").count() == 0
