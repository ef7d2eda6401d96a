"""Column functions, text readers and the run-publishing sinks."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from merchlens.functions.columns import jvm_double_text, month_key, parse_txn_date, sparse_vector
from merchlens.functions.text import jvm_double_str
from merchlens.operators.prepare import dense_ids
from merchlens.sources import sinks


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="merchlens-test-")


def test_month_key_accepts_both_date_forms(spark):
    rows = spark.createDataFrame([("2024-01-05",), ("20240105",)], "d string")
    assert [r[0] for r in rows.select(month_key("d")).collect()] == [202401, 202401]


def test_parse_txn_date_rejects_impossible_days(spark):
    rows = spark.createDataFrame([("2024-02-29",), ("20240230",), ("2024-1-05",), ("junk",)], "d string")
    got = [r[0] for r in rows.select(parse_txn_date("d")).collect()]
    assert str(got[0]) == "2024-02-29" and got[1:] == [None, None, None]


@pytest.mark.parametrize("value", [0.001, 0.0001, 1e-05, 1e-06, 0.5, 0.75, 2 / 3, 1.0, 1e7, 123.25, 1.5e-9])
def test_jvm_double_text_matches_spark(spark, value):
    spark_text = spark.range(1).select(jvm_double_text(F.lit(value))).first()[0]
    assert jvm_double_str(value) == spark_text


def test_sparse_vector_layout(spark):
    rows = spark.createDataFrame([(5, [0, 3], [1.0, 2.5])], "size int, indices array<int>, values array<double>")
    vec = rows.select(sparse_vector("size", "indices", "values").alias("v")).first()["v"]
    assert vec == SparseVector(5, [0, 3], [1.0, 2.5])


def test_publish_replaces_one_run_and_keeps_the_old_output(spark):
    root = _scratch()
    lines = spark.createDataFrame([("x", 0), ("y", 1)], "value string, run int")
    targets = {0: f"{root}/A/run0", 1: f"{root}/A/run1", 2: f"{root}/A/run2"}
    sinks.write_runs(spark, lines, "run", targets, sinks.new_staging_dir(root))
    assert spark.read.text(targets[2]).count() == 0
    again = spark.createDataFrame([("z", 0)], "value string, run int")
    sinks.write_runs(spark, again, "run", {0: targets[0]}, sinks.new_staging_dir(root))
    assert [r[0] for r in spark.read.text(targets[0]).collect()] == ["z"]
    assert [r[0] for r in spark.read.text(targets[1]).collect()] == ["y"]
    aside = [d for d in os.listdir(f"{root}/A") if d.startswith("_replaced-") and d.endswith("-run0")]
    assert len(aside) == 1


def test_writers_refuse_to_overwrite(spark):
    path = os.path.join(_scratch(), "out")
    df = spark.createDataFrame([(1, "a")], "id int, s string")
    sinks.write_tsv(df, path)
    with pytest.raises(PySparkException):
        sinks.write_tsv(df, path)


def test_tsv_round_trip_keeps_spaces_and_tabs(spark):
    path = os.path.join(_scratch(), "tsv")
    # Made-up names with edge-case characters.
    df = spark.createDataFrame(
        [(1, "  padded "), (2, "tab\there"), (3, None), (4, 'say "hi"'), (5, "two\nlines")], "id bigint, name string"
    )
    sinks.write_tsv(df, path)
    back = sorted(tuple(r) for r in sinks.read_tsv(spark, path, "id bigint, name string").collect())
    assert back == [(1, "  padded "), (2, "tab\there"), (3, None), (4, 'say "hi"'), (5, "two\nlines")]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.text(alphabet="ab céZ", min_size=0, max_size=4), min_size=1, max_size=40),
    st.integers(min_value=1, max_value=6),
)
def test_dense_ids_are_gapless_and_sorted(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "card string").repartition(parts)
    rows = dense_ids(df, "card").collect()
    ids = sorted(r.id for r in rows)
    assert ids == list(range(len(set(values))))
    by_id = [r.card for r in sorted(rows, key=lambda r: r.id)]
    assert by_id == sorted(set(values), key=lambda s: s.encode("utf-8"))


def test_command_line_runs_a_job(spark, sf0001):
    from merchlens.__main__ import JOBS, main

    assert "merchant_affinity" in JOBS and "segment_rule_sweep" in JOBS
    out = os.path.join(_scratch(), "affinity")
    assert main(["merchant_affinity", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
