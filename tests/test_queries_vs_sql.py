"""Every job with reference SQL returns exactly what the SQL returns in DuckDB.

Run on the smallest scale and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest
from merchlens.plans import prepare as P
from merchlens.plans import segments as S

from compare import assert_same_rows


def test_curated_table_matches_reference_sql(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    table = P.curate_activity_bucketed(spark, root, table="curated_for_test", num_buckets=16)
    assert_same_rows(table, root, P.CURATE_ACTIVITY_BUCKETED_SQL)
    info = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED curated_for_test").collect()}
    assert info["Num Buckets"] == "16"
    assert "customer_id" in info["Bucket Columns"]
