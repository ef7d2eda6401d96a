"""Scalar column expressions used across the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.linalg import VectorUDT


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(txn_date: str | Column) -> Column:
    """``yyyyMM`` month of a ``yyyy-MM-dd`` or ``yyyyMMdd`` date string, as an int.

    Dashes are removed and the first six characters cast; with ANSI mode a
    malformed date is an error rather than a null month.
    """
    return F.substring(F.regexp_replace(_col(txn_date), "-", ""), 1, 6).cast("int")


def parse_txn_date(txn_date: str | Column) -> Column:
    """The calendar day of a ``yyyy-MM-dd`` or ``yyyyMMdd`` string; null if not a real day."""
    c = _col(txn_date)
    dashed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd")).cast("date")
    plain = F.try_to_timestamp(c, F.lit("yyyyMMdd")).cast("date")
    return (
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), dashed)
        .when(c.rlike(r"^[0-9]{8}$"), plain)
        .otherwise(F.lit(None).cast("date"))
    )


def trim_cast(text: str | Column, to_type: str) -> Column:
    """Trim white space, then cast; with ANSI mode a non-number raises."""
    return F.trim(_col(text)).cast(to_type)


def render_array(arr: str | Column, brackets: bool = True) -> Column:
    """``[a,b,c]`` (or ``a,b,c``) text of an array, in its element order."""
    body = F.array_join(_col(arr).cast("array<string>"), ",")
    return F.concat(F.lit("["), body, F.lit("]")) if brackets else body


def jvm_double_text(x: str | Column) -> Column:
    """A double as the JVM writes it: ``1.0``, ``0.6666666666666666``, ``1.0E-4``."""
    return _col(x).cast("double").cast("string")


def weighted_ratio(x: str | Column, y: str | Column, w: str | Column | None = None) -> Column:
    """Floating-point ``x / y`` (null when ``y`` is 0), optionally times ``w``."""
    ratio = F.try_divide(_col(x).cast("double"), _col(y).cast("double"))
    return ratio if w is None else ratio * _col(w)


def exact_mean(x: str | Column) -> Column:
    """Mean as a double from an exact sum: ``cast(sum(x) as double) / count(x)``.

    Summing decimals and longs exactly first makes the mean independent of
    the order in which partial sums arrive.
    """
    return F.try_divide(F.sum(_col(x)).cast("double"), F.count(_col(x)).cast("double"))


# Storage layout of Spark ML's vector type: type 0 marks a sparse vector.
_VECTOR_JSON_SCHEMA = T.StructType([T.StructField("v", VectorUDT())])


def sparse_vector(size: str | Column, indices: str | Column, values: str | Column) -> Column:
    """Build an ML ``SparseVector`` column from size, sorted indices and values.

    Spark has no SQL function that makes a sparse vector, and a struct cannot
    be cast to the vector type.  The vector type's JSON form is the struct
    ``(type, size, indices, values)``, so the vector is built JVM-side by
    writing that struct to JSON and parsing it back with the vector schema.
    """
    st = F.struct(
        F.lit(0).cast("byte").alias("type"),
        _col(size).cast("int").alias("size"),
        _col(indices).cast("array<int>").alias("indices"),
        _col(values).cast("array<double>").alias("values"),
    )
    return F.from_json(F.to_json(F.struct(st.alias("v"))), _VECTOR_JSON_SCHEMA).getField("v")


def vector_parts(vector: str | Column) -> Column:
    """An ML vector as the struct ``(type, size, indices, values)``; a dense one has no ``size`` and ``indices``."""
    parts = "v struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
    return F.from_json(F.to_json(F.struct(_col(vector).alias("v"))), parts).getField("v")


def densify(vector: str | Column) -> Column:
    """Expand an ML vector (sparse or dense) to ``array<double>`` with zeros filled in."""
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(_col(vector))
