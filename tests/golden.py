"""Small hand-built input tables shared by the golden-value tests.

The rows are made up for the tests: four customers, five merchants (0, 1
and 4 in group ``travel``, 2 and 3 in ``food``; merchant 4 has no
transactions), two months.
"""

from __future__ import annotations

from decimal import Decimal

TXN_ROWS = [
    # customer, merchant, day, count, amount, segment, cross_border
    (1, 0, "2024-01-05", 2, "20.00", "Accelerate", 1),
    (1, 0, "2024-01-20", 1, "10.00", "Accelerate", 1),
    (1, 2, "2024-01-21", 1, "5.00", "Accelerate", 1),
    (1, 0, "2024-02-02", 4, "40.00", "Accelerate", 1),
    (2, 0, "2024-01-07", 1, "30.00", "Accelerate", 1),
    (2, 1, "2024-01-08", 3, "60.00", "Accelerate", 1),
    (2, 2, "2024-01-09", 1, "6.00", "Accelerate", 1),
    (3, 1, "2024-01-11", 2, "50.00", "Constant", 1),
    (3, 2, "2024-01-12", 2, "8.00", "Constant", 1),
    (3, 3, "2024-02-13", 1, "4.00", "Constant", 1),
    (4, 3, "2024-02-14", 5, "25.00", "Dropped", 0),
]

MERCHANT_ROWS = [
    (0, "travel", "m0"),
    (1, "travel", "m1"),
    (2, "food", "m2"),
    (3, "food", "m3"),
    (4, "travel", "m4"),
]


def feed_lines(spark):
    """The rows as mapped feed lines (``merchant_id`` already dense)."""
    rows = [(c, m, d, n, Decimal(a), s, x) for c, m, d, n, a, s, x in TXN_ROWS]
    return spark.createDataFrame(
        rows,
        "customer_id bigint, merchant_id bigint, txn_date string, txn_count bigint, "
        "txn_amount decimal(18,2), segment string, cross_border int",
    )


def merchants(spark):
    return spark.createDataFrame(MERCHANT_ROWS, "merchant_id bigint, merchant_group string, merchant_name string")


def activity(spark):
    """The same rows as one activity snapshot."""
    return feed_lines(spark).select("customer_id", "merchant_id", "txn_count", "txn_amount")
