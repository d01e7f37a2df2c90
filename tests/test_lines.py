"""Hand-worked cases of the jobs about single lines, and how good the pack offers are."""

import datetime as dt
from decimal import Decimal

import pytest

from subweek.operators import  resends

D = dt.date


def test_partition_digests_see_nulls_and_copies_but_no_order(spark):
    def day(*rows):
        return spark.createDataFrame([(1, *r) for r in rows], "day int, a string, b string")

    stored = day(("x", None), ("y", "z"), ("y", "z"))
    assert resends.changed_partitions(stored, day(("y", "z"), ("x", None), ("y", "z")), "day") == []
    for other in (day((None, "x"), ("y", "z"), ("y", "z")), day(("x", None), ("x", None), ("y", "z")), day(("x", None), ("y", "z"))):
        assert resends.changed_partitions(stored, other, "day") == [1]
