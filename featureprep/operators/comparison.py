"""Comparing two tables as multisets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_rows(expected: DataFrame, found: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How the rows of two tables with the same columns match, per value of ``keys``.

    Each expected row pairs with at most one equal row found, as many as possible.
    Null equals null, NaN equals NaN, and repeated rows count.  Returns ``keys``,
    ``n_expected``, ``n_found``, ``n_equal`` and, of the rows left over on both sides,
    ``n_different`` (pairs), ``n_missing`` (more expected) and ``n_extra`` (more found).

    Equal rows are counted before keys meet, so a key may have any share of the rows.
    """
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = (expected.withColumns({"n_expected": one, "n_found": none})
            .unionByName(found.withColumns({"n_expected": none, "n_found": one})))
    alike = both.groupBy(*expected.columns).agg(F.sum("n_expected").alias("n_expected"),
                                                F.sum("n_found").alias("n_found"))
    sums = alike.groupBy(*keys).agg(
        F.sum("n_expected").alias("n_expected"), F.sum("n_found").alias("n_found"),
        F.sum(F.least("n_expected", "n_found")).alias("n_equal"))
    missing, extra = F.col("n_expected") - F.col("n_equal"), F.col("n_found") - F.col("n_equal")
    return sums.select("*", F.least(missing, extra).alias("n_different"),
                       F.greatest(missing - extra, none).alias("n_missing"),
                       F.greatest(extra - missing, none).alias("n_extra"))
