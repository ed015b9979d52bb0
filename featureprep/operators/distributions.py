"""Distributions of features found in records: equal-width, quantile and rank histograms.

The input is the long form of :func:`featureprep.sources.records.example_features`:
one row per record and feature with ``feature, kind, n_values, bytes_values,
num_values``.  A feature that appears as several kinds has one distribution each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureprep.operators.profile import histogram_of

KEYS = ["feature", "kind"]
COLUMNS = {"feature": "string", "kind": "string", "histogram": "string", "bucket": "int",
           "low": "double", "high": "double", "value": "binary", "count": "bigint"}

# The quantile sketch is off by at most one part in this many of the ranks.
QUANTILE_ACCURACY = 10_000


def quantile_histogram(values: DataFrame, buckets: int = 10) -> DataFrame:
    """Bounds of buckets that hold equally many of a feature's values.

    ``values`` is ``(feature, kind, value)``.  The least and the greatest bound are
    exact, those between come from a sketch, so no sort of the values is needed.
    """
    inner = [i / buckets for i in range(1, buckets)]
    edges = values.groupBy(*KEYS).agg(
        F.concat(F.array(F.min("value")), F.percentile_approx("value", inner, QUANTILE_ACCURACY),
                 F.array(F.max("value"))).alias("edges"))
    return edges.select(*KEYS, "edges", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))
                        .alias("bucket")).select(
        *KEYS, "bucket", F.get("edges", F.col("bucket")).alias("low"),
        F.get("edges", F.col("bucket") + 1).alias("high"))


def rank_histogram(values: DataFrame, limit: int = 1000) -> DataFrame:
    """The most frequent values of every feature, ties by falling bytes.

    Values are counted before they are ranked, and each task keeps only its best
    ``limit`` of a feature for the ranking.
    """
    counts = values.groupBy(*KEYS, "value").agg(F.count(F.lit(1)).alias("count"))
    order = Window.partitionBy(*KEYS).orderBy(F.col("count").desc(), F.col("value").desc())
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit)
    return ranked.select(*KEYS, (F.col("rank") - 1).alias("bucket"), "value", "count")


def feature_histograms(found: DataFrame, buckets: int = 10, top: int = 1000) -> DataFrame:
    """All histograms of every feature and kind, one row per bucket.

    ``standard`` and ``quantiles`` describe numbers, without NaN and infinities,
    ``rank`` byte strings, and ``value_counts`` how many values the records hold.
    """
    found = found.filter(F.col("kind").isNotNull())
    infinite = F.abs("value") == F.lit(float("inf"))
    numbers = found.select(*KEYS, F.explode("num_values").alias("value")).filter(
        ~F.isnan("value") & ~infinite)
    strings = found.select(*KEYS, F.explode("bytes_values").alias("value"))
    parts = {
        "standard": histogram_of(numbers, KEYS, buckets),
        "quantiles": quantile_histogram(numbers, buckets),
        "value_counts": quantile_histogram(
            found.select(*KEYS, F.col("n_values").cast("double").alias("value")), buckets),
        "rank": rank_histogram(strings, top),
    }
    rows = []
    for name, part in parts.items():
        part = part.withColumn("histogram", F.lit(name))
        rows.append(part.select(*[
            (F.col(c) if c in part.columns else F.lit(None)).cast(dtype).alias(c)
            for c, dtype in COLUMNS.items()]))
    return reduce(DataFrame.unionByName, rows)
