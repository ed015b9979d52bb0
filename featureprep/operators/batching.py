"""Label split, fixed-size batches, per-batch padding and exact-size splits.

Positions come from the distributed row index, so batching never funnels the
table through one task; a batch is a bounded group of ``batch_size`` rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureprep.operators.indexing import with_row_index


def split_label_weight(df: DataFrame, label: str | None = None,
                       weight: str | None = None) -> DataFrame:
    """``features`` (struct of all other columns), then ``label`` and ``weight``.

    The weight is only split off when there is a label; a named column that
    does not exist is an error.
    """
    for name in (label, weight):
        if name is not None and name not in df.columns:
            raise ValueError(f"column {name!r} is not in the feature spec")
    moved = [c for c in (label, weight if label else None) if c]
    rest = [c for c in df.columns if c not in moved]
    return df.select(F.struct(*rest).alias("features"), *moved)


def arrival_order(df: DataFrame, first: Sequence[str]) -> list[Column]:
    """Total order: the given columns, then every remaining column."""
    rest = [c for c in df.columns if c not in first]
    return [F.col(c).asc_nulls_first() for c in list(first) + rest]


def with_batches(df: DataFrame, order: Sequence[Column], batch_size: int) -> DataFrame:
    """Add ``position`` (0-based in ``order``) and ``batch_id = position div size``."""
    indexed = with_row_index(df, order, index_col="position")
    return indexed.withColumn("batch_id", F.floor(F.col("position") / F.lit(batch_size))
                              .cast("bigint"))


def batch_lists(df: DataFrame, columns: Sequence[str], *, order_col: str = "position",
                batch_col: str = "batch_id") -> DataFrame:
    """One row per batch with each column gathered into a list in position order."""
    packed = F.array_sort(F.collect_list(F.struct(order_col, *columns)))
    grouped = df.groupBy(batch_col).agg(F.count(F.lit(1)).alias("n_rows"), packed.alias("_rows"))
    return grouped.select(batch_col, "n_rows", *[
        F.transform("_rows", _field(c)).alias(c) for c in columns])


def _field(name: str):
    def get(row):
        return row[name]
    return get


def pad_to_batch_width(df: DataFrame, column: str, pad, *, batch_col: str = "batch_id",
                       out_col: str = "padded", width_col: str = "width") -> DataFrame:
    """Right-pad ``column`` to the longest list of its batch; null counts as ``[]``."""
    dtype = df.schema[column].dataType
    lst = F.coalesce(F.col(column), F.array().cast(dtype))
    width = F.max(F.size(lst)).over(Window.partitionBy(batch_col))
    with_width = df.withColumn(width_col, width.cast("int"))
    element = dtype.elementType if isinstance(dtype, T.ArrayType) else T.StringType()
    filler = F.array_repeat(F.lit(pad).cast(element), F.col(width_col) - F.size(lst))
    return with_width.withColumn(out_col, F.concat(lst, filler))


def seeded_split(df: DataFrame, key: str, seed: int, *, fit_share: float = 0.8,
                 validation_share: float = 0.2) -> DataFrame:
    """Assign every row (unique ``key``) to train, validation or test, exactly.

    Rows are ordered by a seeded 64-bit hash of the key, so the assignment
    depends only on the seed and the keys, never on partitioning, and is
    independent of any other column.  The first ``floor(fit_share * n)`` rows
    fit; the last ``ceil(validation_share * m)`` of those validate.
    """
    n = df.count()
    m = math.floor(n * fit_share + 1e-9)
    n_val = m - math.floor(m * (1 - validation_share) + 1e-9)
    shuffled = df.withColumn("_fp_hash", F.xxhash64(F.lit(seed), F.col(key)))
    indexed = with_row_index(shuffled, [F.col("_fp_hash").asc(), F.col(key).asc()],
                             index_col="_fp_pos")
    part = (F.when(F.col("_fp_pos") < F.lit(m - n_val), F.lit("train"))
            .when(F.col("_fp_pos") < F.lit(m), F.lit("validation"))
            .otherwise(F.lit("test")))
    return indexed.withColumn("part", part).drop("_fp_hash", "_fp_pos")
