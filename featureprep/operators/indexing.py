"""Dense 0-based positions over a total order without a single-partition window.

A bare ``Window.orderBy`` pulls every row into one task.  Instead the rows are
range-partitioned on the order, sorted inside each partition and tagged with
``monotonically_increasing_id`` (partition index in the high bits, position in
the low 33 bits).  The tagged rows are checkpointed, because range bounds are
sampled and a recomputation could cut the data differently.  A tiny table of
per-partition counts then gives each partition its offset, which is broadcast
back (its size is the number of partitions times the number of groups).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureprep.session import checkpoint_dir, planned_partitions

_LOW_BITS = (1 << 33) - 1


def _range_partitions(df: DataFrame, requested: int | None) -> int:
    """Range partitions for a sort: as many as the input has, at least the
    session's shuffle partitions, so a partition never grows with the data."""
    if requested:
        return requested
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, planned_partitions(df))


def with_row_index(df: DataFrame, order: Sequence[Column], *, group: Sequence[str] = (),
                   index_col: str = "position",
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``index_col``: the row's 0-based position in ``order``.

    With ``group`` the position restarts at 0 for each group value.  Group
    columns lead the sort, so they should have few distinct values (features,
    splits); the offset table grows with partitions times groups.  ``order``
    should be a total order for a reproducible result; rows that tie on every
    key are interchangeable and get consecutive positions in some order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = _range_partitions(df, num_partitions)
    full_order = [F.col(g).asc_nulls_first() for g in group] + list(order)
    staged = (df.repartitionByRange(n, *full_order)
              .sortWithinPartitions(*full_order)
              .withColumn("_fp_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    pid = F.shiftright(F.col("_fp_mid"), 33)
    local = F.col("_fp_mid").bitwiseAND(F.lit(_LOW_BITS))
    sizes = staged.groupBy(pid.alias("_fp_pid"), *group).agg(
        F.count(F.lit(1)).alias("_fp_n"), F.min(local).alias("_fp_first"))
    before = Window.partitionBy(*group).orderBy("_fp_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_fp_pid", *group, "_fp_first",
        F.coalesce(F.sum("_fp_n").over(before), F.lit(0)).alias("_fp_offset"))
    tagged = staged.withColumn("_fp_pid", pid)
    cond = [tagged["_fp_pid"] == offsets["_fp_pid"]] + [
        tagged[g].eqNullSafe(offsets[g]) for g in group]
    joined = tagged.join(F.broadcast(offsets), on=cond, how="inner")
    return joined.select(
        *[tagged[c] for c in df.columns],
        (offsets["_fp_offset"] + local - offsets["_fp_first"]).alias(index_col))


class _RunningSum:
    """Sum of ``weight`` over earlier rows of the same group, batch by batch.

    Rows arrive sorted, so a group is a run of equal keys; a run may continue
    from the previous batch, whose running sum is carried over.
    """

    def __init__(self, group: str | None, weight: str):
        self.group, self.weight = group, weight
        self.carry, self.carry_key, self.started = 0, None, False

    def step(self, rb):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        w = pc.fill_null(rb.column(self.weight).cast(pa.int64()), 0).to_numpy(
            zero_copy_only=False).astype(np.int64)
        n = len(w)
        if n == 0:
            return pa.array([], pa.int64())
        new = np.zeros(n, dtype=bool)
        if self.group:
            keys = rb.column(self.group).to_pandas().to_numpy(dtype=object)
            new[1:] = keys[1:] != keys[:-1]
            new[0] = not self.started or keys[0] != self.carry_key
            self.carry_key = keys[-1]
        else:
            new[0] = not self.started
        excl = np.cumsum(w) - w
        starts = np.nonzero(new)[0]
        # Segment 0 is the run carried in from the previous batch.
        base = np.concatenate([[-self.carry], excl[starts]])
        before = excl - base[np.cumsum(new)]
        self.carry = int(before[-1] + w[-1])
        self.started = True
        return pa.array(before, pa.int64())


def _running_sum_fn(group: str | None, weight: str):
    def run(batches):
        kernel = _RunningSum(group, weight)
        for rb in batches:
            yield rb.append_column("_fp_local", kernel.step(rb))
    return run


def with_running_total(df: DataFrame, order: Sequence[Column], weight: str, *,
                       group: str | None = None, total_col: str = "before",
                       num_partitions: int | None = None) -> DataFrame:
    """Add ``total_col``: the sum of ``weight`` over all rows before this one.

    Rows are range-partitioned and sorted as in :func:`with_row_index`; each
    partition's running sum is taken in one Arrow pass and the partition sums
    are turned into broadcast offsets.  With ``group`` the total restarts per
    group value.
    """
    return with_running_totals(df, order, {total_col: weight}, group=group,
                               num_partitions=num_partitions)


def _running_sums_fn(group: str | None, weights: dict[str, str]):
    def run(batches):
        import pyarrow as pa

        kernels = {out: _RunningSum(group, w) for out, w in weights.items()}
        for rb in batches:
            yield pa.RecordBatch.from_arrays(
                rb.columns + [kernels[o].step(rb) for o in weights],
                names=rb.schema.names + [f"_fp_local_{o}" for o in weights])
    return run


def with_running_totals(df: DataFrame, order: Sequence[Column], weights: dict[str, str], *,
                        group: str | None = None,
                        num_partitions: int | None = None) -> DataFrame:
    """Running totals of several weights (``{output column: weight column}``)
    in one sort; see :func:`with_running_total`."""
    from featureprep.session import ensure_package

    spark = df.sparkSession
    checkpoint_dir(spark)
    ensure_package(spark)
    n = _range_partitions(df, num_partitions)
    groups = [group] if group else []
    full_order = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    staged = (df.repartitionByRange(n, *full_order)
              .sortWithinPartitions(*full_order)
              .withColumn("_fp_pid", F.spark_partition_id().cast("bigint"))
              .checkpoint(eager=True))
    schema = T.StructType(staged.schema.fields + [
        T.StructField(f"_fp_local_{o}", T.LongType()) for o in weights])
    local = staged.mapInArrow(_running_sums_fn(group, dict(weights)), schema)
    sizes = staged.groupBy("_fp_pid", *groups).agg(*[
        F.coalesce(F.sum(w), F.lit(0)).cast("bigint").alias(f"_fp_n_{o}")
        for o, w in weights.items()])
    before = Window.partitionBy(*groups).orderBy("_fp_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("_fp_pid", *groups, *[
        F.coalesce(F.sum(f"_fp_n_{o}").over(before), F.lit(0)).alias(f"_fp_off_{o}")
        for o in weights])
    cond = [local["_fp_pid"] == offsets["_fp_pid"]] + [
        local[g].eqNullSafe(offsets[g]) for g in groups]
    joined = local.join(F.broadcast(offsets), on=cond, how="inner")
    return joined.select(*[local[c] for c in df.columns], *[
        (offsets[f"_fp_off_{o}"] + local[f"_fp_local_{o}"]).alias(o) for o in weights])


def _running_max_fn(value: str):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        best = None
        for rb in batches:
            col = rb.column(value)
            raw = col.cast(pa.int64()).to_numpy(zero_copy_only=False).astype("float64")
            valid = ~np.isnan(raw) if col.null_count else np.ones(len(raw), bool)
            filled = np.where(valid, raw, -np.inf)
            upto = np.maximum.accumulate(filled) if len(filled) else filled
            before = np.concatenate([[-np.inf], upto[:-1]]) if len(upto) else upto
            if best is not None:
                before = np.maximum(before, best)
            if len(upto):
                best = upto[-1] if best is None else max(best, upto[-1])
            out = pa.array(before, pa.float64(), mask=np.isinf(before))
            yield rb.append_column("_fp_local", out)
    return run


def with_running_max(df: DataFrame, order: Sequence[Column], value: str, *,
                     max_col: str = "max_before", num_partitions: int | None = None
                     ) -> DataFrame:
    """Add ``max_col``: the largest ``value`` (a bigint) over all earlier rows.

    Same plan as :func:`with_running_total`: range partitions in ``order``,
    an Arrow pass per partition for the in-partition maximum, and broadcast
    per-partition maxima for the rows of earlier partitions.  Null when no
    earlier row has a value.
    """
    from featureprep.session import ensure_package

    spark = df.sparkSession
    checkpoint_dir(spark)
    ensure_package(spark)
    n = _range_partitions(df, num_partitions)
    staged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_fp_pid", F.spark_partition_id().cast("bigint"))
              .checkpoint(eager=True))
    schema = T.StructType(staged.schema.fields + [T.StructField("_fp_local", T.DoubleType())])
    local = staged.mapInArrow(_running_max_fn(value), schema)
    part_max = staged.groupBy("_fp_pid").agg(F.max(value).alias("_fp_m"))
    earlier = Window.orderBy("_fp_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_max.select("_fp_pid", F.max("_fp_m").over(earlier).alias("_fp_prev"))
    joined = local.join(F.broadcast(offsets), "_fp_pid")
    best = F.greatest(F.col("_fp_local").cast("bigint"), F.col("_fp_prev"))
    return joined.select(*df.columns, best.alias(max_col))
