"""Rewriting record files as even shards in one global random order.

Each record's place follows from a digest of the seed and of where the record came
from, so the same seed gives the same places however the input is read.  Only these
digests are sorted to find the places; the records themselves move once, straight
to the shard they belong to.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureprep.operators.indexing import with_row_index
from featureprep.sources.tfrecord_source import write_tfrecords


def random_places(records: DataFrame, shards: int, seed: int) -> DataFrame:
    """A place for every ``(file_id, record_index)``: ``shard`` and ``position``.

    Shards differ by at most one record.  The column ``digest`` sorts the records
    in the order of their places.
    """
    keys = records.select("file_id", "record_index", _digest(seed).alias("digest"))
    ranked = with_row_index(keys, [F.col("digest")], index_col="rank")
    total = max(ranked.count(), 1)
    shard = F.expr(f"cast(rank * {shards} div {total} as int)")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard).withColumn("position", F.col("rank") - start)
            .drop("rank"))


def _digest(seed: int):
    return F.md5(F.concat_ws("/", F.lit(seed), "file_id", "record_index").cast("binary"))


def reshuffle_records(records: DataFrame, path: str, shards: int, seed: int) -> DataFrame:
    """Write ``payload`` of all records to ``shards`` shards in ``path``, replacing
    earlier ones, and return each record's place as :func:`random_places` does."""
    places = random_places(records, shards, seed)
    # The first record of every shard: one row per shard.
    heads = sorted((r["digest"], r["shard"]) for r in
                   places.where("position = 0").select("digest", "shard").collect())

    @F.pandas_udf("int")
    def shard_of(digests: pd.Series) -> pd.Series:
        import numpy as np

        starts = np.array([digest for digest, _ in heads])
        numbers = np.array([shard for _, shard in heads])
        return pd.Series(numbers[np.searchsorted(starts, digests.to_numpy(str), "right") - 1])

    placed = (records.select(_digest(seed).alias("digest"), "payload")
              .withColumn("shard", shard_of("digest"))
              .repartitionById(shards, F.col("shard")).sortWithinPartitions("digest"))
    write_tfrecords(placed, path)
    return places.drop("digest")
