"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length one, projected on random Gaussian directions and
the projections are rounded down to steps of ``WIDTH``.  Close vectors mostly
fall into the same step; one table combines ``DIRECTIONS`` of them, and enough
tables are built that a pair exactly at the threshold is missed with a chance
below ``1 - recall``.  Vectors that share a bucket are then compared by exact
cosine in double precision.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureprep.llm.components import connected_components
from featureprep.session import checkpoint_dir, ensure_package

WIDTH = 2.0
DIRECTIONS = 16
SEED = 20_240_117
# Members of a bucket that are compared at once; larger buckets are cut into
# blocks, and every pair of blocks is a task's work of its own.
BLOCK = 1000


def same_step_chance(distance: float, width: float = WIDTH) -> float:
    """Chance that two vectors at this distance fall into the same step."""
    t = width / distance
    tail = math.erfc(t / math.sqrt(2))
    return 1 - tail - math.sqrt(2 / math.pi) / t * (1 - math.exp(-t * t / 2))


def tables_needed(threshold: float, recall: float) -> int:
    """Hash tables that find a pair at the cosine ``threshold`` with chance ``recall``."""
    distance = math.sqrt(2 - 2 * threshold)
    found = same_step_chance(distance) ** DIRECTIONS
    return math.ceil(math.log(1 - recall) / math.log(1 - found))


def _hashed(vectors: DataFrame, tables: int) -> DataFrame:
    """Add ``keys``, the bucket of each vector in every table."""
    from pyspark.sql.types import ArrayType, LongType, StructField, StructType

    schema = StructType([*vectors.schema.fields, StructField("keys", ArrayType(LongType()))])

    def run(batches):
        import numpy as np
        import pyarrow as pa
        import xxhash

        planes = {}
        for batch in batches:
            keys = []
            for label, vector in zip(batch.column("label").to_pylist(), batch.column("vector")):
                x = vector.values.to_numpy().astype(np.float64)
                if len(x) not in planes:
                    rng = np.random.default_rng([SEED, len(x)])
                    planes[len(x)] = (rng.standard_normal((tables * DIRECTIONS, len(x))),
                                      rng.random(tables * DIRECTIONS) * WIDTH)
                directions, shifts = planes[len(x)]
                x = x / np.abs(x).max()
                steps = np.floor((directions @ (x / np.linalg.norm(x)) + shifts) / WIDTH)
                rows = steps.astype(np.int16).reshape(tables, DIRECTIONS)
                prefix = f"{label}/{len(x)}/".encode()
                keys.append(np.array([xxhash.xxh64_intdigest(prefix + row.tobytes(), t)
                                      for t, row in enumerate(rows)], np.uint64).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(keys, pa.list_(pa.int64()))],
                names=[*batch.schema.names, "keys"])

    return vectors.mapInArrow(run, schema)


def _compare(vectors, keys, copies, table: int, threshold: float, left: int | None):
    """Link counts and tie partners within one bucket or pair of blocks.

    A pair counts only in the first table where both vectors share a bucket.
    With ``left``, only pairs across the first ``left`` rows and the rest count.
    Every linked row is tied to one row, the same for all that hang together.
    """
    import numpy as np

    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= threshold
    np.fill_diagonal(close, False)
    if left is not None:
        close[:left, :left] = close[left:, left:] = False
    a, b = np.nonzero(close)
    fresh = (keys[a, :table] != keys[b, :table]).all(axis=1)
    links = np.bincount(a[fresh], copies[b[fresh]], len(vectors)).astype(np.int64)
    tie = np.arange(len(vectors))
    while len(a):
        lower = tie.copy()
        np.minimum.at(lower, a, tie[b])
        lower = lower[lower]
        if (lower == tie).all():
            break
        tie = lower
    return links, tie


def _count_links(hashed: DataFrame, tables: int, threshold: float) -> DataFrame:
    """Per distinct vector and bucket: ``id``, ``links`` and one ``tied`` vector."""
    posted = hashed.select("id", F.posexplode("keys").alias("table", "key"))
    shared = posted.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    members = (posted.join(shared, ["table", "key"])
               .withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("id", "table", "key", "own", F.least("own", "other").alias("low"),
                       F.greatest("own", "other").alias("high"))
               .join(hashed, "id"))
    lists = (members.groupBy("table", "key", "low", "high")
             .agg(F.collect_list(F.struct("own", "id", "copies", "vector", "keys")).alias("rows"))
             .where(F.size("rows") > 1))

    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                rows = batch.column("rows")[i].values
                low, high = batch.column("low")[i].as_py(), batch.column("high")[i].as_py()
                own = rows.field("own").to_numpy()
                order = np.argsort(own, kind="stable")
                n = len(order)
                vectors = rows.field("vector").flatten().to_numpy().reshape(n, -1)
                keys = rows.field("keys").flatten().to_numpy().reshape(n, tables)
                ids = rows.field("id").to_numpy()[order]
                links, tie = _compare(
                    vectors[order].astype(np.float64), keys[order],
                    rows.field("copies").to_numpy()[order], batch.column("table")[i].as_py(),
                    threshold, None if low == high else int((own == low).sum()))
                linked = (links > 0) | (tie != np.arange(n))
                out.append((ids[linked], links[linked], ids[tie][linked]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*out)], ["id", "links", "tied"])

    return (lists.select("table", "low", "high", "rows")
            .mapInArrow(run, "id bigint, links bigint, tied bigint"))


def link_embeddings(vectors: DataFrame, *, threshold: float = 0.98, recall: float = 0.9999,
                    id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per input row: ``id_col`` (bigint), ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest id reachable) and
    ``kept`` (whether that is the row's own id).

    Rows with a null label, and vectors that are null, empty, all zero or hold
    null or non-finite components, are linked with nothing; so are vectors of
    different lengths.  Equal vectors are compared once and count as links of
    each other.  Ids are expected to be unique; an empty table gives an empty
    result.
    """
    checkpoint_dir(vectors.sparkSession)
    ensure_package(vectors.sparkSession)
    tables = tables_needed(threshold, recall)
    plain = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)))
    usable = (plain.where(F.col("label").isNotNull() & (F.size("vector") > 0))
              .where(finite & F.exists("vector", lambda x: x != 0)))
    distinct = usable.groupBy("label", "vector").agg(F.min("id").alias("id"),
                                                     F.count(F.lit(1)).alias("copies"))
    hashed = _hashed(distinct, tables).checkpoint()
    found = _count_links(hashed, tables, threshold).checkpoint()
    roots = connected_components(found.select("id", "tied"), "id", "tied")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    summary = (hashed.select("label", "vector", "id", "copies").join(counts, "id", "left")
               .join(roots, F.col("id") == F.col("node"), "left")
               .select("label", "vector",
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("root", "id").alias("component_id")))
    linked = usable.join(summary, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = (plain.select("id").join(linked.select("id"), "id", "left_anti")
             .select("id", F.lit(0).cast("bigint").alias("n_links"),
                     F.col("id").alias("component_id")))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"))
