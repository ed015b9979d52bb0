"""Hard negatives: rows of another label that score just below a true match.

Vectors are compared by the inner product of their components in fixed point,
which is the same on every machine.  Each vector stores its angles to a few
reference directions.  Two vectors whose angles to one direction are known form
at least the difference and at most the sum of them, so the cosine between them,
times both lengths, bounds their score.  Only rows whose bounds reach the scores
that are looked for are scored.

Anchors and rows meet in tiles of bounded size, one task each; tiles return a
few rows per anchor, and the best of those remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from featureprep.session import checkpoint_dir, ensure_package

# Rows taken as reference directions.
REFERENCES = 12
# Components of all rows and of all anchors in a tile.
TILE_VALUES = 1 << 20
ANCHOR_VALUES = 1 << 17
# Cells whose bounds are in memory at the same time.
CELLS = 1 << 20
# Lengths below this keep every score within 64 bits.
LONGEST = 2.0 ** 31


def _measure(rows: DataFrame, references: list[list[int]]) -> DataFrame:
    """Add ``length`` and ``cosines`` (to the reference directions) to vectors."""
    schema = StructType([*rows.schema.fields, StructField("length", DoubleType()),
                         StructField("cosines", ArrayType(DoubleType()))])

    def run(batches):
        import numpy as np
        import pyarrow as pa

        directions = {}
        for batch in batches:
            lengths, cosines = [], []
            for vector in batch.column("vector"):
                x = vector.values.to_numpy().astype(np.float64)
                if len(x) not in directions:
                    fit = [r for r in references if len(r) == len(x) and any(r)] or [[1] * len(x)]
                    fit = np.array(fit, np.float64)
                    directions[len(x)] = fit / np.linalg.norm(fit, axis=1, keepdims=True)
                lengths.append(float(np.linalg.norm(x)))
                cosines.append(directions[len(x)] @ x / max(lengths[-1], 1.0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lengths, pa.float64()),
                 pa.array(cosines, pa.list_(pa.float64()))],
                names=[*batch.schema.names, "length", "cosines"])

    return rows.mapInArrow(run, schema)


class _Side:
    """The anchors or the rows of a tile, as arrays."""

    def __init__(self, table):
        import numpy as np

        def matrix(name):
            return table.column(name).combine_chunks().flatten().to_numpy().reshape(len(self), -1)

        self.table = table
        self.row = table.column("row").to_numpy()
        self.vectors = matrix("vector")
        self.length = table.column("length").to_numpy()
        self.cosines = matrix("cosines").clip(-1, 1)
        self.sines = np.sqrt(1 - self.cosines ** 2)

    def __len__(self):
        return self.table.num_rows


def score_bounds(anchors: _Side, part: slice, rows: _Side):
    """Least and greatest possible score of each anchor of ``part`` with each row."""
    import numpy as np

    low = np.full((len(anchors.row[part]), len(rows)), -1.0)
    high = -low
    for k in range(anchors.cosines.shape[1]):
        along = np.multiply.outer(anchors.cosines[part, k], rows.cosines[:, k])
        across = np.multiply.outer(anchors.sines[part, k], rows.sines[:, k])
        np.maximum(low, along - across, out=low)
        np.minimum(high, along + across, out=high)
    size = np.multiply.outer(anchors.length[part], rows.length)
    # The margin covers the rounding of angles and lengths.
    slack = size * 1e-7 + 1
    return low * size - slack, high * size + slack


def _scores(anchors: _Side, part: slice, rows: _Side, wanted):
    """Exact scores as integers, for the rows that any anchor wants."""
    import numpy as np

    scores = np.zeros(wanted.shape, np.int64)
    used = np.flatnonzero(wanted.any(axis=0))
    if len(used):
        a, b = anchors.vectors[part], rows.vectors[used]
        if anchors.length[part].max() * rows.length[used].max() < 2.0 ** 52:
            # Exact in double precision, which has fast matrix products.
            scores[:, used] = (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
        else:
            scores[:, used] = a @ b.T
    return scores


def _best(scores, among, n: int):
    """The ``n`` places of the highest scores, the first ones on a tie."""
    import numpy as np

    found = scores[among]
    if len(found) > n:
        keep = found >= np.partition(found, -n)[-n]
        among, found = among[keep], found[keep]
    return among[np.argsort(-found, kind="stable")][:n]


def _meet(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, search,
          schema: StructType) -> DataFrame:
    """Run ``search(anchors, rows, part, same_label)`` on tiles that cover all pairs.

    ``search`` yields ``(anchor, its other columns.., row)``; rows are in the
    order of their ids.
    """
    def block(values: int, n: int) -> tuple[Column, Column]:
        # Both sides need the same key type, or equal keys reach different partitions.
        blocks = F.greatest(F.lit(1), F.ceil(F.size("vector") * n / values)).cast("int")
        return blocks, F.pmod(F.xxhash64("row"), blocks).cast("int")

    anchor_blocks, anchor_block = block(ANCHOR_VALUES, n_anchors)
    row_blocks, row_block = block(TILE_VALUES, n_rows)
    size = F.size("vector").alias("size")
    left = anchors.select("*", size, anchor_block.alias("a"),
                          F.explode(F.sequence(F.lit(0), row_blocks - 1)).alias("b"))
    right = rows.select("*", size, F.explode(F.sequence(F.lit(0), anchor_blocks - 1)).alias("a"),
                        row_block.alias("b"))

    def run(a, b):
        import numpy as np
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        out = []
        if a.num_rows and b.num_rows:
            b = b.sort_by([("id", "ascending")])
            left, right = _Side(a), _Side(b)
            labels = a.column("label").to_pylist() + b.column("label").to_pylist()
            numbers = {label: n for n, label in enumerate(set(labels))}
            labels = np.array([numbers[label] for label in labels])
            step = max(1, CELLS // len(right))
            for start in range(0, len(left), step):
                part = slice(start, start + step)
                same = np.equal.outer(labels[:len(left)][part], labels[len(left):])
                out += search(left, right, part, same)
        arrow = to_arrow_schema(schema)
        columns = zip(*out) if out else [[] for _ in arrow]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    keys = ["size", "a", "b"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def _find_positives(n: int):
    def search(anchors, rows, part, same):
        import numpy as np

        same &= np.not_equal.outer(anchors.row[part], rows.row)
        low, high = score_bounds(anchors, part, rows)
        # At least n rows reach the n-th greatest lower bound.
        if low.shape[1] > n:
            sure = np.partition(np.where(same, low, -np.inf), -n, axis=1)[:, -n]
            same &= high >= sure[:, None]
        scores = _scores(anchors, part, rows, same)
        ids = rows.table.column("id")
        for at, (found, wanted) in enumerate(zip(scores, same), part.start):
            for row in _best(found, np.flatnonzero(wanted), n).tolist():
                yield anchors.row[at], ids[row].as_py(), found[row]

    return search


def _find_negatives(n: int, least: int, most: int):
    def search(anchors, rows, part, same):
        import numpy as np

        positives = anchors.table.column("positives").slice(part.start, len(same)).to_pylist()
        windows = [[(-(-least * p["score"] // 100), most * p["score"] // 100) for p in found]
                   for found in positives]
        low, high = score_bounds(anchors, part, rows)
        wanted = np.zeros(same.shape, bool)
        for at, found in enumerate(windows):
            for first, last in found:
                if first <= last:
                    wanted[at] |= (high[at] >= first) & (low[at] <= last)
        wanted &= ~same
        scores = _scores(anchors, part, rows, wanted)
        ids = rows.table.column("id")
        for at, found in enumerate(scores):
            among = np.flatnonzero(wanted[at])
            reached = found[among]
            for rank, (first, last) in enumerate(windows[at]):
                inside = among[(reached >= first) & (reached <= last)]
                for row in _best(found, inside, n).tolist():
                    yield anchors.row[part.start + at], rank, ids[row].as_py(), found[row]

    return search


def mine_hard_negatives(vectors: DataFrame, anchor: Column, *, positives: int = 5,
                        negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256,
                        id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """Find hard negatives for the rows that meet the condition ``anchor``.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest scores.  For each of them, the negatives are the ``negatives`` rows of
    other labels that score highest among those with ``least`` to ``most`` percent
    of the positive's score.  A score is the inner product of the vectors' whole
    numbers ``floor(scale * x)``; equal scores rank by ascending id, null ids last.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without negatives has no
    row.  Rows with a null label take no part, nor do vectors that are null, empty,
    hold null or non-finite components, or are so long that scores could leave 64
    bits.  Vectors of different lengths never meet.  Rows that repeat an id count
    as rows of their own, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    ensure_package(spark)
    plain = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), anchor.alias("anchor"),
        F.col(vector_col).cast("array<double>").alias("vector"))
    small = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) * scale < F.lit(LONGEST)))
    whole = (plain.where(F.col("label").isNotNull() & (F.size("vector") > 0)).where(small)
             .withColumn("vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale)))))
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    references = [r["vector"] for r in whole.select("vector", F.xxhash64("vector").alias("draw"))
                  .orderBy("draw").limit(REFERENCES).collect()]
    rows = _measure(whole, references).where(F.col("length") < LONGEST).checkpoint()
    chosen = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")
    n_rows, n_anchors = rows.count(), chosen.count()

    id_type = vectors.schema[id_col].dataType
    near = _meet(chosen, rows, n_anchors, n_rows, _find_positives(positives), StructType([
        StructField("row", LongType()), StructField("id", id_type), StructField("score", LongType())]))
    order = [F.desc("score"), F.asc_nulls_last("id")]
    found = (near.withColumn("rank", F.row_number().over(Window.partitionBy("row").orderBy(*order)))
             .where(F.col("rank") <= positives).groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")))
    matched = chosen.join(found, "row").checkpoint()
    hard = _meet(matched, rows, n_anchors, n_rows, _find_negatives(negatives, least, most), StructType([
        StructField("row", LongType()), StructField("positive", IntegerType()),
        StructField("id", id_type), StructField("score", LongType())]))
    ranked = hard.withColumn("rank", F.row_number().over(
        Window.partitionBy("row", "positive").orderBy(*order))).where(F.col("rank") <= negatives)
    anchors = matched.select("row", F.col("id").alias("anchor_id"), "positives")
    positive = F.col("positives")[F.col("positive")]
    return ranked.join(anchors, "row").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
