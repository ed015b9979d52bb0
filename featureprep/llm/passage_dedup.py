"""Removal of byte passages that occur more than once in a corpus.

Every string of ``length`` bytes that starts at two or more places is found with
suffix arrays, and all bytes it covers are removed.

One suffix array over a whole corpus would not fit a machine, so the corpus is
cut by content.  Each start gets a key: the smallest hash among the short byte
groups of the ``length`` bytes that follow.  Equal strings have equal keys, and
neighbouring starts mostly share one, so a run of them travels as a single
string.  Only runs whose key occurs again go on; they are dealt out by key, and
each task sorts the suffixes of what it holds in shards of bounded size.  All
places where a string occurs are thus in one shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featureprep.llm.texts import map_texts
from featureprep.session import ensure_package, work_dir
from featureprep.sources import files

GROUP = 32            # bytes per hashed group
LONGEST_RUN = 1000    # starts per run, at most
SHARD_BYTES = 1 << 19
# With more different runs than this, a key would make a shard too large. Its
# starts are then matched one by one, by 128-bit hashes of their strings.
CROWDED = 5000
_BLOCK = 4 << 20      # bytes hashed at a time within a long text


def _group_hashes(data, size: int):
    """A 64-bit hash of the ``size`` bytes (a power of two) from every position."""
    import numpy as np

    h = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    span, factor = 1, 0x9E3779B97F4A7C15
    while span < size:
        h = h[:-span] * np.uint64(factor) + h[span:]
        span, factor = span * 2, factor * factor & (1 << 64) - 1
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(29)


def _sliding_minimum(values, width: int):
    import numpy as np

    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs_of(data: bytes, length: int):
    """Runs of neighbouring starts with one key: starts, sizes, keys and loops.

    A run loops if the group that gives the key comes again within it, so the
    run may hold equal strings itself.
    """
    import numpy as np

    starts, sizes, keys, loops = [], [], [], []
    for at in range(0, len(data) - length + 1, _BLOCK):
        block = memoryview(data)[at:at + _BLOCK + length - 1]
        hashes = _group_hashes(block, GROUP)
        key = _sliding_minimum(hashes, length - GROUP + 1)
        heads = np.append(0, np.flatnonzero(key[1:] != key[:-1]) + 1)
        size = np.diff(heads, append=len(key))
        if size.max() > LONGEST_RUN:
            heads = np.unique(np.append(heads, np.concatenate(
                [np.arange(h, h + n, LONGEST_RUN) for h, n in
                 zip(heads[size > LONGEST_RUN], size[size > LONGEST_RUN])])))
            size = np.diff(heads, append=len(key))
        starts.append(heads + at)
        sizes.append(size)
        keys.append(key[heads])
        # The key's group stands at the start, and the next string has it as well.
        again = np.append((key[1:] == key[:-1]) & (key[:-1] == hashes[:len(key) - 1]), False)
        loops.append(np.logical_or.reduceat(again, heads))
    if not starts:
        return np.zeros((4, 0), np.int64)
    return (np.concatenate(starts), np.concatenate(sizes),
            np.concatenate(keys).astype(np.int64), np.concatenate(loops))


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """All runs: ``id``, ``start``, ``size``, ``key``, ``loops`` and a
    ``digest`` of their bytes."""

    def make_kernel():
        import numpy as np
        import xxhash

        def kernel(ids, texts):
            out = {"id": [], "start": [], "size": [], "key": [], "loops": [], "digest": []}
            for i, text in zip(ids, texts):
                data = text.encode()
                starts, sizes, keys, loops = runs_of(data, length)
                view = memoryview(data)
                out["id"].append(np.full(len(starts), i))
                out["start"].append(starts)
                out["size"].append(sizes)
                out["key"].append(keys)
                out["loops"].append(loops.astype(bool))
                out["digest"].append(np.array(
                    [xxhash.xxh3_64_intdigest(view[a:a + n + length - 1])
                     for a, n in zip(starts.tolist(), sizes.tolist())], np.uint64).astype(np.int64))
            return {k: np.concatenate(v) for k, v in out.items()}

        return kernel

    return map_texts(docs, "id", "text", make_kernel,
                     "id bigint, start bigint, size int, key bigint, loops boolean, "
                     "digest bigint")


def _cut_out(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted runs, with their ``key``, ``digest`` and ``first``."""
    by_doc = wanted.groupBy("id").agg(F.collect_list(
        F.struct("start", "size", "key", "digest", "first")).alias("runs"))

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for text, runs in zip(batch.column("text"), batch.column("runs")):
                data, rows = text.as_py().encode(), runs.values.flatten()
                strings = [data[a:a + n + length - 1] for a, n in
                           zip(rows[0].to_pylist(), rows[1].to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*rows[2:], pa.array(strings, pa.binary())],
                    ["key", "digest", "first", "string"])

    return docs.join(by_doc, "id").select("text", "runs").mapInArrow(
        run, "key bigint, digest bigint, first boolean, string binary")


def _sorted_matches(strings: DataFrame, length: int) -> DataFrame:
    """Per run, the stretches of starts whose ``length`` bytes occur again."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        from featureprep.llm.suffix_array import repeated_starts

        def matches(rows):
            repeated = repeated_starts([r[3] for r in rows], length)
            edges = np.flatnonzero(np.diff(repeated, prepend=False))
            begins, ends = edges[::2], edges[1::2]
            sizes = np.array([len(r[3]) + 1 for r in rows])
            bases = np.cumsum(sizes) - sizes
            owner = np.searchsorted(bases, begins, "right") - 1
            kept = np.array([r[2] for r in rows])[owner]
            owner, begins, ends = owner[kept], begins[kept], ends[kept]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.array([r[0] for r in rows], np.int64)[owner]),
                 pa.array(np.array([r[1] for r in rows], np.int64)[owner]),
                 pa.array(begins - bases[owner]), pa.array(ends - bases[owner])],
                ["key", "digest", "from", "to"])

        rows, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                # Rows come sorted by key, and a key is never cut.
                if held >= SHARD_BYTES and row[0] != rows[-1][0]:
                    yield matches(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[3])
        if rows:
            yield matches(rows)

    return (strings.repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "key bigint, digest bigint, `from` bigint, `to` bigint"))


def _single_matches(docs: DataFrame, crowded: DataFrame, length: int) -> DataFrame:
    """Repeated starts of runs with a crowded key, as ``id``, ``from``, ``to``."""
    by_doc = crowded.groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("runs"))

    def run(batches):
        import numpy as np
        import pyarrow as pa
        import xxhash

        for batch in batches:
            for i, text, runs in zip(*batch.columns):
                view = memoryview(text.as_py().encode())
                starts = [s for r in runs.as_py()
                          for s in range(r["start"], r["start"] + r["size"])]
                hashes = b"".join(xxhash.xxh3_128_digest(view[s:s + length]) for s in starts)
                halves = np.frombuffer(hashes, np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i.as_py()] * len(starts), pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["id", "from", "h1", "h2"])

    hashed = docs.join(by_doc, "id").select("id", "text", "runs").mapInArrow(
        run, "id bigint, `from` bigint, h1 bigint, h2 bigint")
    again = hashed.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return hashed.join(again, ["h1", "h2"]).select("id", "from", (F.col("from") + 1).alias("to"))


def repeated_passages(docs: DataFrame, length: int) -> DataFrame:
    """Stretches of starts, per ``id``, whose ``length`` bytes start elsewhere too."""
    spark = docs.sparkSession
    path = work_dir(spark, "passage-runs")
    _runs(docs, length).write.parquet(path + "/runs")
    runs = spark.read.parquet(path + "/runs")
    again = (runs.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("loops").alias("loops"))
             .where("n > 1 or loops"))
    runs.drop("loops").join(again, "key", "left_semi").write.parquet(path + "/again")
    runs = spark.read.parquet(path + "/again")
    files.delete_dir(path + "/runs")  # written above, and no longer read

    # Of equal runs two are enough to show that their bytes repeat.
    place = F.struct("id", "start")
    alike = runs.groupBy("key", "digest", "size").agg(F.min(place).alias("one"),
                                                      F.max(place).alias("other"))
    crowded = alike.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWDED)
    crowded = crowded.select("key").checkpoint()
    some = not crowded.isEmpty()
    if some:
        alike = alike.join(crowded, "key", "left_anti")
    wanted = (alike.select("key", "digest", "size", "one", "other",
                           F.posexplode(F.array("one", "other")).alias("which", "place"))
              .where("which = 0 or one != other")
              .select("key", "digest", "size", (F.col("which") == 0).alias("first"), "place.*"))
    found = _sorted_matches(_cut_out(docs, wanted, length), length)
    found = runs.join(found, ["key", "digest"]).select(
        "id", (F.col("start") + F.col("from")).alias("from"),
        (F.col("start") + F.col("to")).alias("to"))
    if some:
        found = found.union(_single_matches(docs, runs.join(crowded, "key"), length))
    return found


def remove_repeated_passages(docs: DataFrame, *, length: int = 200, id_col: str = "doc_id",
                             text_col: str = "text", carried: str | None = None) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that repeats.

    All occurrences go, the first one included; overlapping ones count, and
    strings are judged on the input.  Returns one row per input row: ``id_col``
    (bigint), ``n_bytes``, ``removed`` (the removed stretches as ``start`` and
    ``end``, in order, never touching) and ``rest`` (binary), the other bytes.
    Cutting can split a character, so ``rest`` need not be valid UTF-8.  The
    column named by ``carried`` comes along unchanged, which saves a join.

    Null texts count as empty; texts shorter than ``length`` stay whole.  Ids
    are expected to be unique; a row that repeats another one is a copy of it,
    so both lose all they share.  An empty table gives an empty result.
    """
    if length < 2 * GROUP:
        raise ValueError(f"length must be at least {2 * GROUP}")
    ensure_package(docs.sparkSession)
    more = [F.col(carried).alias("carried")] if carried else []
    plain = docs.select(F.col(id_col).cast("bigint").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"), *more)
    found = repeated_passages(plain, length).groupBy("id").agg(
        F.collect_list(F.struct("from", "to")).alias("found"))
    schema = StructType.fromDDL(f"`{id_col}` bigint, n_bytes bigint, "
                                "removed array<struct<start: bigint, end: bigint>>, rest binary")
    result = StructType([*schema, *([docs.schema[carried]] if carried else [])])

    def run(batches):
        import numpy as np
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(schema)
        for batch in batches:
            sizes, spans, rests = [], [], []
            for text, found in zip(batch.column("text"), batch.column("found")):
                data, removed, rest = text.as_py().encode(), [], []
                if found.is_valid:
                    begins, ends = (c.to_numpy() for c in found.values.flatten())
                    order = np.argsort(begins)
                    begins = begins[order]
                    ends = np.maximum.accumulate(ends[order]) + length - 1
                    heads = np.append(0, np.flatnonzero(begins[1:] > ends[:-1]) + 1)
                    last = np.append(heads[1:], len(begins)) - 1
                    removed = list(zip(begins[heads].tolist(), ends[last].tolist()))
                at = 0
                for begin, end in removed:
                    rest.append(data[at:begin])
                    at = end
                rests.append(b"".join([*rest, data[at:]]))
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in removed])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(v, f.type) for v, f in
                                       zip((sizes, spans, rests), list(out)[1:])),
                 *batch.columns[3:]], result.names)

    return plain.join(found, "id", "left").select(
        "id", "text", "found", *["carried"] * len(more)).mapInArrow(run, result)
