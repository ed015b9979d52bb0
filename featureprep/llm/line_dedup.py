"""Removal of lines that many documents share, with an index that can be updated.

The index keeps, for every different line, how many documents hold it and which
one may keep it.  These exact counts follow when documents come and go, so each
decision can be taken back.  Lines held by enough documents are also members of
cuckoo filters, one per shard of the lines: a lookup in the filters tells most
lines of a corpus apart from the repeated ones before anything is joined.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from featureprep.llm import cuckoo
from featureprep.llm.texts import map_texts
from featureprep.session import checkpoint_dir, ensure_package

# Filters up to this size in total are sent to every task.  Beyond it, all lines
# are looked up in the exact counts.
FILTER_BYTES = 64 << 20
# A line is common when more than one in this many references is to it.  There
# are at most this many common lines, so they can be sent to every task.
COMMON_SHARE = 10_000


class LineIndex(NamedTuple):
    """The lines of a set of documents.

    ``references`` has a row per document and different line (``id``, ``key``),
    ``counts`` a row per line (``key``, ``n_docs``, ``keeper``: the largest id),
    and ``filters`` a row per shard with repeated lines.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """What a line is compared by, or None if it is too short to be compared:
    a digest of the line without outer white space and with A-Z lower-cased."""
    from hashlib import blake2b

    line = line.strip()
    if len(line) < min_chars or not line.isascii() and len(line.decode()) < min_chars:
        return None
    return blake2b(line.lower(), digest_size=16).digest()


def _references(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    id_type = docs.schema[id_col].dataType.simpleString()

    def make_kernel():
        def kernel(ids, texts):
            out_ids, out_keys = [], []
            for i, text in zip(ids, texts):
                keys = {line_key(line, min_chars) for line in text.encode().split(b"\n")}
                keys.discard(None)
                out_ids += [i] * len(keys)
                out_keys += keys
            return {"id": out_ids, "key": out_keys}

        return kernel

    return map_texts(docs, id_col, text_col, make_kernel, f"id {id_type}, key binary")


def _count(references: DataFrame) -> DataFrame:
    return references.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"),
                                         F.max("id").alias("keeper"))


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


def _update_filters(filters: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` (``shard``, ``key``, ``added``) to the filters of their shards."""

    def update(old, new):
        import pyarrow as pa

        row = old.to_pylist()[0] if old.num_rows else {"slots": None, "overflow": []}
        kept = cuckoo.CuckooFilter(row["slots"], row["overflow"])
        for key, added in zip(new.column("key").to_pylist(), new.column("added").to_pylist()):
            (kept.add if added else kept.remove)(int.from_bytes(key[:8], "little"))
        shard = (old if old.num_rows else new).column("shard")[0].as_py()
        return pa.table({"shard": pa.array([shard], pa.int32()),
                         "slots": pa.array([kept.slots], pa.binary()),
                         "overflow": pa.array([kept.overflow], pa.list_(pa.int64()))})

    return (filters.groupBy("shard").cogroup(changes.groupBy("shard"))
            .applyInArrow(update, filters.schema))


def _index(references: DataFrame, counts: DataFrame, before: LineIndex) -> LineIndex:
    """The index after a change; ``counts`` also tells ``was``, each line's old count."""
    spark = references.sparkSession
    counts = counts.checkpoint()
    repeated, listed = F.col("n_docs") >= before.min_docs, F.col("was") >= before.min_docs
    members = counts.where(repeated).count()
    shards, filters = before.shards, before.filters
    if members > shards * cuckoo.CAPACITY:
        # The filters are full: make more of them from the exact counts.
        shards = 2 * members // cuckoo.CAPACITY + 1
        filters, listed = spark.createDataFrame([], filters.schema), F.lit(False)
    changes = counts.where(repeated != listed).select(_shard(shards), "key", repeated.alias("added"))
    return before._replace(
        references=references, counts=counts.where("n_docs > 0").drop("was"),
        filters=_update_filters(filters, changes).checkpoint(), shards=shards)


def index_lines(docs: DataFrame, *, min_docs: int = 3, min_chars: int = 20,
                id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """Index the lines of ``docs`` that have at least ``min_chars`` characters.

    A line counts as repeated once ``min_docs`` documents hold it.
    """
    checkpoint_dir(docs.sparkSession)
    references = _references(docs, id_col, text_col, min_chars).checkpoint()
    filters = docs.sparkSession.createDataFrame(
        [], "shard int, slots binary, overflow array<bigint>")
    empty = LineIndex(references, references, filters, 1, min_docs, min_chars)
    return _index(references, _count(references).withColumn("was", F.lit(0)), empty)


def add_documents(index: LineIndex, docs: DataFrame, *, id_col: str = "doc_id",
                  text_col: str = "text") -> LineIndex:
    """The index with further documents, whose ids it does not hold yet."""
    new = _references(docs, id_col, text_col, index.min_chars).checkpoint()
    both = (index.counts.withColumn("was", F.col("n_docs"))
            .unionByName(_count(new).withColumn("was", F.lit(0))))
    counts = both.groupBy("key").agg(F.sum("n_docs").alias("n_docs"),
                                     F.max("keeper").alias("keeper"), F.sum("was").alias("was"))
    return _index(index.references.unionByName(new), counts, index)


def delete_documents(index: LineIndex, ids: DataFrame, *, id_col: str = "doc_id") -> LineIndex:
    """The index without the documents named in ``ids``, as if never added."""
    ids = ids.select(F.col(id_col).alias("gone")).distinct()
    same = F.col("id").eqNullSafe(F.col("gone"))
    rest = index.references.join(ids, same, "left_anti").checkpoint()
    touched = index.references.join(ids, same, "left_semi").select("key").distinct()
    now = _count(rest.join(touched, "key", "left_semi"))
    changed = (index.counts.select("key", F.col("n_docs").alias("was")).join(touched, "key")
               .join(now, "key", "left").select(
                   "key", F.coalesce("n_docs", F.lit(0)).alias("n_docs"), "keeper", "was"))
    same_as_before = index.counts.join(touched, "key", "left_anti").withColumn("was", F.col("n_docs"))
    return _index(rest, changed.unionByName(same_as_before), index)


def _possibly_repeated(index: LineIndex) -> DataFrame:
    """The references whose lines the filters take for repeated ones."""
    spark = index.references.sparkSession
    if index.shards * cuckoo.BUCKETS * cuckoo.PER_BUCKET * 2 > FILTER_BYTES:
        return index.references
    ensure_package(spark)
    filters = spark.sparkContext.broadcast(cuckoo.FilterShards(
        index.shards, [tuple(row) for row in index.filters.collect()]))

    def screen(batches):
        import numpy as np

        for batch in batches:
            hashes = np.frombuffer(b"".join(batch.column("key").to_pylist()), "<u8")[::2]
            found = filters.value.contains(batch.column("shard").to_numpy(), hashes)
            yield batch.filter(found).drop_columns("shard")

    return (index.references.select("id", "key", _shard(index.shards))
            .mapInArrow(screen, index.references.schema))


def lines_to_drop(index: LineIndex) -> DataFrame:
    """Per document that has any: ``id`` and ``keys``, its lines that other
    documents repeat and a document with a larger id keeps."""
    possible = _possibly_repeated(index)
    total = index.references.count()
    repeated = index.counts.where(F.col("n_docs") >= index.min_docs)
    common = F.col("n_docs") * COMMON_SHARE > total
    few = F.broadcast(repeated.where(common).select("key", "keeper"))
    many = repeated.where(~common).select("key", "keeper")
    found = (possible.join(few, "key").unionByName(
        possible.join(F.broadcast(few.select("key")), "key", "left_anti").join(many, "key")))
    return (found.where(~F.col("id").eqNullSafe(F.col("keeper")))
            .groupBy("id").agg(F.collect_set("key").alias("keys")))


def drop_repeated_lines(docs: DataFrame, index: LineIndex, *, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Remove from indexed documents the lines that too many of them repeat.

    A line goes from every document but the one with the largest id that holds
    it, which keeps all its occurrences.  Other lines stay, in order.  Returns
    one row per input row: ``id_col``, ``n_lines`` (before), ``n_dropped`` and
    ``text`` (what is left).

    A null or empty text is one empty line.  Rows that share an id count as
    documents of their own but keep or lose a line together; null ids rank below
    all others.  Other columns are neither read nor returned, and an empty table
    gives an empty result.  A line may stand in any share of the documents.
    """
    ensure_package(docs.sparkSession)
    drops = lines_to_drop(index).withColumnRenamed("id", "of")
    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rows = rows.join(drops, F.col("id").eqNullSafe(F.col("of")), "left").select("id", "text", "keys")
    min_chars = index.min_chars
    schema = StructType([
        StructField("id", docs.schema[id_col].dataType), StructField("n_lines", LongType()),
        StructField("n_dropped", LongType()), StructField("text", BinaryType())])

    def drop(batches):
        import pyarrow as pa

        for batch in batches:
            before, dropped, texts = [], [], []
            for text, keys in zip(batch.column("text"), batch.column("keys")):
                text, keys = text.as_py(), keys.as_py()
                before.append(text.count(b"\n") + 1)
                if keys:
                    keys = set(keys)
                    text = [line for line in text.split(b"\n")
                            if line_key(line, min_chars) not in keys]
                    dropped.append(before[-1] - len(text))
                    text = b"\n".join(text)
                else:
                    dropped.append(0)
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(before, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array(texts, pa.binary())], names=["id", "n_lines", "n_dropped", "text"])

    return rows.mapInArrow(drop, schema).select(
        F.col("id").alias(id_col), "n_lines", "n_dropped", F.col("text").cast("string").alias("text"))
