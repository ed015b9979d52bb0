"""Exact deduplication of documents through recipes of content-defined chunks.

Each text is cut where its own content says so, which gives equal texts equal
chunks.  Only digests leave the task that read a text: distinct chunks get
short identifiers, which are checked against SHA-256 digests, and documents are
compared by their ordered identifier lists.  A long document is thus compared
by a few bytes per thousand, and its text is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureprep.llm.texts import map_texts
from featureprep.session import checkpoint_dir

# A cut is made after a byte whose hash over the last WINDOW bytes starts with
# CUT_BITS zeros, at least MIN_CHUNK bytes after the last cut.
WINDOW = 32
CUT_BITS = 10
MIN_CHUNK = 256

_SPACES = b" \t\n\x0b\x0c\r"


def squeeze_spaces(data: bytes) -> bytes:
    """Replace every run of ASCII white space by one space."""
    words = data.split()
    if not words:
        return b" " if data else b""
    head = b" " if data[0] in _SPACES else b""
    tail = b" " if data[-1] in _SPACES else b""
    return head + b" ".join(words) + tail


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the content-defined chunks of ``data``, the last one its length."""
    import numpy as np

    if len(data) <= MIN_CHUNK:
        return [len(data)]
    # Each step doubles the number of bytes that a hash covers.
    h = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
    span, factor = 1, 0x9E3779B1
    while span < WINDOW:
        h = h[:-span] * np.uint32(factor) + h[span:]
        span, factor = span * 2, factor * factor & 0xFFFFFFFF
    cuts = np.flatnonzero((h * np.uint32(0x85EBCA6B)) >> np.uint32(32 - CUT_BITS) == 0) + WINDOW
    ends, last = [], 0
    for cut in cuts.tolist():
        if cut - last >= MIN_CHUNK:
            ends.append(cut)
            last = cut
    if last < len(data):
        ends.append(len(data))
    return ends


def chunk_recipes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The recipe of every text after squeezing its white space.

    Returns ``id_col``, ``text_sha256`` (lowercase hex) and ``chunks``: an array
    of ``short`` (64-bit hash) and ``digest`` (SHA-256) in text order.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def make_kernel():
        from hashlib import sha256

        import numpy as np
        import xxhash

        def recipe(data):
            view, start, out = memoryview(data), 0, []
            for end in chunk_ends(data):
                chunk = view[start:end]
                short = np.uint64(xxhash.xxh3_64_intdigest(chunk)).astype(np.int64)
                out.append({"short": int(short), "digest": sha256(chunk).digest()})
                start = end
            return out

        def kernel(ids, texts):
            squeezed = [squeeze_spaces(t.encode()) for t in texts]
            return {"id": ids, "text_sha256": [sha256(s).hexdigest() for s in squeezed],
                    "chunks": [recipe(s) for s in squeezed]}

        return kernel

    return map_texts(docs, id_col, text_col, make_kernel,
                     f"`{id_col}` {id_type}, text_sha256 string, "
                     "chunks array<struct<short: bigint, digest: binary>>")


def group_equal_texts(docs: DataFrame, *, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for the length of white space.

    Returns one row per input row: ``id_col``, ``keep_id`` (the smallest id of
    the group), ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty, and all empty texts form one group.  Rows that
    repeat an id and a text are copies like any others: one row of the group is
    kept.  An empty table gives an empty result.  A group may hold any share of
    the rows: it is counted before the shuffle, and its rows only meet one small
    row in the final join.
    """
    checkpoint_dir(docs.sparkSession)
    recipes = (chunk_recipes(docs, id_col=id_col, text_col=text_col)
               .select(F.col(id_col).alias("id"), "text_sha256", "chunks")
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    uses = recipes.select("row", F.posexplode("chunks").alias("at", "chunk")).select(
        "row", "at", "chunk.short", "chunk.digest")

    # An identifier is a short hash, and a number that tells chunks apart whose
    # short hashes are equal but whose digests are not.
    alike = Window.partitionBy("short").orderBy("digest")
    names = uses.select("short", "digest").distinct().withColumn(
        "variant", F.row_number().over(alike))
    named = (uses.join(names, ["short", "digest"]).groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("at", "short", "variant"))).alias("uses"))
             .select("row", F.transform("uses", lambda u: F.struct(
                 u["short"].alias("short"), u["variant"].alias("variant"))).alias("recipe"))
             .join(recipes.select("row", "id", "text_sha256"), "row")).checkpoint()
    groups = named.groupBy("recipe").agg(F.min(F.struct("id", "row")).alias("first"),
                                         F.count(F.lit(1)).alias("group_size"))
    # As a finished table, so that Spark can split a large group's side of the join.
    groups = groups.checkpoint()
    return named.join(groups, "recipe").select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
