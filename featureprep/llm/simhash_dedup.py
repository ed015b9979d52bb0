"""Near-duplicate documents by 64-bit fingerprints of their word shingles.

Similar texts get fingerprints that differ in few bits.  Fingerprints with at
most ``d`` differing bits share at least ``8 - d`` of their eight bytes at the
same positions.  An inverted index over positional bytes brings such pairs
together: the shared bytes of every pair in a posting list are tallied, pairs
that miss the guaranteed minimum are dropped, and the rest are compared bit by
bit.

A list for a single byte would hold a 256th of the corpus, so lists are kept for
combinations of positions, chosen so that every qualifying pair meets in one.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureprep.llm.components import connected_components
from featureprep.llm.texts import map_texts
from featureprep.session import checkpoint_dir, ensure_package

BYTES = 8
# Posting lists above this length are split by further positions.
LONG_LIST = 2000
# Shingles hashed at a time, which bounds the memory for very long texts.
SHINGLE_BLOCK = 200_000


def fingerprint(text: str, shingle: int) -> int:
    """The fingerprint of one text, as a signed 64-bit integer.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    every run of ``shingle`` words counts, repeats included; a shorter text is a
    single shingle.  A bit is set if more than half the hashes have it set.
    """
    import numpy as np
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    ends = ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, SHINGLE_BLOCK):
        part = slice(at, min(n, at + SHINGLE_BLOCK))
        hashes = np.array([digest(line[a:b], 42) for a, b in
                           zip(starts[part].tolist(), ends[part].tolist())], np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    value = np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0]
    return int(value.astype(np.int64))


def fingerprints(docs: DataFrame, *, shingle: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (bigint) of every row; null texts get 0."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def make_kernel():
        return lambda ids, texts: {"id": ids,
                                   "fingerprint": [fingerprint(t, shingle) for t in texts]}

    return map_texts(docs, id_col, text_col, make_kernel,
                     f"`{id_col}` {id_type}, fingerprint bigint")


def _covering_positions(matches: int, size: int) -> list[tuple[int, ...]]:
    """Few sets of ``size`` positions of which any ``matches`` positions hold one."""
    uncovered = set(combinations(range(BYTES), matches))
    chosen = []
    while uncovered:
        best = max(combinations(range(BYTES), size),
                   key=lambda c: sum(set(c) <= set(u) for u in uncovered))
        chosen.append(best)
        uncovered = {u for u in uncovered if not set(best) <= set(u)}
    return chosen


def _bytes_at(positions) -> int:
    """A mask over the bytes at ``positions``, as a signed 64-bit integer."""
    mask = sum(0xFF << 8 * p for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def _close_pairs(values, matches: int, max_bits: int):
    """Links between the members of one posting list, enough to connect them all.

    Pairs are tallied in blocks of rows, so memory stays linear in the list.
    Only each member's first partner before it and all partners that are not
    yet tied to it are needed, so members already in one group give one link.
    """
    import numpy as np

    values = np.unique(values)
    as_bytes = values.view(np.uint8).reshape(-1, BYTES)
    group = np.arange(len(values))
    for i in range(1, len(values)):
        near = np.flatnonzero((as_bytes[:i] == as_bytes[i]).sum(axis=1) >= matches)
        near = near[np.bitwise_count(values[near] ^ values[i]) <= max_bits]
        groups, first = np.unique(group[near], return_index=True)
        if len(groups):
            group[np.isin(group[:i], groups).nonzero()[0]] = groups[0]
            group[i] = groups[0]
            for partner in near[first]:
                yield values[partner], values[i]


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints within ``max_bits`` bits.

    ``distinct`` holds each ``fingerprint`` once.  Every pair in reach is linked
    directly or through other links.
    """
    ensure_package(distinct.sparkSession)
    matches = BYTES - max_bits
    if not 1 <= max_bits < BYTES - 1:
        raise ValueError("max_bits must be from 1 to 6")
    short = _covering_positions(matches, max(1, matches - 2))
    value = F.col("fingerprint")
    posted = distinct.select(value, F.explode(F.array(*[F.struct(
        F.lit(i).alias("list"), value.bitwiseAND(F.lit(_bytes_at(c))).alias("shared"))
        for i, c in enumerate(short)])).alias("key"))
    sizes = posted.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Lists too long to tally are posted again under every set of positions that
    # reaches the minimum; such a list has at most 256 ** max_bits members.
    full = list(combinations(range(BYTES), matches))
    longer = F.array(*[F.struct(F.lit(len(short) + i).alias("list"),
                                value.bitwiseAND(F.lit(_bytes_at(c))).alias("shared"))
                       for i, c in enumerate(full)])
    lists = (posted.join(sizes, "key")
             .select(value, F.explode(F.when(F.col("n") <= LONG_LIST, F.array("key"))
                                      .otherwise(longer)).alias("key"))
             .groupBy("key").agg(F.collect_set("fingerprint").alias("members"))
             .where(F.size("members") > 1).select("members"))

    def tally(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            pairs = [p for members in batch.column(0)
                     for p in _close_pairs(members.values.to_numpy(), matches, max_bits)]
            left, right = np.array(pairs, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["a", "b"])

    return lists.mapInArrow(tally, "a bigint, b bigint")


def group_near_texts(docs: DataFrame, *, shingle: int, max_bits: int, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 lowercase hex
    digits) and ``component_id``, the smallest id reachable over links.

    Null texts and texts without words have fingerprint zero and are linked like
    any others.  Repeated rows share a fingerprint and so a group.  An empty
    table gives an empty result.  Equal fingerprints are reduced to one before
    they are indexed, so copies cost no pairs.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle=shingle, id_col=id_col, text_col=text_col).select(
        F.col(id_col).alias("id"), "fingerprint").checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("id").alias("low"))
    roots = connected_components(fingerprint_links(first.select("fingerprint"), max_bits))
    rooted = first.join(roots, first["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    named = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
        .alias("fingerprint"), "component_id")
