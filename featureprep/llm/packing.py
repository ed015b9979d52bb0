"""Packing documents into few training sequences of fixed capacity.

Only the number of pieces of each length matters for a packing, and there are no
more lengths than the capacity.  So the packing is planned on that histogram, by
bin completion: take the largest piece left, try the ways to fill the rest of
its sequence that no other way dominates, and go back when the space already
wasted rules out a better packing than the best one known, which at first is the
best-fit packing.  The plan says which ranks of each length go where, and Spark
applies it to the pieces.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureprep.llm.texts import map_texts
from featureprep.llm.word_tokens import word_encoder
from featureprep.operators.indexing import with_row_index
from featureprep.session import work_dir
from featureprep.sources import files

# Fillings tried in the search for a packing better than best fit.
SEARCH_STEPS = 20_000
# Fillings considered for one sequence, the least wasteful ones.
FILLINGS = 8


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Place pieces by falling length where the least room remains.

    Returns fillings and how many sequences have each.  Equal pieces are placed
    together, so the work depends on the number of lengths, not of pieces.
    """
    rooms: dict[int, Counter] = {capacity: Counter()}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in rooms if length <= r < capacity):
            for filling, times in list(rooms[room].items()):
                # Several equal pieces may go into one sequence, as many as fit.
                fits = min(room // length, max(1, left // times))
                used = min(times, left // fits)
                if used:
                    rooms[room][filling] -= used
                    if not rooms[room][filling]:
                        del rooms[room][filling]
                    rooms.setdefault(room - fits * length, Counter())[
                        filling + (length,) * fits] += used
                    left -= used * fits
                if not left:
                    break
            if not left:
                break
        fits = capacity // length
        if left // fits:
            rooms.setdefault(capacity - fits * length, Counter())[(length,) * fits] += left // fits
        if left % fits:
            rest = left % fits
            rooms.setdefault(capacity - rest * length, Counter())[(length,) * rest] += 1
    return [(f, n) for fillings in rooms.values() for f, n in fillings.items()]


def _fillings(counts: dict[int, int], room: int) -> list[tuple[int, ...]]:
    """The least wasteful ways to fill ``room``, larger pieces first.

    A filling that leaves room for another piece is dominated by the one with
    that piece; one without waste dominates what could replace its pieces.
    """
    lengths = sorted((n for n, k in counts.items() if k and n <= room), reverse=True)
    found: list[tuple[int, tuple[int, ...]]] = []
    exact = 0

    def fill(at, room, chosen, steps):
        nonlocal exact
        while True:
            while at < len(lengths) and (lengths[at] > room or
                                         chosen.count(lengths[at]) >= counts[lengths[at]]):
                at += 1
            if at == len(lengths):
                found.append((room, chosen))
                exact += room == 0
                return
            # A single piece that fits exactly comes first.
            if counts.get(room, 0) > chosen.count(room):
                found.append((0, (*chosen, room)))
                exact += 1
            if steps > 1:
                break
            # One way is left to go on.  Hundreds of short pieces may follow, too many to recurse.
            if exact >= FILLINGS:
                return
            chosen, room = (*chosen, lengths[at]), room - lengths[at]
        for i in range(at, min(len(lengths), at + steps)):
            if exact >= FILLINGS:
                return
            if chosen.count(lengths[i]) < counts[lengths[i]]:
                fill(i, room - lengths[i], (*chosen, lengths[i]), max(1, steps // 2))

    fill(0, room, (), FILLINGS)
    return [f for _, f in sorted(set(found), key=lambda x: (x[0], len(x[1])))][:FILLINGS]


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and their numbers for all pieces, in as few sequences as found."""
    total = sum(n * k for n, k in counts.items())
    best = best_fit(counts, capacity)
    used = sum(k for _, k in best)
    fewest = max(-(-total // capacity), sum(k for n, k in counts.items() if 2 * n > capacity))
    left = Counter(counts)
    path: list[list] = []  # per level: untried fillings, largest piece, filling, times
    bins = wasted = 0

    def undo():
        nonlocal bins, wasted
        _, _, filling, times = path[-1]
        if times:
            for n in filling:
                left[n] += times
            bins -= times
            wasted -= times * (capacity - sum(filling))

    steps = 0
    descend = True
    while used > fewest and steps < SEARCH_STEPS:
        if descend:
            left = +left
            if not left:
                if bins < used:
                    used = bins
                    best = [(f, k) for _, _, f, k in path]
                descend = False
                continue
            largest = max(left)
            left[largest] -= 1
            options = _fillings(left, capacity - largest)
            left[largest] += 1
            path.append([options[::-1] or [()], largest, (), 0])
        elif not path:
            break
        else:
            undo()
            path[-1][2:] = (), 0
        steps += 1
        options, largest = path[-1][:2]
        if not options:
            path.pop()
            descend = False
            continue
        filling = (largest, *options.pop())
        times = min(left[n] // k for n, k in Counter(filling).items())
        for n in filling:
            left[n] -= times
        bins += times
        wasted += times * (capacity - sum(filling))
        path[-1][2:] = filling, times
        # One sequence less than the best leaves only so much room to waste.
        descend = wasted <= (used - 1) * capacity - total
    return best


def _places(plan) -> list[tuple[int, int, int, int, int]]:
    """Per stretch of equal pieces: length, first and last rank, sequence, offset."""
    rank: Counter = Counter()
    places, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for length in filling:
            places.append((length, rank[length], rank[length] + times - 1, sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    return places


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, *,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False
                 ) -> DataFrame:
    """Documents as token ids with an end token, cut where longer than ``capacity``.

    Returns per piece: ``id_col``, ``piece`` (from 0), ``start``, ``length``,
    ``ids_crc32`` and with ``keep_ids`` also ``ids``, little-endian unsigned
    32-bit integers.  A null or empty text is its end token alone.
    """
    tokenizer = files.read_bytes(tokenizer_path)
    id_type = docs.schema[id_col].dataType.simpleString()

    def make_kernel():
        from zlib import crc32

        encoder, end = word_encoder(tokenizer), end_id.to_bytes(4, "little")

        def kernel(ids, texts):
            rows = [(i, at // (4 * capacity), at // 4, data[at:at + 4 * capacity])
                    for i, data in zip(ids, (e + end for e in encoder.encode(texts)))
                    for at in range(0, len(data), 4 * capacity)]
            out = {"id": [r[0] for r in rows], "piece": [r[1] for r in rows],
                   "start": [r[2] for r in rows], "length": [len(r[3]) // 4 for r in rows],
                   "ids_crc32": [crc32(r[3]) for r in rows]}
            return out | ({"ids": [r[3] for r in rows]} if keep_ids else {})

        return kernel

    return map_texts(docs, id_col, text_col, make_kernel,
                     f"`{id_col}` {id_type}, piece int, start bigint, length bigint, "
                     "ids_crc32 bigint" + ", ids binary" * keep_ids)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``.

    Every sequence is filled from 0 without gaps and holds at most ``capacity``.
    Lengths must be from 1 to ``capacity``.  Repeated rows are pieces of their
    own; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    path = work_dir(spark, "pieces")
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path + "/pieces")
    pieces = spark.read.parquet(path + "/pieces")
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = F.broadcast(spark.createDataFrame(
        _places(plan_packing(counts, capacity)),
        "length bigint, low bigint, high bigint, sequence bigint, offset bigint"))
    ranked = with_row_index(pieces.select("_row", "length"), [F.col("_row")], group=["length"],
                            index_col="rank")
    placed = (ranked.join(places, "length").where("rank between low and high")
              .select("_row", (F.col("sequence") + F.col("rank") - F.col("low"))
                      .alias("sequence_id"), "offset"))
    return pieces.join(placed, "_row").drop("_row")
