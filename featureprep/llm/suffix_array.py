"""Suffix arrays by induced sorting, and permuted longest common prefixes.

A suffix is small if it sorts before the suffix that starts one character later,
else large.  Sorting the small suffixes that follow a large one is enough: one
scan from the front then places all large suffixes, and one scan from the back
all small ones.  Those few suffixes are sorted by naming the substrings between
them and sorting the shorter string of names in the same way.

The scans read the array in stretches.  A stretch ends at the first slot that it
fills itself, so everything read was final, and its suffixes are placed at once.
"""

from __future__ import annotations

import numpy as np

# Strings of this length or less are sorted directly.
SHORT = 400_000


def _small(text):
    """Whether each suffix is smaller than the next one; the last counts as small."""
    n = len(text)
    rises = np.empty(n, bool)
    rises[:-1], rises[-1] = text[:-1] < text[1:], True
    differs = np.append(text[:-1] != text[1:], True)
    decided = np.where(differs, np.arange(n), n - 1)
    return rises[np.minimum.accumulate(decided[::-1])[::-1]]


def _grouped(values):
    """A stable sorting order, the sorted values, and each one's rank among equals."""
    by = np.argsort(values, kind="stable")
    ordered = values[by]
    heads = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
    sizes = np.diff(heads, prepend=0, append=len(by))
    ranks = np.arange(len(by)) - np.repeat(np.append(0, heads), sizes)
    return by, ordered, ranks


def _induce(order, text, wanted, heads):
    """Place the wanted predecessors of all suffixes in ``order``, front to back.

    ``heads`` is the next free slot of each character's bucket.
    """
    # The character of each wanted suffix; the others have one beyond all buckets.
    char_of = np.where(wanted, text, len(heads)).astype(np.min_scalar_type(len(heads)))
    at, width = 0, 1024
    while at < len(order):
        stretch = order[at:at + width]
        source = np.flatnonzero(stretch > 0)
        before = stretch[source] - 1
        chars = char_of[before]
        fits = np.flatnonzero(chars != len(heads))
        source, before = source[fits], before[fits]
        done = len(stretch)
        if len(before):
            by, chars, ranks = _grouped(chars[fits])
            slots = heads[chars] + ranks
            before = before[by]
            first = int(slots.min()) - at
            if first < done:
                done = first
                final = source[by] < done
                slots, before, chars = slots[final], before[final], chars[final]
            order[slots] = before
            heads[chars] = slots + 1  # the last of equal characters counts
        at += done
        width = min(max(256, 2 * done), 1 << 20)


def _sort_all(text, small, seeds, n_chars):
    """The suffix array, given the small-after-large suffixes in the order to keep."""
    n = len(text)
    order = np.full(n, -1, np.int64)
    ends = np.cumsum(np.bincount(text, minlength=n_chars))
    by, chars, ranks = _grouped(text[seeds])
    per_char = np.bincount(chars, minlength=n_chars)
    order[ends[chars] - per_char[chars] + ranks] = seeds[by]
    _induce(order, text, ~small, np.append(0, ends[:-1]))
    _induce(order[::-1], text, small, n - ends)
    return order


def _names(text, seeds, ordered):
    """Number the substrings between seeds, equal ones alike, in their order."""
    length = np.zeros(len(text), np.int64)
    length[seeds] = np.append(np.diff(seeds) + 1, 1)
    a, b = ordered[:-1], ordered[1:]
    differs = length[a] != length[b]
    open_ = np.flatnonzero(~differs)
    offset = 0
    while len(open_):
        same = text[a[open_] + offset] == text[b[open_] + offset]
        differs[open_[~same]] = True
        offset += 1
        open_ = open_[same & (length[a[open_]] > offset)]
    name = np.empty(len(text), np.int64)
    name[ordered] = np.append(0, np.cumsum(differs))
    return name[seeds]


def _sort_by_doubling(text):
    """Sort suffixes by their first 1, 2, 4, ... characters until all differ.

    Both ranks of a suffix and its start share one integer, because plain
    sorting is several times faster than finding a sorting order.
    """
    n, span = len(text), 1
    bits = max(n, int(text.max()) + 2).bit_length()
    if 3 * bits > 64:
        raise ValueError("too long to be sorted directly")
    shift, starts = np.uint64(bits), np.arange(n, dtype=np.uint64)
    rank = text.astype(np.uint64)
    while True:
        key = rank << shift
        key[:-span] += rank[span:] + np.uint64(1)
        key = np.sort(key << shift | starts)
        order = (key & np.uint64((1 << bits) - 1)).astype(np.int64)
        key >>= shift
        rank[order] = np.append(0, np.cumsum(key[1:] != key[:-1])).astype(np.uint64)
        if rank[order[-1]] == n - 1:
            return order
        span *= 2


def suffix_array(text, n_chars: int, short: int = SHORT):
    """The starts of all suffixes of ``text`` in sorted order.

    ``text`` is an array of integers from 0 to ``n_chars - 1`` whose last one is
    0 and occurs nowhere else.  Strings of up to ``short`` characters, where the
    scans would have many short stretches, end the recursion.
    """
    if 1 < len(text) <= short:
        return _sort_by_doubling(text)
    if n_chars <= 1 << 16:
        text = text.astype(np.uint16)  # short integers sort in linear time
    small = _small(text)
    seeds = (np.flatnonzero(small[1:] & ~small[:-1]) + 1).astype(np.int64)
    if not len(seeds):
        return np.arange(len(text))[::-1] if len(text) > 1 else np.zeros(1, np.int64)
    is_seed = np.zeros(len(text), bool)
    is_seed[seeds] = True
    first = _sort_all(text, small, seeds, n_chars)
    ordered = first[is_seed[first]]
    names = _names(text, seeds, ordered)
    n_names = int(names.max()) + 1
    if n_names < len(seeds):
        ordered = seeds[suffix_array(names, n_names, short)]
    return _sort_all(text, small, ordered, n_chars)


def permuted_common_prefixes(text, order):
    """For each start, the suffix sorted before it and the length they share.

    Where the characters before both suffixes agree, the length is one less than
    that of the start before, so only the other starts are compared.  Characters
    are below 65536, and the last one occurs nowhere else.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    starts = np.arange(n, dtype=np.int64)
    follows = (starts > 0) & (before > 0)
    follows[follows] = text[starts[follows] - 1] == text[before[follows] - 1]
    # Four characters of 16 bits are compared at a time.
    padded = np.append(text, np.zeros(3, text.dtype)).astype(np.uint64)
    four = sum(padded[i:n + i] << np.uint64(16 * i) for i in range(4))
    shared = np.zeros(n, np.int64)
    open_ = np.flatnonzero(~follows & (before >= 0))
    offset = 0
    while len(open_):
        differs = four[open_ + offset] ^ four[before[open_] + offset]
        same = differs == 0
        ended, differs = open_[~same], differs[~same]
        shared[ended] = offset + sum((differs & np.uint64((1 << 16 * i) - 1)) == 0
                                     for i in range(1, 4))
        open_ = open_[same]
        offset += 4
    anchor = np.maximum.accumulate(np.where(follows, 0, starts))
    return before, np.where(follows, shared[anchor] - (starts - anchor), shared)


def repeated_starts(strings: list[bytes], length: int):
    """Which starts in each string begin ``length`` bytes found elsewhere too.

    Matches never run from one string into the next.  Returns one boolean array
    for all strings, each followed by one False.
    """
    joined = b"\0".join(strings) + b"\0"
    text = np.empty(len(joined) + 1, np.uint16)
    text[:-1] = np.frombuffer(joined, np.uint8)
    text[:-1] += 2
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    borders = np.cumsum(sizes + 1) - 1
    text[borders], text[-1] = 1, 0
    before, shared = permuted_common_prefixes(text, suffix_array(text, 258))
    left = np.repeat(borders, sizes + 1) - np.arange(len(joined))
    found = np.flatnonzero((shared[:-1] >= length) & (left >= length))
    repeated = np.zeros(len(joined), bool)
    repeated[found] = repeated[before[found]] = True
    return repeated
