"""Deduplication operators against brute force on small made-up rows."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from featureprep.llm import embedding_dedup, exact_dedup, passage_dedup, simhash_dedup
from featureprep.llm.components import connected_components
from featureprep.llm.suffix_array import permuted_common_prefixes, repeated_starts, suffix_array

DOCS = "doc_id bigint, text string, kept string, key string, id string"


def docs_of(spark, texts):
    """Rows with further columns that share names with results and helpers."""
    rows = [(i, t, "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_join_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)]
    links += [(7, 7), (200, 201), (201, 200)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    got = {r["node"]: r["root"] for r in found.collect()}
    ids = {i for link in links for i in link}
    expected = {i: r for i, r in smallest_reachable(ids, links).items() if i != r}
    assert got == expected


def test_components_of_nothing(spark):
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_exact_groups(spark):
    texts = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (4, None), (8, ""), (2, " "), (7, "é" * 3000),
             (6, "é" * 3000), (1, "é" * 2999 + "e"), (11, "a b")]
    got = {r["doc_id"]: r for r in exact_dedup.group_equal_texts(docs_of(spark, texts)).collect()}
    plain = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in texts}
    for i, text in plain.items():
        group = [j for j, other in plain.items() if other == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(got[i]) == (i, min(group), len(group), i == min(group), digest)


def test_exact_groups_keep_one_of_repeated_rows(spark):
    rows = exact_dedup.group_equal_texts(docs_of(spark, [(1, "a"), (1, "a")])).collect()
    assert sorted(r["kept"] for r in rows) == [False, True]


def test_chunks_follow_the_content():
    rng = random.Random(2)
    data = bytes(rng.choice(b"abcdefgh ") for _ in range(40_000))
    cut = lambda d: {d[a:b] for a, b in zip([0, *exact_dedup.chunk_ends(d)],
                                            exact_dedup.chunk_ends(d))}
    before, after = cut(data), cut(data[:20_000] + b"new" + data[20_000:])
    assert len(before - after) <= 3 < len(before)


def plain_fingerprint(text, shingle=3):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups(spark):
    rng = random.Random(3)
    base = [rng.choice("abcdefghijklmnop") + str(rng.randrange(50)) for _ in range(400)]
    texts = [(0, None), (1, "..."), (2, ""), (3, "One two"), (4, "one  TWO\n")]
    for i in range(5, 60):
        words = list(base)
        for _ in range(rng.randrange(3)):
            words[rng.randrange(400)] = "changed"
        texts.append((i, " ".join(words)))
    got = simhash_dedup.group_near_texts(docs_of(spark, texts), shingle=3, max_bits=2).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts}
    links = [(a, b) for a, b in combinations(prints, 2)
             if (prints[a] ^ prints[b]).bit_count() <= 2]
    roots = smallest_reachable(prints, links)
    assert len(links) > 50
    assert {tuple(r) for r in got} == {(i, f"{p:016x}", roots[i]) for i, p in prints.items()}


def test_long_posting_lists_lose_no_link(spark, monkeypatch):
    rng = random.Random(4)
    values = {rng.getrandbits(63) for _ in range(20)}
    values |= {v ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for v in list(values) * 8}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    linked = [(a, b) for a, b in combinations(sorted(values), 2) if (a ^ b).bit_count() <= 2]
    expected = {i: r for i, r in smallest_reachable(values, linked).items() if i != r}
    for limit in (2000, 3):
        monkeypatch.setattr(simhash_dedup, "LONG_LIST", limit)
        found = connected_components(simhash_dedup.fingerprint_links(frame, 2))
        assert {r["node"]: r["root"] for r in found.collect()} == expected


def test_embedding_links(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((6, 24))
    rows = [(i, (base[i % 6] + rng.standard_normal(24) * 0.1).tolist(), i % 2) for i in range(90)]
    rows += [(90, rows[0][1], 0), (91, [2 * x for x in rows[0][1]], 0), (92, rows[0][1], None),
             (93, None, 0), (94, [], 0), (95, [0.0] * 24, 0), (96, [float("nan")] * 24, 0),
             (97, [None] * 24, 0), (98, [1.0, 2.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    usable = {i: np.array(v) for i, v, k in rows[:92] if k is not None}
    label = {i: k for i, _, k in rows}
    links = [(a, b) for a, b in combinations(usable, 2) if label[a] == label[b]
             and usable[a] @ usable[b] >= 0.98 * np.linalg.norm(usable[a]) * np.linalg.norm(usable[b])]
    roots = smallest_reachable([r[0] for r in rows], links)
    expected = {(i, sum(i in link for link in links), r, r == i) for i, r in roots.items()}
    assert len(links) > 100
    for block in (1000, 4):  # with small blocks, buckets are compared piecewise
        monkeypatch.setattr(embedding_dedup, "BLOCK", block)
        assert {tuple(r) for r in embedding_dedup.link_embeddings(frame).collect()} == expected


@pytest.mark.parametrize("short", [0, 5, 1000])
def test_suffix_array(short):
    rng = random.Random(short)
    for _ in range(300):
        k = rng.choice([1, 2, 20])
        text = [rng.randint(1, k) for _ in range(rng.randrange(50))] + [0]
        order = suffix_array(np.array(text), k + 1, short)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        before, shared = permuted_common_prefixes(np.array(text), order)
        for a, b in zip(order[:-1], order[1:]):
            same = 0
            while text[a + same] == text[b + same]:
                same += 1
            assert (before[b], shared[b]) == (a, same)


def test_repeated_starts_stay_within_strings():
    assert np.flatnonzero(repeated_starts([b"abcd", b"xabc", b"bcd"], 3)).tolist() == [0, 1, 6, 10]


def plain_removal(texts, length):
    seen, out = {}, {}
    data = {i: (t or "").encode() for i, t in texts}
    for d in data.values():
        for s in range(len(d) - length + 1):
            seen[d[s:s + length]] = seen.get(d[s:s + length], 0) + 1
    for i, d in data.items():
        gone = bytearray(len(d))
        for s in range(len(d) - length + 1):
            if seen[d[s:s + length]] > 1:
                gone[s:s + length] = b"\1" * length
        spans = [m.span() for m in re.finditer(b"\1+", gone)]
        out[i] = len(d), spans, bytes(b for b, g in zip(d, gone) if not g)
    return out


def test_passages(spark, monkeypatch):
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    passage, line = prose(150), prose(90)
    texts = [(1, None), (2, ""), (3, "short"), (4, passage), (5, passage), (6, "x" * 700),
             (7, prose(300) + passage + prose(100)), (8, prose(50) + passage[20:] + prose(500)),
             (9, line * 5), (10, prose(4000))]
    texts += [(i, prose(60) + line + prose(60)) for i in range(11, 30)]
    expected = plain_removal(texts, 100)
    for crowded in (5000, 2):  # with a small limit, common lines are matched start by start
        monkeypatch.setattr(passage_dedup, "CROWDED", crowded)
        found = passage_dedup.remove_repeated_passages(docs_of(spark, texts), length=100).collect()
        assert {r["doc_id"]: (r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["rest"]))
                for r in found} == expected


@pytest.mark.parametrize("operator", [
    exact_dedup.group_equal_texts, passage_dedup.remove_repeated_passages,
    lambda docs: simhash_dedup.group_near_texts(docs, shingle=3, max_bits=2)])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
