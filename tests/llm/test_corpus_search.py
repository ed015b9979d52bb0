"""Line deduplication, lexical search and hard negatives against brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from featureprep.llm import corpus_jobs, cuckoo, hard_negatives, lexical_search, line_dedup

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id bigint, text string, id string, key string, keys string, score string"


def docs_of(spark, texts):
    """Rows with further columns that share names with results and helpers."""
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in texts], DOCS).repartition(3)


def plain_lines(texts, min_docs=3, min_chars=20):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    held = {}
    for i, text in texts:
        for line in set(map(key, (text or "").split("\n"))):
            if len(line) >= min_chars:
                held.setdefault(line, []).append(i)
    out = []
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(held.get(key(x), [])) < min_docs or max(held[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def made_up_lines(ids, seed):
    rng = random.Random(seed)
    stock = ["Subscribe to our newsletter today", "  subscribe to our NEWSLETTER today\t", "short",
             "ñandúes y cigüeñas en línea", "É" * 19, "é" * 20, "a line that is unique to none"]
    texts = [(i, "\n".join(rng.choice([*stock, f"text {i} of no other document {rng.random()}"])
                           for _ in range(rng.randrange(1, 9)))) for i in ids]
    return texts


ODD_TEXTS = [(900, None), (901, ""), (902, "\n\n"), (903, "long line " * 9000)]


@pytest.mark.parametrize("filter_bytes", [line_dedup.FILTER_BYTES, 0])
def test_repeated_lines(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", filter_bytes)
    monkeypatch.setattr(line_dedup, "COMMON_SHARE", 10)
    texts = made_up_lines(range(80), 1) + ODD_TEXTS
    docs = docs_of(spark, texts)
    found = line_dedup.drop_repeated_lines(docs, line_dedup.index_lines(docs)).collect()
    assert sorted(map(tuple, found)) == plain_lines(texts)
    assert sum(r["n_dropped"] for r in found) > 50


def test_line_index_follows_documents(spark):
    first, second = made_up_lines(range(40), 2), made_up_lines(range(40, 80), 3)
    index = line_dedup.index_lines(docs_of(spark, first))
    both = line_dedup.add_documents(index, docs_of(spark, second))
    everything = docs_of(spark, first + second)
    found = line_dedup.drop_repeated_lines(everything, both).collect()
    assert sorted(map(tuple, found)) == plain_lines(first + second)
    # Deleting the later documents gives the first index back.
    back = line_dedup.delete_documents(both, docs_of(spark, second))
    found = line_dedup.drop_repeated_lines(docs_of(spark, first), back).collect()
    assert sorted(map(tuple, found)) == plain_lines(first)
    assert sorted(map(tuple, back.counts.collect())) == sorted(map(tuple, index.counts.collect()))


def test_lines_of_repeated_and_null_ids(spark):
    line = "a line of more than twenty characters"
    texts = [(1, line), (1, line), (None, line), (2, f"{line}\n{line}"), (None, "other")]
    docs = docs_of(spark, texts)
    found = line_dedup.drop_repeated_lines(docs, line_dedup.index_lines(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["n_dropped"]) for r in found) == [
        (0, 0), (0, 1), (1, 1), (1, 1), (2, 0)]


def test_cuckoo_filter_never_misses_a_member():
    rng = random.Random(4)
    hashes = [rng.getrandbits(64) for _ in range(cuckoo.BUCKETS * cuckoo.PER_BUCKET + 500)]
    kept = cuckoo.CuckooFilter()
    for h in hashes:
        kept.add(h)
    assert kept.overflow  # more members than slots
    for h in hashes[::2]:
        kept.remove(h)
    kept = cuckoo.CuckooFilter(kept.slots, kept.overflow)
    shards = cuckoo.FilterShards(2, [(1, kept.slots, kept.overflow)])

    def contains(values, shard=1):
        return shards.contains(np.full(len(values), shard), np.array(values, np.uint64))

    assert contains(hashes[1::2]).all()
    assert contains([rng.getrandbits(64) for _ in range(10_000)]).mean() < 0.01
    assert not contains(hashes, 0).any()


def plain_search(texts, items, limit=10):
    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    docs = [(i, Counter(words(t))) for i, t in texts]
    n_docs, total = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    held = Counter(w for _, c in docs for w in c)
    out = []
    for item, text in items:
        scored = []
        for i, uses in docs:
            score = 0
            for w in words(text):
                if uses[w]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                    factor = 100 - 75 + 75 * uses.total() * n_docs // total
                    score += weight * (10 ** 9 * uses[w] // (1000 * uses[w] + 8 * factor))
            if score:
                scored.append((-score, i))
        out += [(item, n, i, -s) for n, (s, i) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(out)


def made_up_prose(n, seed):
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("wört", "Ab", "x_", "z9") for b in range(60)]
    return [(i, " ".join(rng.choice(vocabulary[:rng.choice([20, 240])])
                         for _ in range(rng.choice([1, 8, 40, 300])))) for i in range(n)]


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 500])
def test_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "SLICE_DOCS", 16)
    monkeypatch.setattr(lexical_search, "MOST_PLACES", 64)  # with many collisions
    prose = made_up_prose(150, 5)
    texts = prose + [(i + 500, t) for i, t in prose[:20]] + ODD_TEXTS + [(904, "-- !")]
    items = [(i, t[:200]) for i, t in prose[::12]] + [(200, None), (201, "unseen"), (202, "?")]
    queries = spark.createDataFrame([(i, t, "q") for i, t in items],
                                    "item_id bigint, text string, query string")
    found = lexical_search.search(docs_of(spark, texts), queries, limit=7).collect()
    assert sorted(map(tuple, found)) == plain_search(texts, items, 7)


def plain_negatives(rows, is_anchor):
    used = [(i, k, [math.floor(256 * x) for x in v]) for i, v, k in rows
            if k is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (i, label, vector) in enumerate(used):
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, k == label)
                        for n, (j, k, v) in enumerate(used) if n != at and len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            inside = [(n, j) for n, j, same in scored if not same and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(i, positive, r, j, -p, -n) for r, (n, j) in enumerate(inside[:3], 1)]
    return sorted(out)


@pytest.fixture
def separate_partitions(spark):
    """Keep small shuffle partitions apart, as those of a large table are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("values", [None, 24 * 20])
def test_hard_negatives(spark, monkeypatch, separate_partitions, values):
    if values:  # with small tiles, anchors and rows meet piecewise
        monkeypatch.setattr(hard_negatives, "TILE_VALUES", values)
        monkeypatch.setattr(hard_negatives, "ANCHOR_VALUES", values // 4)
        monkeypatch.setattr(hard_negatives, "CELLS", 50)
    rng = np.random.default_rng(6)
    base = rng.standard_normal((5, 24))
    rows = [(i, (base[i % 5] + rng.standard_normal(24)).tolist(), i % 3) for i in range(160)]
    rows += [(i, rows[0][1], i % 3) for i in range(160, 190)]  # ties
    rows += [(200, None, 0), (210, [], 1), (220, [float("nan")] * 24, 1), (230, [None] * 24, 1),
             (240, rows[0][1], None), (250, [0.0] * 24, 1), (260, [1.0, 2.0], 1), (270, [1.0, 1.5], 1),
             (280, [1.0, 0.5], 2), (290, [1e300] * 24, 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    frame = frame.selectExpr("*", "1 AS id", "2 AS row", "3 AS anchor").repartition(3)
    found = hard_negatives.mine_hard_negatives(frame, frame.vec_id % 10 == 0).collect()
    # The vector of 1e300 is too long to take part.
    assert sorted(map(tuple, found)) == plain_negatives(rows[:-1], lambda i: i % 10 == 0)
    assert len(found) > 150


def test_empty_tables(spark):
    none = docs_of(spark, [])
    some = docs_of(spark, [(1, "word")])
    assert line_dedup.drop_repeated_lines(none, line_dedup.index_lines(none)).count() == 0
    for docs, queries in ((none, some), (some, none), (none, none)):
        assert lexical_search.search(docs, queries, query_id_col="doc_id").count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(vectors, vectors.vec_id % 2 == 0).count() == 0


def test_jobs_over_stored_tables(spark, tmp_path):
    texts = made_up_lines(range(30), 7) + ODD_TEXTS
    items = [(1, "Newsletter of TODAY"), (2, "line unique")]
    rng = np.random.default_rng(8)
    vectors = [(i, rng.standard_normal(8).tolist(), i % 10) for i in range(120)]
    docs_of(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>, label int").write.parquet(
        f"{tmp_path}/embeddings.parquet")

    found = corpus_jobs.repeated_line_removal(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [
        (i, n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, n, gone, t in plain_lines(texts)]
    found = corpus_jobs.benchmark_matches(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == plain_search(texts, items)
    found = corpus_jobs.training_negatives(spark, str(tmp_path)).collect()
    moved = [(i, v, (k + 1) % 10 if i % 7 == 0 else k) for i, v, k in vectors]
    assert sorted(map(tuple, found)) == plain_negatives(moved, lambda i: i % 50 == 0) != []
