import random

import pytest
from pyspark.sql import functions as F

from featureprep.operators import vocabulary as V
from featureprep.operators.indexing import with_row_index, with_running_total

# Training rows with repeats, an empty token, a token with a line break, an
# empty list and a null list; one evaluation row with unknown tokens.
TRAIN = [(1, ["a", "a", "b", ""]), (2, ["a", "c", "c", ""]), (3, ["b", "d", "x\ny"]),
         (4, []), (5, None)]
EVAL = [(10, ["a", "b", "c", "d", "z", ""]), (11, []), (12, None)]


def _frames(spark):
    schema = "id long, tokens array<string>"
    return spark.createDataFrame(TRAIN, schema), spark.createDataFrame(EVAL, schema)


@pytest.mark.parametrize("top_k,threshold,buckets,vocab,encoded", [
    (None, None, 0, ["a", "c", "b", "d"], [0, 2, 1, 3, -1, -1]),
    (None, 2, 1, ["a", "c", "b"], [0, 2, 1, 3, 3, 3]),
    (2, None, 0, ["a", "c"], [0, -1, 1, -1, -1, -1]),
    (2, None, 10, ["a", "c"], [0, 4, 1, 7, 9, 5]),
])
@pytest.mark.parametrize("broadcast", [True, False])
def test_fixed_vocabulary_cases(spark, monkeypatch, top_k, threshold, buckets, vocab, encoded,
                                broadcast):
    if not broadcast:
        monkeypatch.setattr(V, "BROADCAST_VOCAB_LIMIT", -1)
    train, evals = _frames(spark)
    params = V.VocabularyParams(top_k=top_k, frequency_threshold=threshold,
                                num_oov_buckets=buckets)
    model = V.VocabularyEncoder(["tokens"], params).fit(train)
    got = [r["token"] for r in model.vocabulary.orderBy("id").collect()]
    assert got == vocab
    out = {r["id"]: r["tokens"] for r in model.transform(evals).collect()}
    assert out[10] == encoded
    assert out[11] == [] and out[12] is None


def test_integer_tokens_rank_as_decimal_strings(spark):
    df = spark.createDataFrame([([999, 1000, -5, 999, 1000, -5, 7],)], "tags array<bigint>")
    model = V.VocabularyEncoder(["tags"]).fit(df)
    assert [r["token"] for r in model.vocabulary.orderBy("id").collect()] == ["999", "1000",
                                                                             "-5", "7"]
    assert model.transform(df).first()["tags"] == [0, 1, 2, 0, 1, 2, 3]


def test_row_index_matches_sorted_positions(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 20), rnd.choice("abc"), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, g string, i int")
    got = with_row_index(df, [F.col("k").desc(), F.col("i").asc()], group=["g"],
                         num_partitions=7).collect()
    for g in "abc":
        expected = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[0], r[2]))
        pos = {r["i"]: r["position"] for r in got if r["g"] == g}
        assert [pos[r[2]] for r in expected] == list(range(len(expected)))


def test_running_total_matches_prefix_sums(spark):
    rows = [("f" if i % 3 else "g", float(i % 17), i % 5 + 1) for i in range(300)]
    df = spark.createDataFrame(rows, "feature string, value double, cnt long")
    counts = df.groupBy("feature", "value").agg(F.sum("cnt").alias("cnt"))
    got = with_running_total(counts, [F.col("value").asc()], "cnt", group="feature",
                             num_partitions=5).collect()
    totals: dict = {}
    for f, v, c in rows:
        totals.setdefault(f, {}).setdefault(v, 0)
        totals[f][v] += c
    for r in got:
        expected = sum(c for v, c in totals[r["feature"]].items() if v < r["value"])
        assert r["before"] == expected


def test_running_max_matches_prefix_maxima(spark):
    rnd = random.Random(9)
    rows = [(i, rnd.choice([None, rnd.randint(-50, 10_000)])) for i in range(400)]
    df = spark.createDataFrame(rows, "pos long, v long")
    from featureprep.operators.indexing import with_running_max

    got = {r["pos"]: r["max_before"]
           for r in with_running_max(df, [F.col("pos").asc()], "v", num_partitions=6).collect()}
    best = None
    for pos, v in rows:
        assert got[pos] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_running_sum_kernel_carries_across_batches():
    import pyarrow as pa

    from featureprep.operators.indexing import _running_sum_fn

    rnd = random.Random(4)
    keys = sorted(rnd.choice("abcd") for _ in range(200))
    weights = [rnd.choice([None, 1, 2, 5]) for _ in keys]
    for group in ("g", None):
        batches, lo = [], 0
        while lo < len(keys):
            size = rnd.randint(1, 17)
            batches.append(pa.record_batch({"g": keys[lo:lo + size], "w": weights[lo:lo + size]}))
            lo += size
        got = [v for rb in _running_sum_fn(group, "w")(iter(batches))
               for v in rb.column("_fp_local").to_pylist()]
        expected, run, prev = [], 0, object()
        for k, w in zip(keys, weights):
            if group and k != prev:
                run = 0
            prev = k
            expected.append(run)
            run += w or 0
        assert got == expected


@pytest.mark.parametrize("top_k", [None, 3])
@pytest.mark.parametrize("broadcast", [True, False])
def test_odd_tokens_encode_alike_at_every_size(spark, monkeypatch, broadcast, top_k):
    # Two made-up tokens that are not valid UTF-8, and a feature with one value per row.
    if not broadcast:
        monkeypatch.setattr(V, "BROADCAST_VOCAB_BYTES", -1)
    rows = [(1, [b"\xff", b"\xff", b"\xfe"], "x"), (2, [b"\xff", b"\xfe", b"a"], "x"),
            (3, [], "y"), (4, None, None)]
    df = spark.createDataFrame(rows, "id long, raw array<binary>, one string").select(
        "id", F.col("raw").cast("array<string>").alias("tokens"), "one")
    model = V.VocabularyEncoder(["tokens", "one"], V.VocabularyParams(top_k=top_k)).fit(df)
    got = {r["id"]: (r["tokens"], r["one"]) for r in model.transform(df).collect()}
    assert got == {1: ([0, 0, 1], [0]), 2: ([0, 1, 2], [0]), 3: ([], [1]), 4: (None, None)}
