
import duckdb

from featureprep.plans import batch_jobs, profile_jobs


def _duck(sf_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.sql(sql.replace("{dir}", sf_dir)).fetchall()


def test_approx_distinct_within_bound(spark, sf_dir):
    exact = dict(_duck(sf_dir, """
        SELECT f, count(DISTINCT v) FROM (
          SELECT 'query_tokens' f, unnest(query_tokens) v FROM '{dir}/train_examples.parquet'
          UNION ALL SELECT 'title_tokens', unnest(title_tokens) FROM '{dir}/train_examples.parquet'
          UNION ALL SELECT 'category', unnest(category) FROM '{dir}/train_examples.parquet')
        GROUP BY f"""))
    for r in profile_jobs.approx_distinct_tokens(spark, sf_dir).collect():
        assert abs(r["approx_distinct"] - exact[r["feature"]]) <= 0.05 * exact[r["feature"]]


def test_approx_quantiles_within_rank_bound(spark, sf_dir):
    values = {}
    for f, v in _duck(sf_dir, """
        SELECT 'dense', CAST(unnest(dense) AS DOUBLE) FROM '{dir}/train_examples.parquet'
        UNION ALL SELECT 'tag_ids', CAST(unnest(tag_ids) AS DOUBLE) FROM '{dir}/train_examples.parquet'
        UNION ALL SELECT 'weight', CAST(weight AS DOUBLE) FROM '{dir}/train_examples.parquet'
        UNION ALL SELECT 'label', CAST(label AS DOUBLE) FROM '{dir}/train_examples.parquet'"""):
        if v is not None and v == v:
            values.setdefault(f, []).append(v)
    for r in profile_jobs.approx_value_quantiles(spark, sf_dir).collect():
        vs = sorted(values[r["feature"]])
        n = len(vs)
        lo = sum(1 for x in vs if x < r["value"])
        hi = sum(1 for x in vs if x <= r["value"])
        assert hi > lo, "value must occur"
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, sf_dir):
    counts = dict(_duck(sf_dir, """SELECT t, count(*) FROM (SELECT unnest(title_tokens) t
                                   FROM '{dir}/train_examples.parquet') GROUP BY t"""))
    total = sum(counts.values())
    got = {r["token"]: r["approx_count"] for r in profile_jobs.approx_top_tokens(spark, sf_dir).collect()}
    for t, c in counts.items():
        if c >= 0.005 * total:
            assert t in got
        if c < 0.004 * total:
            assert t not in got
    for t, c in got.items():
        assert abs(c - counts[t]) <= 0.001 * total


def test_dedupe_keeps_latest_delivery(spark, sf_dir):
    latest = dict(_duck(sf_dir, """SELECT example_id, max(ingested_at) FROM
                                   '{dir}/train_examples.parquet' GROUP BY example_id"""))
    rows = profile_jobs.dedupe_examples(spark, sf_dir).collect()
    assert len(rows) == len(latest) == len({r["example_id"] for r in rows})
    assert all(r["ingested_at"] == latest[r["example_id"]] for r in rows)


def test_split_sizes_exact_and_independent_of_partitioning(spark, sf_dir):
    first = {r["row_id"]: r["part"] for r in batch_jobs.split_dataset(spark, sf_dir).collect()}
    n = len(first)
    m = n * 8 // 10
    sizes = {p: sum(1 for v in first.values() if v == p) for p in ("train", "validation", "test")}
    assert sizes == {"train": m * 8 // 10, "validation": m - m * 8 // 10, "test": n - m}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = {r["row_id"]: r["part"] for r in batch_jobs.split_dataset(spark, sf_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == first


def test_padded_batches_are_rectangular(spark, sf_dir):
    batches = batch_jobs.padded_label_batches(spark, sf_dir).orderBy("batch_id").collect()
    labeled = _duck(sf_dir, "SELECT count(*) FROM '{dir}/train_examples.parquet' WHERE label IS NOT NULL")[0][0]
    assert sum(len(b["labels"]) for b in batches) == labeled
    assert all(len(b["labels"]) == 32 for b in batches[:-1])
    for b in batches:
        widths = {len(ids) for ids in b["ids"]}
        assert len(widths) == 1
        assert all(w is not None for w in b["weights"])


def test_approx_categories_per_user_within_bound(spark, sf_dir):
    rows = _duck(sf_dir, """
        WITH t AS (SELECT user_id, category FROM '{dir}/train_examples.parquet'),
        n AS (SELECT user_id, count(*) AS n_rows FROM t GROUP BY user_id),
        c AS (SELECT user_id, count(DISTINCT v) AS k FROM (SELECT user_id, unnest(category) AS v FROM t)
              GROUP BY user_id)
        SELECT n.user_id, n.n_rows, coalesce(c.k, 0) FROM n LEFT JOIN c
        ON n.user_id IS NOT DISTINCT FROM c.user_id""")
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = profile_jobs.approx_category_share_by_user(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n_rows, k = exact[r["user_id"]]
        assert r["n_rows"] == n_rows
        assert abs(r["approx_categories"] - k) <= 0.05 * k
