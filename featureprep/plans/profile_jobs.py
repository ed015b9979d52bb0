"""Profiling and data-quality jobs over the example tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureprep.functions.tokens import epoch_micros
from featureprep.operators import profile
from featureprep.plans import pipeline
from featureprep.session import work_dir
from featureprep.sources.tables import read_table

# Feature sets of the example tables, by role.
STRING_FEATURES = ["query_tokens", "title_tokens", "category"]
NUMERIC_FEATURES = ["tag_ids", "label", "dense", "weight"]
PROFILED_FEATURES = STRING_FEATURES + NUMERIC_FEATURES
LIST_FEATURES = ["query_tokens", "title_tokens", "category", "tag_ids", "dense"]
# Columns that identify or order rows rather than describe the example.
NON_FEATURES = ["example_id", "ingested_at"]

# Share of all title-token occurrences above which a token is a heavy hitter.
HEAVY_HITTER_SHARE = 0.005


def _train(spark, data_dir):
    return read_table(spark, data_dir, "train_examples")


def profile_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: kind, rows with and without it, values per present row."""
    return profile.presence(_train(spark, data_dir), PROFILED_FEATURES)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric feature: mean, population std, zeros, NaNs, min, median, max."""
    return profile.numeric_summary(_train(spark, data_dir), NUMERIC_FEATURES)


def profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width buckets of every numeric feature."""
    return profile.equal_width_histogram(_train(spark, data_dir), NUMERIC_FEATURES, 10)


def profile_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per string feature: values, distinct values, empty values, byte lengths."""
    return profile.string_summary(_train(spark, data_dir), STRING_FEATURES)


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent values of each string feature."""
    return profile.top_values(_train(spark, data_dir), STRING_FEATURES, 20)


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind, presence, value-count bounds and small domain of every feature.

    The schema, one row per feature, is also saved where later runs look for it.
    """
    train = _train(spark, data_dir)
    features = [c for c in train.columns if c not in NON_FEATURES]
    inferred = profile.infer_schema(train, features)
    rows = inferred.collect()
    pipeline.save_schema(pipeline.declared_rows(rows), work_dir(spark, "infer_schema"))
    return spark.createDataFrame(rows, inferred.schema)


def read_schema_rows(spark: SparkSession, data_dir: str) -> list[dict]:
    """The declared input schema, one dict per feature (a small fixed table)."""
    rows = read_table(spark, data_dir, "input_schema").collect()
    return [r.asDict() for r in rows]


def refresh_saved_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loosen a saved schema where the training data has outgrown it, save it in
    place of the old one and report what changed."""
    out = work_dir(spark, "refresh_saved_schema")
    pipeline.save_schema(read_schema_rows(spark, data_dir), out)
    rows = pipeline.refresh_schema(out, _train(spark, data_dir))
    return pipeline.schema_frame(spark, rows, changed="array<string>")


def validate_examples_against_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation rows per feature and anomaly against the declared schema."""
    schema_rows = read_schema_rows(spark, data_dir)
    evals = read_table(spark, data_dir, "eval_examples")
    counts = profile.validation_counts(evals, schema_rows)
    return profile.anomalies(counts, schema_rows)


def feature_presence_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day (UTC) and feature: rows and rows carrying the feature."""
    train = _train(spark, data_dir)
    parts = [F.struct(F.lit(f).alias("feature"), F.col(f).isNotNull().alias("present"))
             for f in PROFILED_FEATURES]
    long = train.select(F.to_date("logged_at").alias("day"),
                        F.explode(F.array(*parts)).alias("_p"))
    return long.groupBy("day", F.col("_p.feature").alias("feature")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("_p.present"), F.lit(1))).alias("n_present"))


def train_eval_category_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category value shares in training against evaluation, with their difference."""
    def shares(name: str, prefix: str) -> DataFrame:
        values = read_table(spark, data_dir, name).select(F.explode("category").alias("value"))
        counts = values.groupBy("value").agg(F.count(F.lit(1)).alias(f"{prefix}_count"))
        # The split's total is one number; it is fetched and applied as a literal.
        total = values.count()
        return counts.withColumn(f"{prefix}_share",
                                 F.col(f"{prefix}_count") / F.lit(float(max(total, 1))))
    both = shares("train_examples", "train").join(
        shares("eval_examples", "eval"), "value", "full_outer")
    out = both.select(
        "value",
        F.coalesce("train_count", F.lit(0)).cast("bigint").alias("train_count"),
        F.coalesce("eval_count", F.lit(0)).cast("bigint").alias("eval_count"),
        F.coalesce("train_share", F.lit(0.0)).alias("train_share"),
        F.coalesce("eval_share", F.lit(0.0)).alias("eval_share"))
    return out.withColumn("diff", F.col("eval_share") - F.col("train_share"))


def train_split_statistics_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows, distinct examples, labeled rows, positives, logged range."""
    train = _train(spark, data_dir)
    return train.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("example_id").alias("n_examples"),
        F.count("label").alias("n_labeled"),
        F.count(F.when(F.col("label") == 1, F.lit(1))).alias("n_positive"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"))


def approx_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct count of each string feature (1% relative error)."""
    values = profile.pooled_strings(_train(spark, data_dir), STRING_FEATURES)
    return values.groupBy("feature").agg(
        F.approx_count_distinct("value", rsd=0.01).alias("approx_distinct"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of every numeric feature from a mergeable quantile sketch."""
    values = profile.pooled_numeric(_train(spark, data_dir), NUMERIC_FEATURES).filter(
        ~F.isnan("value"))
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    sketch = values.groupBy("feature").agg(
        F.percentile_approx("value", qs, 10_000).alias("values"))
    return sketch.select("feature", F.posexplode("values").alias("i", "value")).select(
        "feature", ((F.col("i") + 1) / F.lit(10.0)).alias("q"), "value")


def approx_value_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of values per present row for each list feature."""
    train = _train(spark, data_dir)
    parts = [F.struct(F.lit(f).alias("feature"), F.size(F.col(f)).alias("n"))
             for f in LIST_FEATURES]
    counts = (train.select(F.explode(F.array(*parts)).alias("_p")).select("_p.*")
              .filter(F.col("n") >= 0))
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    sketch = counts.groupBy("feature").agg(F.percentile_approx("n", qs, 10_000).alias("values"))
    return sketch.select("feature", F.posexplode("values").alias("i", "value_count")).select(
        "feature", ((F.col("i") + 1) / F.lit(10.0)).alias("q"),
        F.col("value_count").cast("bigint").alias("value_count"))


def approx_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title tokens making up at least 0.5% of all title-token occurrences.

    Counts are exact (partial aggregation keeps the shuffle to one row per
    token and task), which satisfies any approximation bound.  The total is
    one number, fetched first and applied as a literal threshold.
    """
    tokens = _train(spark, data_dir).select(F.explode("title_tokens").alias("token"))
    total = tokens.count()
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.filter(F.col("approx_count") >= F.lit(HEAVY_HITTER_SHARE * total))


def approx_category_share_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: rows and approximate distinct categories.

    One pass: ``posexplode_outer`` keeps every row once at position 0 (or
    null for empty lists), so rows and category sketches share one
    aggregation, combined map-side even for the hot user.  The sketch has
    4,096 registers (about 3 KB per user, 2% standard error); for the small
    counts a user has, its small-range correction is nearly exact.
    """
    train = _train(spark, data_dir)
    exploded = train.select("user_id", F.posexplode_outer("category").alias("pos", "value"))
    return exploded.groupBy("user_id").agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.lit(1))).alias("n_rows"),
        F.approx_count_distinct("value", rsd=0.02).alias("approx_categories"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: rows, late rows (over an hour), worst delay, over a day."""
    train = _train(spark, data_dir).filter(F.col("logged_at").isNotNull())
    types = dict((f.name, f.dataType) for f in train.schema.fields)
    delay = (epoch_micros(F.col("ingested_at"), types["ingested_at"])
             - epoch_micros(F.col("logged_at"), types["logged_at"])) / F.lit(1e6)
    return train.select(F.to_date("ingested_at").alias("day"), delay.alias("delay")).groupBy(
        "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("delay") > 3600, F.lit(1))).alias("n_late"),
        F.max("delay").alias("max_delay_seconds"),
        F.count(F.when(F.col("delay") > 86400, F.lit(1))).alias("n_late_over_day"))


def dedupe_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per example id: its latest delivery.

    A ``row_number`` window partitioned by example id needs one shuffle and
    one sort; each group holds an example's few deliveries, so no group can
    grow with the data.
    """
    train = _train(spark, data_dir)
    latest = Window.partitionBy("example_id").orderBy(F.col("ingested_at").desc())
    return (train.withColumn("_fp_rank", F.row_number().over(latest))
            .filter(F.col("_fp_rank") == 1).drop("_fp_rank"))


def split_label_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features as one struct, with label and weight moved out beside it."""
    from featureprep.operators.batching import split_label_weight as split
    return split(_train(spark, data_dir), label="label", weight="weight")
