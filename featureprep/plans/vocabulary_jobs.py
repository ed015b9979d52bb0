"""Vocabulary jobs over the example tables and documents.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame; nothing is collected except vocabulary
sizes and, when they pass the broadcast bound, the vocabularies themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureprep.operators.vocabulary import (
    VocabularyEncoder,
    VocabularyModel,
    VocabularyParams,
    extend_vocabularies,
    model_from_table,
    rank_vocabulary,
    token_counts,
)
from featureprep.session import spread, work_dir
from featureprep.sources.tables import read_table

# The four token features of the example tables and the preprocessing
# settings they are encoded with: ranked vocabularies cut at 10,000 tokens,
# tokens seen fewer than 3 times dropped, one shared OOV id per feature.
TOKEN_FEATURES = ["query_tokens", "title_tokens", "category", "tag_ids"]
PREPROCESSING_PARAMS = VocabularyParams(top_k=10_000, frequency_threshold=3, num_oov_buckets=1)


def _single_vocabulary(df: DataFrame, feature: str, *, top_k=None,
                       frequency_threshold=None) -> DataFrame:
    counts = token_counts(df.select(feature), [feature])
    ranked = rank_vocabulary(counts, [feature], top_k=top_k,
                             frequency_threshold=frequency_threshold)
    return ranked.select("token", "frequency", "id")


def vocab_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full title-token vocabulary of the training split, no cut."""
    train = read_table(spark, data_dir, "train_examples")
    return _single_vocabulary(train, "title_tokens")


def vocab_min_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query-token vocabulary keeping tokens seen at least 5 times."""
    train = read_table(spark, data_dir, "train_examples")
    return _single_vocabulary(train, "query_tokens", frequency_threshold=5)


def vocab_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 most frequent query tokens, numbered by rank."""
    train = read_table(spark, data_dir, "train_examples")
    return _single_vocabulary(train, "query_tokens", top_k=1_000)


def vocab_integer_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer tag vocabulary, values ranked by their decimal spelling."""
    train = read_table(spark, data_dir, "train_examples")
    vocab = _single_vocabulary(train, "tag_ids", frequency_threshold=2)
    return vocab.select(F.col("token").cast("bigint").alias("tag"), "frequency", "id")


def _saved_model(spark: SparkSession, data_dir: str, features, num_oov_buckets: int
                 ) -> VocabularyModel:
    saved = read_table(spark, data_dir, "saved_vocabulary").dropDuplicates(["feature", "token"])
    return model_from_table(saved.filter(F.col("feature").isin(list(features))), features,
                            VocabularyParams(num_oov_buckets=num_oov_buckets))


def vocab_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode evaluation title tokens with the saved vocabulary, -1 when unknown."""
    model = _saved_model(spark, data_dir, ["title_tokens"], num_oov_buckets=0)
    evals = read_table(spark, data_dir, "eval_examples").select(
        "example_id", "ingested_at", "title_tokens")
    return model.transform(evals).withColumnRenamed("title_tokens", "title_ids")


def vocab_oov_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode evaluation query tokens, hashing unknown ones into 10 extra ids."""
    model = _saved_model(spark, data_dir, ["query_tokens"], num_oov_buckets=10)
    evals = read_table(spark, data_dir, "eval_examples").select(
        "example_id", "ingested_at", "query_tokens")
    return model.transform(evals).withColumnRenamed("query_tokens", "query_ids")


def fit_preprocessing(spark: SparkSession, data_dir: str) -> VocabularyModel:
    """Fit the four token vocabularies on the training split."""
    train = read_table(spark, data_dir, "train_examples")
    return VocabularyEncoder(TOKEN_FEATURES, PREPROCESSING_PARAMS).fit(train)


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the four token features encoded in place."""
    model = fit_preprocessing(spark, data_dir)
    return model.transform(read_table(spark, data_dir, "train_examples"))


def fit_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted state: one row per feature and kept token.

    The vocabularies are fitted as a ``pyspark.ml`` pipeline stage on the
    training split only; the transformed training rows are written beside
    the run (``<work>/train_transformed``) and the fitted vocabularies are
    returned.
    """
    from pyspark.ml import Pipeline

    from featureprep.operators.ml import TokenVocabulary
    from featureprep.session import work_dir

    train = read_table(spark, data_dir, "train_examples")
    p = PREPROCESSING_PARAMS
    stage = TokenVocabulary(features=TOKEN_FEATURES, topK=p.top_k,
                            frequencyThreshold=p.frequency_threshold,
                            numOovBuckets=p.num_oov_buckets)
    fitted = Pipeline(stages=[stage]).fit(train)
    fitted.transform(train).write.parquet(work_dir(spark, "fit_transform") + "/train_transformed")
    return fitted.stages[0].vocabulary.select("feature", "token", "frequency", "id")


def fit_and_transform_training(spark: SparkSession, data_dir: str
                               ) -> tuple[VocabularyModel, DataFrame]:
    """Fit on the training split and return the model with the encoded rows."""
    train = read_table(spark, data_dir, "train_examples")
    model = VocabularyEncoder(TOKEN_FEATURES, PREPROCESSING_PARAMS).fit(train)
    return model, model.transform(train)


def apply_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation rows encoded with the vocabularies fitted on training rows."""
    model = fit_preprocessing(spark, data_dir)
    return model.transform(read_table(spark, data_dir, "eval_examples"))


def _below(bound: int):
    def test(x):
        return x < F.lit(bound)
    return test


def _at_least(bound: int):
    def test(x):
        return x >= F.lit(bound)
    return test


def oov_counts(encoded: DataFrame, model: VocabularyModel, columns: dict[str, str]
               ) -> DataFrame:
    """Per encoded column: ``(feature, n_tokens, n_oov)`` summed over rows."""
    parts = []
    for name, feature in columns.items():
        ids = F.col(name)
        # Without buckets an unknown token is -1; otherwise its id is at least
        # the vocabulary size.
        if model.params.num_oov_buckets <= 0:
            is_oov = _below(0)
        else:
            is_oov = _at_least(model.size_of(feature))
        parts.append(F.struct(
            F.lit(name).alias("feature"),
            F.coalesce(F.size(ids), F.lit(0)).cast("bigint").alias("n_tokens"),
            F.coalesce(F.size(F.filter(ids, is_oov)), F.lit(0)).cast("bigint").alias("n_oov")))
    exploded = encoded.select(F.explode(F.array(*parts)).alias("_c")).select("_c.*")
    return exploded.groupBy("feature").agg(F.sum("n_tokens").alias("n_tokens"),
                                           F.sum("n_oov").alias("n_oov"))


def eval_oov_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, evaluation tokens outside the training vocabulary."""
    model = fit_preprocessing(spark, data_dir)
    encoded = model.transform(read_table(spark, data_dir, "eval_examples").select(*TOKEN_FEATURES))
    counts = oov_counts(encoded, model, {f: f for f in TOKEN_FEATURES})
    return counts.select(
        "feature", "n_tokens", "n_oov",
        F.when(F.col("n_tokens") > 0, F.col("n_oov") / F.col("n_tokens")).alias("oov_rate"))


def token_coverage_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, evaluation title tokens covered by the training vocabulary."""
    train = read_table(spark, data_dir, "train_examples")
    params = VocabularyParams(top_k=1_000, frequency_threshold=2, num_oov_buckets=1)
    model = VocabularyEncoder(["title_tokens"], params).fit(train.select("title_tokens"))
    size = model.size_of("title_tokens")
    evals = read_table(spark, data_dir, "eval_examples").select("user_id", "title_tokens")
    encoded = model.transform(evals)
    ids = F.col("title_tokens")
    return encoded.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(F.size(ids)), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.sum(F.size(F.filter(ids, lambda x: x < F.lit(size)))), F.lit(0))
        .cast("bigint").alias("n_covered"))


def vocab_drift_vs_saved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh top-5,000 title vocabulary against the saved one."""
    train = read_table(spark, data_dir, "train_examples")
    fresh = _single_vocabulary(train, "title_tokens", top_k=5_000).select(
        "token", F.col("id").alias("new_id"))
    saved = (read_table(spark, data_dir, "saved_vocabulary")
             .filter(F.col("feature") == "title_tokens")
             .dropDuplicates(["token"])
             .select("token", F.col("id").alias("saved_id")))
    both = saved.join(fresh, on="token", how="full_outer")
    status = (F.when(F.col("saved_id").isNotNull() & F.col("new_id").isNotNull(), "kept")
              .when(F.col("new_id").isNotNull(), "added").otherwise("dropped"))
    return both.select("token", "saved_id", "new_id", status.alias("status"))


def encode_heldout_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word vocabulary of training documents applied to held-out documents.

    Text is split on single spaces, keeping empty pieces.  Documents with
    ``doc_id mod 5 = 0`` are held out; the vocabulary (count at least 2, top
    1,000, one OOV id) is learned on the rest.
    """
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                  "doc_id").select("doc_id", F.split(F.col("text"), " ", -1).alias("tokens"))
    held_out = F.pmod(F.col("doc_id"), F.lit(5)) == 0
    params = VocabularyParams(top_k=1_000, frequency_threshold=2, num_oov_buckets=1)
    model = VocabularyEncoder(["tokens"], params).fit(docs.filter(~held_out))
    size = model.size_of("tokens")
    encoded = model.transform(docs.filter(held_out))
    # A document without text keeps its row: no ids and no tokens.
    return encoded.select(
        "doc_id", F.col("tokens").alias("ids"),
        F.coalesce(F.size("tokens"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.size(F.filter("tokens", lambda x: x == F.lit(size))), F.lit(0))
        .cast("bigint").alias("n_oov"))


# Vocabulary sizes at which coverage is reported.
COVERAGE_LADDER = [10, 100, 1_000, 10_000, 100_000]


def vocab_coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training token occurrences the top k tokens cover, per feature.

    Helps choose ``top_k``: for each token feature and each k of the ladder,
    the tokens kept, the occurrences they cover, all valid occurrences and
    the covered share.  Ranks and cumulative counts come from one distributed
    sort of the counted tokens.
    """
    from featureprep.functions.tokens import rank_order
    from featureprep.operators.indexing import with_running_totals

    train = read_table(spark, data_dir, "train_examples")
    counts = token_counts(train, TOKEN_FEATURES).withColumn("_one", F.lit(1))
    ranked = with_running_totals(counts, rank_order(),
                                 {"position": "_one", "covered_before": "frequency"},
                                 group="feature")
    hits = ranked.filter(F.col("position").isin([k - 1 for k in COVERAGE_LADDER])).select(
        "feature", (F.col("position") + 1).alias("k"),
        (F.col("covered_before") + F.col("frequency")).alias("covered"))
    totals = counts.groupBy("feature").agg(F.sum("frequency").alias("total"),
                                           F.count(F.lit(1)).alias("size"))
    grid = totals.select("feature", "total", "size", F.explode(
        F.array(*[F.lit(k).cast("bigint") for k in COVERAGE_LADDER])).alias("k"))
    out = grid.join(hits, ["feature", "k"], "left")
    covered = F.coalesce(F.col("covered"), F.col("total"))
    return out.select("feature", "k", F.least(F.col("k"), F.col("size")).alias("kept"),
                      covered.cast("bigint").alias("covered"),
                      F.col("total").cast("bigint").alias("total"),
                      (covered / F.col("total")).alias("coverage"))


# New tokens join a saved vocabulary once they occur this often.
EXTENSION_THRESHOLD = 3


def extend_saved_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved vocabulary with new training tokens behind the old ones.

    Saved ids stay, so models trained on them remain usable.  The result is saved
    for encoding jobs to load.
    """
    extended = extend_vocabularies(read_table(spark, data_dir, "saved_vocabulary"),
                                   read_table(spark, data_dir, "train_examples"),
                                   TOKEN_FEATURES, EXTENSION_THRESHOLD)
    model_from_table(extended, TOKEN_FEATURES, VocabularyParams(num_oov_buckets=1)).save(
        work_dir(spark, "extend_saved_vocabulary"))
    return extended.select("feature", "token", "id", "frequency", "added")
