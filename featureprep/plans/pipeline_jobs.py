"""Jobs around the saved transform and the end-to-end preprocessing runs.

Each job writes under a fresh folder below the session's shared checkpoint
folder and returns a DataFrame describing what it produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureprep.operators.preprocessing import Learned
from featureprep.operators.vocabulary import VocabularyModel, VocabularyParams, model_from_table
from featureprep.plans import pipeline
from featureprep.plans.profile_jobs import read_schema_rows
from featureprep.plans.vocabulary_jobs import (
    PREPROCESSING_PARAMS,
    TOKEN_FEATURES,
    fit_preprocessing,
)
from featureprep.session import work_dir
from featureprep.sources import files
from featureprep.sources.tables import read_table



def save_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save next to an existing input schema, read back and summarize."""
    out = work_dir(spark, "save_transform")
    pipeline.save_schema(read_schema_rows(spark, data_dir), out)
    model = fit_preprocessing(spark, data_dir)
    model.save(pipeline.transform_path(out))
    if not files.exists(pipeline.schema_path(out)):
        raise RuntimeError("saving the transform removed the input schema")
    loaded = VocabularyModel.load(spark, pipeline.transform_path(out))
    return pipeline.transform_summary(loaded)


def fit_and_save_transform(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """First job: fit on the training split and save the transform."""
    fit_preprocessing(spark, data_dir).save(pipeline.transform_path(output_dir))


def apply_saved_transform(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Later job: load the saved transform and encode the evaluation split.

    Reads only ``eval_examples``; the training split is not touched.
    """
    model = VocabularyModel.load(spark, pipeline.transform_path(output_dir))
    return model.transform(read_table(spark, data_dir, "eval_examples"))


def apply_reloaded_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation rows encoded by a transform saved by an earlier job."""
    out = work_dir(spark, "apply_reloaded_transform")
    fit_and_save_transform(spark, data_dir, out)
    return apply_saved_transform(spark, data_dir, out)


def resolve_input_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit schema copied into the output, then returned from the saved copy."""
    out = work_dir(spark, "resolve_input_schema")
    pipeline.resolve_schema(out, read_schema_rows(spark, data_dir))
    return pipeline.schema_frame(spark, pipeline.resolve_schema(out, None))


def run_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explicit schema, fit on train, write both splits and the transform."""
    out = work_dir(spark, "run_preprocessing")
    return pipeline.run_preprocessing(
        read_table(spark, data_dir, "train_examples"), read_table(spark, data_dir, "eval_examples"),
        out, features=TOKEN_FEATURES, params=PREPROCESSING_PARAMS,
        explicit_schema=read_schema_rows(spark, data_dir))


def lower_and_scale(df: DataFrame, learned: Learned) -> DataFrame:
    """Title ids without regard to case, and dense features in standard units.

    ``title_ids`` has the ids of the lower-cased title tokens, and ``dense`` each
    value less the mean of its list position, divided by the deviation there.
    Values at a position that has no deviation become 0; NaN stays NaN.
    """
    lowered = df.withColumn("title_ids", F.transform("title_tokens", F.lower))
    titles = learned.vocabulary("titles", lowered, ["title_ids"],
                                VocabularyParams(top_k=10_000, num_oov_buckets=1))
    values = df.select(F.posexplode(F.col("dense").cast("array<double>")).alias("position", "x"))
    moments = {r["position"]: r for r in learned.rows("moments", values.where(
        "not isnan(x)").groupBy("position").agg(F.avg("x").alias("mean"),
                                                F.stddev_pop("x").alias("deviation")))}

    def known(name: str) -> Column:
        """The moments by list position; 0 where the training rows had no value."""
        return F.array(*[F.lit(moments[i][name] if i in moments else 0.0)
                         for i in range(max(moments, default=-1) + 1)]).cast("array<double>")

    def scale(x: Column, i: Column) -> Column:
        deviation = F.get(known("deviation"), i)
        return (F.when(x.isNull() | F.isnan(x), x)
                .when(deviation > 0, (x - F.get(known("mean"), i)) / deviation).otherwise(0.0))

    return titles.transform(lowered).withColumn(
        "dense", F.transform(F.col("dense").cast("array<double>"), scale))


def run_custom_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits after a preprocessing function of our own, fitted on train."""
    wanted = ["example_id", "title_tokens", "dense"]
    _, train, evals = pipeline.preprocess_splits(
        read_table(spark, data_dir, "train_examples").select(*wanted),
        read_table(spark, data_dir, "eval_examples").select(*wanted),
        work_dir(spark, "run_custom_preprocessing"), lower_and_scale)
    return (train.withColumn("split", F.lit("train"))
            .unionByName(evals.withColumn("split", F.lit("eval")))
            .select("split", "example_id", "title_ids", "dense"))


def vocab_transform_without_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record files to encoded record files under a schema inferred from the
    training files; per split and feature, what the accepted records hold."""
    out = work_dir(spark, "vocab_transform_without_schema")
    encoded = pipeline.vocab_transform_job(read_table(spark, data_dir, "record_files"), out,
                                           explicit_schema=None, params=PREPROCESSING_PARAMS)
    model = VocabularyModel.load(spark, pipeline.transform_path(out))
    return pipeline.feature_counts(encoded, pipeline.load_schema(out), model)


def vocab_transform_output(spark: SparkSession, data_dir: str, output_dir: str,
                           explicit: bool = True) -> DataFrame:
    """Run the record-file transform into ``output_dir`` and read its shards back."""
    rows = read_schema_rows(spark, data_dir) if explicit else None
    pipeline.vocab_transform_job(read_table(spark, data_dir, "record_files"), output_dir,
                                 explicit_schema=rows, params=PREPROCESSING_PARAMS)
    schema_rows = pipeline.load_schema(output_dir)
    back = pipeline.read_encoded_splits(spark, output_dir, schema_rows)
    return back.select(
        F.get(F.col("split"), 0).cast("string").alias("split"),
        F.get(F.col("file_id"), 0).alias("file_id"),
        F.get(F.col("record_index"), 0).alias("record_index"),
        F.get(F.col("example_id"), 0).alias("example_id"),
        *[F.col(f) for f in TOKEN_FEATURES])


def vocab_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record files to encoded record files with the saved transform."""
    return vocab_transform_output(spark, data_dir, work_dir(spark, "vocab_transform_job"))


def apply_saved_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluation rows encoded with a previously saved vocabulary, written as shards."""
    saved = read_table(spark, data_dir, "saved_vocabulary").dropDuplicates(["feature", "token"])
    model = model_from_table(saved.filter(F.col("feature").isin(TOKEN_FEATURES)), TOKEN_FEATURES,
                             VocabularyParams(num_oov_buckets=1))
    evals = read_table(spark, data_dir, "eval_examples").select(
        "example_id", "ingested_at", *TOKEN_FEATURES)
    encoded = model.transform(evals)
    pipeline.write_split(encoded, files.join(work_dir(spark, "apply_saved_transform_job"), "eval"))
    return encoded
