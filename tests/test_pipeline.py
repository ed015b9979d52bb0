import tempfile

from featureprep.operators.vocabulary import VocabularyModel
from featureprep.plans import pipeline, pipeline_jobs, vocabulary_jobs
from featureprep.plans.profile_jobs import read_schema_rows
from featureprep.sources import files
from featureprep.sources.tables import read_table
from oracle import normalize


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def test_reloaded_transform_equals_fitted(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="fp-test-")
    model = vocabulary_jobs.fit_preprocessing(spark, sf_dir)
    model.save(pipeline.transform_path(out))
    loaded = VocabularyModel.load(spark, pipeline.transform_path(out))
    assert loaded.sizes == model.sizes
    assert _rows(loaded.vocabulary) == _rows(model.vocabulary)
    evals = read_table(spark, sf_dir, "eval_examples")
    assert _rows(loaded.transform(evals)) == _rows(vocabulary_jobs.apply_transform(spark, sf_dir))


def test_schema_precedence(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="fp-test-")
    declared = read_schema_rows(spark, sf_dir)
    train = read_table(spark, sf_dir, "train_examples")
    first = pipeline.resolve_schema(out, declared, train)
    assert [r["feature"] for r in first] == [r["feature"] for r in declared]
    again = pipeline.resolve_schema(out, None, train.limit(0))
    assert again == first
    model = vocabulary_jobs.fit_preprocessing(spark, sf_dir)
    model.save(pipeline.transform_path(out))
    assert pipeline.load_schema(out) == first
    fresh = tempfile.mkdtemp(prefix="fp-test-")
    inferred = pipeline.resolve_schema(fresh, None, train, ["label", "category"])
    assert {r["feature"] for r in inferred} == {"label", "category"}
    assert files.exists(pipeline.schema_path(fresh))


def test_preprocessing_counts_add_up(spark, sf_dir):
    counts = {(r["split"], r["feature"]): r
              for r in pipeline_jobs.run_preprocessing(spark, sf_dir).collect()}
    rates = {r["feature"]: r for r in vocabulary_jobs.eval_oov_rate(spark, sf_dir).collect()}
    for feature, r in rates.items():
        assert counts[("eval", feature)]["n_tokens"] == r["n_tokens"]
        assert counts[("eval", feature)]["n_oov"] == r["n_oov"]


def test_record_files_decide_a_missing_schema(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="fp-test-")
    listing = read_table(spark, sf_dir, "record_files")
    params = pipeline_jobs.PREPROCESSING_PARAMS
    pipeline.vocab_transform_job(listing, out, explicit_schema=None, params=params)
    found = pipeline.load_schema(out)
    declared = {r["feature"]: r["kind"] for r in read_schema_rows(spark, sf_dir)}
    kinds = {r["feature"]: r["kind"] for r in found}
    assert {f: kinds.get(f) for f in declared} == declared
    rows = pipeline.read_encoded_splits(spark, out, found).count()
    pipeline.vocab_transform_job(listing, out, explicit_schema=None, params=params, num_shards=3)
    assert pipeline.load_schema(out) == found
    assert pipeline.read_encoded_splits(spark, out, found).count() == rows > 0
