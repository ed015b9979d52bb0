import tempfile

from pyspark.ml import Pipeline, PipelineModel

from featureprep.operators.ml import TokenVocabulary, TokenVocabularyModel

# Small rows made up for the test, including an empty list and a null list.
TRAIN = [(1, ["a", "a", "b"], [3, 3]), (2, ["a", "c", ""], []), (3, None, [7])]
EVAL = [(9, ["a", "b", "z"], [3, 8]), (10, [], None)]
SCHEMA = "id long, words array<string>, tags array<bigint>"


def test_stage_in_pipeline_saves_and_reloads(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    evals = spark.createDataFrame(EVAL, SCHEMA)
    stage = TokenVocabulary(features=["words", "tags"], numOovBuckets=1)
    model = Pipeline(stages=[stage]).fit(train)
    direct = {r["id"]: (r["words"], r["tags"]) for r in model.transform(evals).collect()}
    assert direct[9] == ([0, 2, 3], [0, 2])
    assert direct[10] == ([], None)
    path = tempfile.mkdtemp(prefix="fp-test-") + "/pipeline"
    model.write().save(path)
    again = {r["id"]: (r["words"], r["tags"])
             for r in PipelineModel.load(path).transform(evals).collect()}
    assert again == direct
    only = model.stages[0]
    assert isinstance(only, TokenVocabularyModel)
    assert sorted((r["feature"], r["token"], r["id"]) for r in only.vocabulary.collect()) == [
        ("tags", "3", 0), ("tags", "7", 1), ("words", "a", 0), ("words", "b", 2),
        ("words", "c", 1)]
