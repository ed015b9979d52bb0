"""Stages of the corpus pipeline on small made-up rows with repeated and null ids."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, None, len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def left(found):
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)


def test_one_of_repeated_rows_stays(spark, tmp_path):
    words = [" ".join(random.Random(i).choices("abcdefghijklmnop", k=60)) for i in range(5)]
    rows = [(1, words[0]), (1, words[0]), (1, words[1]), (None, words[2]), (None, words[2]),
            (None, words[3]), (7, words[4]), (6, words[4])]
    expected = sorted([(1, words[0]), (1, words[1]), (None, words[2]), (None, words[3]),
                       (6, words[4])], key=str)
    docs_of(spark, rows).write.parquet(f"{tmp_path}/docs")
    stored = spark.read.parquet(f"{tmp_path}/docs")
    numbers = [r["row"] for r in corpus_pipeline.with_row_keys(spark, stored).collect()]
    assert len(set(numbers)) == len(rows) and max(numbers) >= 1 << 40
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies):
        for docs in (docs_of(spark, rows), stored):
            assert left(stage(spark, docs, "")) == expected


def test_passages_are_cut_from_rows_with_null_and_repeated_ids(spark):
    passage = "".join(random.Random(9).choices("abcdefgh ", k=300))
    rows = [(None, "1" + passage), (None, "2"), (3, "3" + passage), (3, "4"), (5, None)]
    found = corpus_pipeline.cut_repeated_passages(spark, docs_of(spark, rows), "")
    assert left(found) == sorted([(None, "1"), (None, "2"), (3, "3"), (3, "4")], key=str)


def test_texts_with_letters_stay_without_labels(spark):
    rows = [(1, "some words"), (2, "12 ."), (3, None), (4, ""), (None, "1 é\n"), (6, "漢")]
    found = corpus_pipeline.keep_known_languages(spark, docs_of(spark, rows), "")
    assert left(found) == sorted([(1, "some words"), (None, "1 é\n"), (6, "漢")], key=str)


def test_stages_keep_columns_with_names_of_their_own(spark, tmp_path):
    # Texts made up for the test.
    rows = [(i, f"{word} is the first word of this text and no other, which ends in {word}s", "en")
            for i, word in enumerate(["apple", "river", "stone", "apple"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").selectExpr(
        "*", "'s' AS source", "length(text) AS n_chars", "doc_id * 2 AS row", "'k' AS key",
        "'d' AS document", "'r' AS _row", "'l' AS lang_pred", "0.5 AS score", "'o' AS others")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        kept = {r["doc_id"]: r for r in found.collect()}
        assert {0, 1, 2} <= kept.keys()
        assert all((r["row"], r["key"], r["document"], r["lang_pred"], r["others"])
                   == (2 * i, "k", "d", "l", "o") for i, r in kept.items())
