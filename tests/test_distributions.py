"""Histograms of found features and loosened schemas, against plain Python."""

import math
from collections import Counter

from featureprep.operators import profile
from featureprep.operators.distributions import feature_histograms

FOUND = ("feature string, kind string, n_values bigint, bytes_values array<binary>, "
         "num_values array<double>")


def _rows(df, histogram):
    return {(r["feature"], r["kind"], r["bucket"]): r for r in df.collect()
            if r["histogram"] == histogram}


def test_histograms_of_numbers_and_counts(spark):
    values = [float(i * i % 101) for i in range(500)]
    rows = [("x", "int", 5, None, values[i:i + 5]) for i in range(0, 500, 5)]
    rows += [("x", "float", 3, None, [math.nan, math.inf, 2.5]), ("x", "float", 0, None, []),
             ("only_nan", "float", 1, None, [math.nan])]
    got = feature_histograms(spark.createDataFrame(rows, FOUND)).cache()
    standard, quantiles = _rows(got, "standard"), _rows(got, "quantiles")
    low, high = min(values), max(values)
    expected = Counter(min(9, int(10 * (v - low) / (high - low))) for v in values)
    assert {b: standard["x", "int", b]["count"] for b in range(10)} == {
        b: expected[b] for b in range(10)}
    ordered = sorted(values)
    for b in range(10):
        r = quantiles["x", "int", b]
        assert r["count"] is None and r["value"] is None
        for bound, at in ((r["low"], b), (r["high"], b + 1)):
            place = at * 50
            assert ordered[max(0, place - 5)] <= bound <= ordered[min(499, place + 5)]
    assert quantiles["x", "int", 0]["low"] == low and quantiles["x", "int", 9]["high"] == high
    # Only one number of this kind is finite.
    assert [standard["x", "float", b]["count"] for b in range(10)] == [1] + [0] * 9
    counts = _rows(got, "value_counts")
    assert (counts["x", "float", 0]["low"], counts["x", "float", 9]["high"]) == (0.0, 3.0)
    assert {k[:2] for k in standard} == {("x", "int"), ("x", "float")}
    assert ("only_nan", "float", 0) in counts


def test_rank_histogram_breaks_ties_by_falling_bytes(spark):
    words = [b"a", b"b", b"b", b"\xff", b"", b"a", b"c"]
    rows = [("w", "bytes", len(words), words, None), ("w", "bytes", 0, [], None)]
    got = _rows(feature_histograms(spark.createDataFrame(rows, FOUND), top=4), "rank")
    assert [(bytes(got["w", "bytes", b]["value"]), got["w", "bytes", b]["count"])
            for b in range(4)] == [(b"b", 2), (b"a", 2), (b"\xff", 1), (b"c", 1)]
    assert len(got) == 4


def test_no_records_have_no_histograms(spark):
    assert feature_histograms(spark.createDataFrame([], FOUND)).count() == 0


def test_numeric_summary_names_features_without_values(spark):
    df = spark.createDataFrame([([1.0, math.nan, 3.0], None), ([3.0, 0.0], None), (None, None)],
                               "x array<double>, y double")
    got = {r["feature"]: tuple(r)[1:] for r in profile.numeric_summary(df, ["x", "y"]).collect()}
    assert got["y"] == (0, 0, 0, None, None, None, None, None)
    assert got["x"][:3] == (4, 1, 1) and got["x"][5:] == (0.0, 1.0, 3.0)
    assert math.isclose(got["x"][3], 1.75) and math.isclose(got["x"][4], math.sqrt(1.6875))


def _setting(feature, fraction, low, high, domain=None):
    return {"feature": feature, "kind": "bytes", "min_fraction": fraction, "min_count": low,
            "max_count": high, "domain": domain}


def test_schema_is_loosened_only_where_rows_break_it(spark):
    df = spark.createDataFrame(
        [(["b", "é", "B"], 7, None), ([], 8, None), (None, 7, None), (["a"], None, None)],
        "words array<string>, number long, never string")
    schema = [_setting("words", 0.9, 1, 2, ["b", "a"]), _setting("number", 0.5, 1, 1, ["7"]),
              _setting("never", 0.1, 1, 1, ["x"]), _setting("missing", 0.0, 1, None)]
    rows = profile.loosen_schema(df, schema)
    words, number, never, missing = rows
    assert (words["min_fraction"], words["min_count"], words["max_count"]) == (0.75, 0, 3)
    assert words["domain"] == ["b", "a", "B", "é"]
    assert words["changed"] == ["domain", "max_count", "min_count", "min_fraction"]
    assert (number["domain"], number["changed"]) == (["7", "8"], ["domain"])
    assert (never["min_fraction"], never["changed"]) == (0.0, ["min_fraction"])
    assert missing["changed"] == []
    assert profile.anomalies(profile.validation_counts(df, rows), rows).count() == 0
    assert all(r["changed"] == [] for r in profile.loosen_schema(df, rows))
    assert all(r["changed"] == [] for r in profile.loosen_schema(df.limit(0), schema))
