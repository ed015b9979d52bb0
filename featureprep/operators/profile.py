"""Feature profiling: presence, value counts, numeric and string statistics.

Every profile is a single pass that reshapes rows to a long form
``(feature, ...)`` with one ``explode`` over an array of per-feature structs
and then aggregates by feature.  Spark combines partial aggregates inside each
map task, so the shuffle carries a handful of rows per feature and task no
matter how many rows or how skewed the data is.  Exact medians, top values and
domains need the distinct values, which are ranked with the distributed
running total rather than in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureprep.functions.tokens import epoch_micros
from featureprep.operators.indexing import with_running_total

BYTES, INT, FLOAT = "bytes", "int", "float"


def kind_of(dtype: T.DataType) -> str:
    """Example feature kind of a Spark column type."""
    element = dtype.elementType if isinstance(dtype, T.ArrayType) else dtype
    if isinstance(element, (T.FloatType, T.DoubleType, T.DecimalType)):
        return FLOAT
    if isinstance(element, (T.LongType, T.IntegerType, T.ShortType, T.ByteType,
                            T.BooleanType, T.TimestampType, T.TimestampNTZType,
                            T.DateType)):
        return INT
    return BYTES


def value_count(col: Column, dtype: T.DataType) -> Column:
    """Values in one row: list length, 1 for a non-null scalar, null if absent."""
    if isinstance(dtype, T.ArrayType):
        return F.size(col).cast("bigint")
    return F.when(col.isNull(), F.lit(None).cast("bigint")).otherwise(F.lit(1).cast("bigint"))


def as_list(col: Column, dtype: T.DataType) -> Column:
    """A feature as a list: lists stay, scalars become one-value lists."""
    if isinstance(dtype, T.ArrayType):
        return col
    return F.when(col.isNull(), F.lit(None)).otherwise(F.array(col))


def numeric_values(col: Column, dtype: T.DataType) -> Column:
    """A numeric feature as ``array<double>``; timestamps as epoch microseconds."""
    element = dtype.elementType if isinstance(dtype, T.ArrayType) else dtype
    if isinstance(element, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(dtype, T.ArrayType):
            return F.transform(col, lambda t: epoch_micros(t, element).cast("double"))
        col, dtype = epoch_micros(col, element), T.LongType()
    return as_list(col, dtype).cast("array<double>")


def presence(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: kind, present and missing rows, and values per present row."""
    schema = df.schema
    parts = [F.struct(F.lit(f).alias("feature"), F.lit(kind_of(schema[f].dataType)).alias("kind"),
                      value_count(F.col(f), schema[f].dataType).alias("n"))
             for f in features]
    long = df.select(F.explode(F.array(*parts)).alias("_p")).select("_p.*")
    return long.groupBy("feature", "kind").agg(
        F.count("n").alias("n_present"),
        (F.count(F.lit(1)) - F.count("n")).alias("n_missing"),
        F.min("n").alias("min_count"),
        F.max("n").alias("max_count"),
        F.avg("n").alias("mean_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_values"))


def pooled_numeric(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, value double)`` for every value of every listed feature."""
    schema = df.schema
    parts = [F.struct(F.lit(f).alias("feature"),
                      numeric_values(F.col(f), schema[f].dataType).alias("values"))
             for f in features]
    return (df.select(F.explode(F.array(*parts)).alias("_p"))
            .select(F.col("_p.feature").alias("feature"), F.explode("_p.values").alias("value"))
            .filter(F.col("value").isNotNull()))


def pooled_strings(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, value string)`` for every value of every listed string feature."""
    schema = df.schema
    parts = []
    for f in features:
        dtype = schema[f].dataType
        col = as_list(F.col(f), dtype)
        element = dtype.elementType if isinstance(dtype, T.ArrayType) else dtype
        if not isinstance(element, T.StringType):
            col = col.cast("array<string>")
        parts.append(F.struct(F.lit(f).alias("feature"), col.alias("values")))
    return (df.select(F.explode(F.array(*parts)).alias("_p"))
            .select(F.col("_p.feature").alias("feature"), F.explode("_p.values").alias("value")))


def numeric_summary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per numeric feature: counts, NaNs, zeros, mean, population std, min, median, max.

    The values are read and counted once.  Everything else comes from the counted
    values, which are sorted with running totals, so that the exact median (the
    smallest value with at least half at or below it) needs no task to hold a
    feature's values.  A feature without values has a row of zero counts and nulls.
    """
    counts = pooled_numeric(df, features).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("cnt"))
    # NaN sorts after all numbers, so it doesn't move their running totals.
    ranked = with_running_total(counts, [F.col("value").asc()], "cnt", group="feature")
    value, cnt, is_nan = F.col("value"), F.col("cnt"), F.isnan("value")
    totals = ranked.groupBy("feature").agg(
        F.sum(F.when(~is_nan, cnt)).alias("n_values"), F.sum(F.when(is_nan, cnt)).alias("n_nan"),
        F.sum(F.when(value == 0, cnt)).alias("n_zeros"),
        (F.sum(F.when(~is_nan, value * cnt)) / F.sum(F.when(~is_nan, cnt))).alias("mean"),
        F.min(F.when(~is_nan, value)).alias("min"), F.max(F.when(~is_nan, value)).alias("max"))
    # One row per feature, so broadcasting the totals is safe.
    spread_and_middle = ranked.filter(~is_nan).join(F.broadcast(totals), "feature").groupBy(
        "feature").agg(
        F.sqrt(F.sum(cnt * F.pow(value - F.col("mean"), 2)) / F.first("n_values")).alias("std"),
        F.min(F.when((F.col("before") + cnt) * 2 >= F.col("n_values"), value)).alias("median"))
    named = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return (named.join(totals, "feature", "left").join(spread_and_middle, "feature", "left")
            .select("feature", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                 for c in ("n_values", "n_nan", "n_zeros")],
                    "mean", "std", "min", "median", "max"))


def equal_width_histogram(df: DataFrame, features: Sequence[str], buckets: int = 10
                          ) -> DataFrame:
    """Equal-width histogram of every numeric feature's non-NaN values.

    Bucket ``i`` spans ``lo + i*(hi-lo)/n`` to ``lo + (i+1)*(hi-lo)/n``; the
    maximum falls in the last bucket and a constant feature puts everything
    in bucket 0.  Every bucket is reported, empty ones with count 0.
    """
    return histogram_of(pooled_numeric(df, features).filter(~F.isnan("value")), ["feature"], buckets)


def histogram_of(values: DataFrame, keys: Sequence[str], buckets: int = 10) -> DataFrame:
    """:func:`equal_width_histogram` of a table of single values, per combination of ``keys``."""
    bounds = values.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    n = F.lit(buckets)
    width = F.col("hi") - F.col("lo")
    bucket = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor(n * (F.col("value") - F.col("lo")) / width), n - 1)).cast("int")
    # The bounds table has one row per feature, so broadcasting it is safe.
    counted = (values.join(F.broadcast(bounds), list(keys))
               .groupBy(*keys, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select(*keys, "lo", "hi",
                         F.explode(F.sequence(F.lit(0), n - 1)).alias("bucket"))
    i = F.col("bucket").cast("double")
    low = F.when(width == 0, F.col("lo")).otherwise(F.col("lo") + i * width / n)
    high = F.when(width == 0, F.col("lo")).otherwise(F.col("lo") + (i + 1) * width / n)
    return (grid.join(counted, [*keys, "bucket"], "left")
            .select(*keys, "bucket", low.alias("low"), high.alias("high"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def string_summary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per string feature: values, exact distinct values, empties and UTF-8 lengths."""
    values = pooled_strings(df, features).filter(F.col("value").isNotNull())
    nbytes = F.octet_length("value")
    return values.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_distinct("value").alias("n_distinct"),
        F.count(F.when(F.col("value") == "", F.lit(1))).alias("n_empty"),
        F.avg(nbytes).alias("mean_bytes"),
        F.max(nbytes).cast("bigint").alias("max_bytes"))


def top_values(df: DataFrame, features: Sequence[str], k: int = 20) -> DataFrame:
    """The ``k`` most frequent values per feature, ties by value bytes descending.

    Spark keeps the best ``k`` of each feature in every task before the
    shuffle, so the ranking window sees few rows.
    """
    values = pooled_strings(df, features).filter(F.col("value").isNotNull())
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), F.col("value").desc()]
    w = Window.partitionBy("feature").orderBy(*order)
    return (counts.select("feature", F.row_number().over(w).alias("rank"), "value", "count")
            .filter(F.col("rank") <= F.lit(k)))


def small_domains(df: DataFrame, features: Sequence[str], limit: int = 100) -> DataFrame:
    """``(feature, domain)`` for string features with at most ``limit`` distinct values.

    Distinct values are counted per feature first; only features under the
    limit have their values gathered, so a gathered list never exceeds it.
    """
    return domains_of(pooled_strings(df, features), limit)


def domains_of(values: DataFrame, limit: int) -> DataFrame:
    """:func:`small_domains` of ``(feature, value)`` rows."""
    values = values.filter(F.col("value").isNotNull()).distinct()
    sizes = values.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    small = sizes.filter(F.col("n") <= F.lit(limit)).select("feature")
    return (values.join(F.broadcast(small), "feature")
            .groupBy("feature").agg(F.array_sort(F.collect_list("value")).alias("domain")))


def infer_schema(df: DataFrame, features: Sequence[str], domain_limit: int = 100) -> DataFrame:
    """Kind, presence, value-count bounds and small string domain per feature."""
    total = F.col("n_present") + F.col("n_missing")
    prof = presence(df, features)
    domains = small_domains(df, [f for f in features if kind_of(df.schema[f].dataType) == BYTES],
                            domain_limit)
    return (prof.join(domains, "feature", "left")
            .select("feature", "kind",
                    (F.col("n_present") / total).alias("presence_fraction"),
                    (F.col("n_missing") == 0).alias("required"),
                    "min_count", "max_count",
                    ((F.col("min_count") == 1) & (F.col("max_count") == 1)).alias("single_valued"),
                    "domain"))


def micros_for_times(df: DataFrame) -> DataFrame:
    """``df`` with timestamps as integers, the way records hold them."""
    times = {f.name: epoch_micros(F.col(f.name), f.dataType) for f in df.schema.fields
             if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))}
    return df.withColumns(times) if times else df


def values_outside(df: DataFrame, domains: Mapping[str, Sequence[str]]) -> DataFrame:
    """``(feature, values)``: what each feature holds beyond its domain, ascending by bytes."""
    known = df.sparkSession.createDataFrame(
        [(f, v) for f, values in domains.items() for v in values], "feature string, value string")
    found = pooled_strings(df, list(domains)).filter(F.col("value").isNotNull()).distinct()
    return found.join(known, ["feature", "value"], "left_anti").groupBy("feature").agg(
        F.array_sort(F.collect_list("value")).alias("values"))


def loosen_schema(df: DataFrame, schema_rows: Sequence[Mapping]) -> list[dict]:
    """The declared schema, loosened just enough for every row of ``df`` to pass.

    Adds ``changed`` to each row: the names of the settings that had to give way.
    A feature that no row has can only lower ``min_fraction``.  Missing bounds and
    domains stay missing.  Domains list categories, so the values they lack are
    few; only those are gathered.
    """
    df = micros_for_times(df)
    here = [r["feature"] for r in schema_rows if r["feature"] in df.columns]
    counts = {r["feature"]: r for r in presence(df, here).collect()} if here else {}
    n_rows = df.count()
    domains = {r["feature"]: r["domain"] for r in schema_rows
               if r["domain"] is not None and r["feature"] in here}
    new = {r["feature"]: r["values"] for r in values_outside(df, domains).collect()} if domains else {}
    out = []
    for old in schema_rows:
        row, found = dict(old), counts.get(old["feature"])
        n_present = found["n_present"] if found else 0
        if n_rows and old["min_fraction"] is not None:
            row["min_fraction"] = min(old["min_fraction"], n_present / n_rows)
        if n_present:
            if old["min_count"] is not None:
                row["min_count"] = min(old["min_count"], found["min_count"])
            if old["max_count"] is not None:
                row["max_count"] = max(old["max_count"], found["max_count"])
            if old["domain"] is not None:
                row["domain"] = list(old["domain"]) + list(new.get(old["feature"], []))
        row["changed"] = sorted(k for k in ("min_fraction", "min_count", "max_count", "domain")
                                if row[k] != old[k])
        out.append(row)
    return out


def validation_counts(df: DataFrame, schema_rows: Sequence[Mapping]) -> DataFrame:
    """Rows per declared feature and anomaly, against a declared schema.

    ``schema_rows`` holds ``feature, kind, min_fraction, min_count,
    max_count, domain``.  Anomalies: ``presence`` (share of rows with the
    feature below ``min_fraction``; counts the rows without it),
    ``value_count`` (present rows outside the count bounds) and ``domain``
    (present rows holding a value outside the domain).  One pass, grouped by
    feature.
    """
    parts = []
    for spec in schema_rows:
        name = spec["feature"]
        if name not in df.columns:
            continue
        dtype = df.schema[name].dataType
        col = F.col(name)
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            col, dtype = epoch_micros(col, dtype), T.LongType()
        n = value_count(col, dtype)
        bad_count = F.lit(False)
        if spec.get("min_count") is not None:
            bad_count = bad_count | (n < F.lit(int(spec["min_count"])))
        if spec.get("max_count") is not None:
            bad_count = bad_count | (n > F.lit(int(spec["max_count"])))
        domain = spec.get("domain")
        if domain is not None:
            allowed = F.array(*[F.lit(str(v)) for v in domain]) if domain else F.array().cast(
                "array<string>")
            as_text = as_list(col, dtype).cast("array<string>")
            bad_domain = F.exists(as_text, lambda v: ~F.array_contains(allowed, v))
        else:
            bad_domain = F.lit(False)
        present = col.isNotNull()
        parts.append(F.struct(
            F.lit(name).alias("feature"),
            present.alias("present"),
            (present & bad_count).alias("bad_count"),
            (present & F.coalesce(bad_domain, F.lit(False))).alias("bad_domain")))
    long = df.select(F.explode(F.array(*parts)).alias("_p")).select("_p.*")
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("present"), F.lit(1))).alias("n_present"),
        F.count(F.when(F.col("bad_count"), F.lit(1))).alias("n_bad_count"),
        F.count(F.when(F.col("bad_domain"), F.lit(1))).alias("n_bad_domain"))


def anomalies(counts: DataFrame, schema_rows: Sequence[Mapping]) -> DataFrame:
    """Turn :func:`validation_counts` into ``(feature, anomaly, n_rows)`` rows."""
    spark = counts.sparkSession
    fractions = spark.createDataFrame(
        [(r["feature"], float(r["min_fraction"]) if r.get("min_fraction") is not None else None)
         for r in schema_rows], "feature string, min_fraction double")
    joined = counts.join(F.broadcast(fractions), "feature", "left")
    missing = F.col("n_rows") - F.col("n_present")
    rows = F.array(
        F.struct(F.lit("presence").alias("anomaly"),
                 F.when(F.col("n_present") / F.col("n_rows") < F.col("min_fraction"), missing)
                 .otherwise(F.lit(0)).cast("bigint").alias("n")),
        F.struct(F.lit("value_count").alias("anomaly"), F.col("n_bad_count").cast("bigint").alias("n")),
        F.struct(F.lit("domain").alias("anomaly"), F.col("n_bad_domain").cast("bigint").alias("n")))
    return (joined.select("feature", F.explode(rows).alias("_a"))
            .select("feature", F.col("_a.anomaly").alias("anomaly"), F.col("_a.n").alias("n_rows"))
            .filter(F.col("n_rows") > 0))
