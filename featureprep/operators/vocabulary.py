"""Frequency-ranked vocabularies: fit on one split, apply unchanged to others.

Fitting explodes every listed feature in one pass, drops tokens that may
never enter a vocabulary, and counts ``(feature, token)`` with Spark's partial
aggregation, so a hot token is pre-counted inside each map task before the
shuffle.  Ranking is frequency descending, then token bytes descending;
``frequency_threshold`` is inclusive and ``top_k`` cuts through ties.

Applying replaces each token by its id, keeping list length and order, with
out-of-vocabulary (OOV) tokens mapped to ``-1`` (no buckets), to the
vocabulary size (one bucket) or to ``size + fingerprint64(token) mod buckets``.
When the vocabulary fits a checked size bound it is broadcast and applied as
an Arrow hash lookup inside each task, with no shuffle of the token stream;
otherwise the lists are exploded with positions, joined to the vocabulary and
regrouped by a materialized row key.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureprep.functions.farmhash import fingerprint64
from featureprep.functions.tokens import as_token_array, rank_order, valid_token
from featureprep.operators.indexing import with_row_index
from featureprep.session import checkpoint_dir, ensure_package
from featureprep.sources import files

# Largest top_k ranked with a distributed top-k (each task keeps its best k,
# one task merges them).  Larger cuts use the distributed row index.
TOP_K_MERGE_LIMIT = 200_000

# Largest vocabulary (all features together), in tokens and in bytes of tokens,
# broadcast to every task for the in-task Arrow lookup.  Above either, encoding
# explodes, joins and regroups.
BROADCAST_VOCAB_LIMIT = 2_000_000
BROADCAST_VOCAB_BYTES = 128 << 20


@dataclass(frozen=True)
class VocabularyParams:
    """Shared settings of every vocabulary in one transform."""

    top_k: int | None = None
    frequency_threshold: int | None = None
    num_oov_buckets: int = 0
    oov_hash: str = "farmhash64"

    def to_json(self) -> dict:
        return {"top_k": self.top_k, "frequency_threshold": self.frequency_threshold,
                "num_oov_buckets": self.num_oov_buckets, "oov_hash": self.oov_hash}


def token_occurrences(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row ``(feature, token)`` per occurrence of every listed feature.

    All features are exploded in a single pass over ``df``; integer features
    are spelled as decimal strings.
    """
    schema = df.schema
    parts = [F.struct(F.lit(f).alias("feature"),
                      as_token_array(F.col(f), schema[f].dataType).alias("tokens"))
             for f in features]
    return (df.select(F.explode(F.array(*parts)).alias("_p"))
            .select(F.col("_p.feature").alias("feature"),
                    F.explode("_p.tokens").alias("token")))


def token_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, token, frequency)`` over tokens allowed in a vocabulary."""
    occ = token_occurrences(df, features)
    return (occ.filter(valid_token(F.col("token")))
            .groupBy("feature", "token")
            .agg(F.count(F.lit(1)).alias("frequency")))


def rank_vocabulary(counts: DataFrame, features: Sequence[str], *,
                    top_k: int | None = None,
                    frequency_threshold: int | None = None) -> DataFrame:
    """Number the counted tokens of each feature from 0 in vocabulary order.

    Returns a checkpointed ``(feature, token, frequency, id)`` table.  A
    small ``top_k`` uses one distributed top-k per feature; otherwise ranks
    come from the distributed row index, so no feature's tokens ever meet in
    a single task.
    """
    if frequency_threshold is not None:
        counts = counts.filter(F.col("frequency") >= F.lit(frequency_threshold))
    order = rank_order()
    if top_k is not None and top_k <= TOP_K_MERGE_LIMIT:
        # The order is total and the counts exact, so recomputing this result
        # after a lost executor gives the same rows; no checkpoint is needed.
        best = [counts.filter(F.col("feature") == F.lit(f)).orderBy(*order).limit(top_k)
                for f in features]
        top = reduce(DataFrame.unionByName, best)
        w = Window.partitionBy("feature").orderBy(*order)
        return top.withColumn("id", F.row_number().over(w) - F.lit(1)).select(
            "feature", "token", "frequency", F.col("id").cast("bigint").alias("id"))
    ranked = with_row_index(counts, order, group=["feature"], index_col="id")
    if top_k is not None:
        ranked = ranked.filter(F.col("id") < F.lit(top_k))
    return ranked.select("feature", "token", "frequency", "id")


VOCAB_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("token", T.BinaryType()),
    T.StructField("frequency", T.LongType()), T.StructField("id", T.LongType())])


def _small_cut(params: VocabularyParams, features: Sequence[str]) -> bool:
    """True when the kept vocabularies are bounded small enough to broadcast."""
    return (params.top_k is not None and params.top_k <= TOP_K_MERGE_LIMIT
            and params.top_k * len(features) <= BROADCAST_VOCAB_LIMIT)


def collect_top_k(counts: DataFrame, features: Sequence[str], top_k: int,
                  frequency_threshold: int | None = None) -> list:
    """Ranked rows of every feature's top ``top_k`` tokens, fetched once.

    Tokens are fetched as bytes, because text that is not valid UTF-8 would be altered.

    The result is bounded by ``top_k`` per feature; it feeds the model's
    sizes, its broadcast lookup and its small vocabulary table.
    """
    # Several features read the counts once each; cache them for the fetch.
    cached = counts.persist() if len(features) > 1 else counts
    try:
        ranked = rank_vocabulary(cached, features, top_k=top_k,
                                 frequency_threshold=frequency_threshold)
        return ranked.withColumn("token", F.col("token").cast("binary")).collect()
    finally:
        if cached is not counts:
            cached.unpersist()


def fit_vocabularies(df: DataFrame, features: Sequence[str],
                     params: VocabularyParams) -> DataFrame:
    """Count and rank every feature's tokens; see :func:`rank_vocabulary`."""
    counts = token_counts(df, features)
    return rank_vocabulary(counts, features, top_k=params.top_k,
                           frequency_threshold=params.frequency_threshold)


# --------------------------------------------------------------------------
# Applying a vocabulary
# --------------------------------------------------------------------------

def oov_id_of(token: bytes | None, size: int, num_oov_buckets: int) -> int:
    """Id of a token that is not in a vocabulary of ``size`` tokens."""
    if num_oov_buckets <= 0:
        return -1
    if num_oov_buckets == 1 or token is None:
        return size
    return size + fingerprint64(token) % num_oov_buckets


def _encode_list_array(arr, tokens, ids, size: int, num_oov_buckets: int, numeric: bool):
    import pyarrow as pa
    import pyarrow.compute as pc

    offsets = arr.offsets
    values = arr.values
    if numeric:
        values = pc.cast(values, pa.string())
    values = pc.cast(values, pa.binary())
    idx = pc.index_in(values, value_set=tokens)
    found = pc.take(ids, idx)
    if num_oov_buckets > 1:
        missing = pc.is_null(found)
        unknown = pc.unique(pc.filter(values, missing))
        bucket_ids = pa.array(
            [oov_id_of(t, size, num_oov_buckets) for t in unknown.to_pylist()], pa.int64())
        filled = pc.take(bucket_ids, pc.index_in(values, value_set=unknown))
        out = pc.coalesce(found, filled, pa.scalar(size, pa.int64()))
    else:
        out = pc.fill_null(found, oov_id_of(None, size, num_oov_buckets))
    out = out.cast(pa.int64())
    return pa.ListArray.from_arrays(offsets, out, mask=arr.is_null())


def _arrow_encoder(lookup, columns: Mapping[str, str], numeric: set[str],
                   num_oov_buckets: int, out_schema: T.StructType):
    def encode(batches):
        import pyarrow as pa

        tables = {}
        for feature, (toks, idv, size) in lookup.value.items():
            tables[feature] = (pa.array(toks, pa.binary()), pa.array(idv, pa.int64()), size)
        arrow_schema = None
        for rb in batches:
            arrays = []
            for name in rb.schema.names:
                arr = rb.column(name)
                if name in columns:
                    toks, idv, size = tables[columns[name]]
                    arr = _encode_list_array(arr, toks, idv, size, num_oov_buckets,
                                             name in numeric)
                arrays.append(arr)
            if arrow_schema is None:
                arrow_schema = pa.schema(
                    [pa.field(n, a.type) for n, a in zip(rb.schema.names, arrays)])
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
    return encode


def _token_list(df: DataFrame, name: str) -> tuple[Column, bool]:
    dtype = df.schema[name].dataType
    element = dtype.elementType if isinstance(dtype, T.ArrayType) else dtype
    numeric = isinstance(element, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    return as_token_array(F.col(name), dtype), numeric


def encode_lists(df: DataFrame, vocabulary: DataFrame, columns: Mapping[str, str],
                 sizes: Mapping[str, int], num_oov_buckets: int, rows: list | None = None
                 ) -> DataFrame:
    """Replace each column in ``columns`` (column -> vocabulary feature) by ids.

    ``vocabulary`` is ``(feature, token, id)``; ``sizes`` the token count of
    each feature's vocabulary.  Other columns pass through in place.
    """
    if _fits_broadcast(vocabulary, set(columns.values()), sizes, rows):
        return _encode_by_broadcast(df, vocabulary, columns, sizes, num_oov_buckets, rows)
    return _encode_by_join(df, vocabulary, columns, sizes, num_oov_buckets)


def _fits_broadcast(vocabulary: DataFrame, wanted: set[str], sizes: Mapping[str, int],
                    rows: list | None) -> bool:
    return (sum(sizes.get(f, 0) for f in wanted) <= BROADCAST_VOCAB_LIMIT
            and _token_bytes(vocabulary, wanted, rows) <= BROADCAST_VOCAB_BYTES)


def _fetch(vocabulary: DataFrame, wanted: set[str]) -> list:
    """The rows of some features, for vocabularies that fit a broadcast."""
    return (vocabulary.filter(F.col("feature").isin(sorted(wanted)))
            .select("feature", F.col("token").cast("binary").alias("token"), "id").collect())


def _token_bytes(vocabulary: DataFrame, wanted: set[str], rows: list | None) -> int:
    if rows is not None:
        return sum(len(r["token"]) for r in rows if r["feature"] in wanted)
    found = vocabulary.filter(F.col("feature").isin(sorted(wanted))).agg(
        F.sum(F.octet_length("token")))
    return found.first()[0] or 0


def _encode_by_broadcast(df, vocabulary, columns, sizes, num_oov_buckets, rows=None):
    spark = df.sparkSession
    ensure_package(spark)
    wanted = sorted(set(columns.values()))
    if rows is None:
        rows = _fetch(vocabulary, set(wanted))
    lookup: dict[str, tuple[list, list, int]] = {f: ([], [], int(sizes.get(f, 0)))
                                                  for f in wanted}
    for r in rows:
        if r["feature"] not in lookup:
            continue
        toks, idv, _ = lookup[r["feature"]]
        toks.append(bytes(r["token"]))
        idv.append(int(r["id"]))
    bc = spark.sparkContext.broadcast(lookup)
    prepared = df
    numeric: set[str] = set()
    for name in columns:
        col, is_num = _token_list(df, name)
        dtype = df.schema[name].dataType
        if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StringType):
            continue
        if is_num and isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.LongType):
            numeric.add(name)
            continue
        prepared = prepared.withColumn(name, col)
    out_fields = [T.StructField(f.name, T.ArrayType(T.LongType()), True) if f.name in columns
                  else f for f in prepared.schema.fields]
    out_schema = T.StructType(out_fields)
    return prepared.mapInArrow(
        _arrow_encoder(bc, dict(columns), numeric, num_oov_buckets, out_schema), out_schema)


def _oov_bucket_udf(num_oov_buckets: int):
    @F.pandas_udf(T.LongType())
    def bucket(tokens: pd.Series) -> pd.Series:
        cache: dict[str, int] = {}

        def one(t):
            if t is None:
                return 0
            if t not in cache:
                cache[t] = fingerprint64(t) % num_oov_buckets
            return cache[t]
        return tokens.map(one).astype("int64")
    return bucket


def _encode_by_join(df, vocabulary, columns, sizes, num_oov_buckets):
    """Exact encoding for vocabularies too big to broadcast.

    Rows get a key that is materialized once, so the regrouped lists land on
    the row they came from.  Only keys, positions and tokens are shuffled, all
    columns together; the rest of a row joins once at the end.  Hot tokens on the
    join are split by adaptive execution's skew-join handling.
    """
    checkpoint_dir(df.sparkSession)
    keyed = df.withColumn("_fp_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    lists = {name: _token_list(keyed, name)[0] for name in columns}
    parts = [F.struct(F.lit(name).alias("column"), F.lit(feature).alias("feature"),
                      F.lit(int(sizes.get(feature, 0))).cast("bigint").alias("size"),
                      lists[name].alias("tokens")) for name, feature in columns.items()]
    tokens = keyed.select("_fp_row", F.explode(F.array(*parts)).alias("p")).select(
        "_fp_row", "p.column", "p.feature", "p.size", F.posexplode("p.tokens").alias("pos", "token"))
    known = tokens.join(vocabulary.select("feature", "token", "id"), ["feature", "token"], "left")
    if num_oov_buckets <= 0:
        oov = F.lit(-1).cast("bigint")
    elif num_oov_buckets == 1:
        oov = F.col("size")
    else:
        oov = F.col("size") + _oov_bucket_udf(num_oov_buckets)(F.col("token").cast("binary"))
    ids = known.select("_fp_row", "column", F.struct("pos", F.coalesce("id", oov).alias("id")).alias("at"))
    found = {name: f"_fp_ids_{i}" for i, name in enumerate(columns)}
    encoded = ids.groupBy("_fp_row").agg(*[
        F.transform(F.array_sort(F.collect_list(F.when(F.col("column") == name, F.col("at")))),
                    lambda at: at["id"]).alias(out) for name, out in found.items()])
    # A row without any token has no encoded lists; its own say whether they are null.
    empty = F.array().cast("array<bigint>")
    return keyed.join(encoded, "_fp_row", "left").select(*[
        F.when(lists[c].isNotNull(), F.coalesce(F.col(found[c]), empty)).alias(c)
        if c in columns else F.col(c) for c in df.columns])


# --------------------------------------------------------------------------
# Estimator and fitted model
# --------------------------------------------------------------------------

@dataclass
class VocabularyModel:
    """Fitted vocabularies of several features with their shared settings."""

    vocabulary: DataFrame
    features: list[str]
    params: VocabularyParams
    sizes: dict[str, int] = field(default_factory=dict)
    # The ranked rows themselves when they were small enough to fetch.
    rows: list | None = None

    def size_of(self, feature: str) -> int:
        return int(self.sizes.get(feature, 0))

    def transform(self, df: DataFrame, columns: Mapping[str, str] | None = None) -> DataFrame:
        """Encode the model's features of ``df`` in place; other columns pass."""
        cols = dict(columns) if columns is not None else {f: f for f in self.features}
        return encode_lists(df, self.vocabulary, cols, self.sizes, self.params.num_oov_buckets,
                            self.rows)

    def is_small(self) -> bool:
        """Whether tasks can hold the vocabularies, so that rows are encoded in place."""
        return _fits_broadcast(self.vocabulary, set(self.features), self.sizes, self.rows)

    def held(self) -> "VocabularyModel":
        """This model with small vocabularies fetched, for jobs that apply it many times."""
        if self.rows is not None or not self.is_small():
            return self
        return replace(self, rows=_fetch(self.vocabulary, set(self.features)))

    def vocabulary_of(self, feature: str) -> DataFrame:
        return (self.vocabulary.filter(F.col("feature") == F.lit(feature))
                .select("token", "frequency", "id"))

    # -- persistence -------------------------------------------------------

    def save(self, path: str, output_schema: T.StructType | None = None) -> str:
        """Save under ``path`` as a new version and point ``path/LATEST`` at it.

        Each feature gets its tokens as text in id order
        (``vocab_files/feature=<name>/``, several files if there are very many); the full table is stored as Parquet
        partitioned by feature.  Nothing already under
        ``path`` is touched except the ``LATEST`` pointer, so an input schema
        saved in ``path/metadata`` stays as it is.
        """
        import uuid

        version = f"v-{uuid.uuid4().hex[:12]}"
        vdir = files.join(path, "versions", version)
        (self.vocabulary.select("feature", "token", "frequency", "id")
         .write.partitionBy("feature").parquet(files.join(vdir, "vocabulary")))
        # Ranges of ids become files whose names are in the order of the ids.  Spark
        # joins small ranges, so small vocabularies have one file each.
        (self.vocabulary.select("feature", "token", "id")
         .repartitionByRange("feature", "id").sortWithinPartitions("feature", "id")
         .select("feature", "token")
         .write.partitionBy("feature").text(files.join(vdir, "vocab_files")))
        meta = {"features": self.features, "params": self.params.to_json(),
                "sizes": {f: self.size_of(f) for f in self.features}}
        if output_schema is not None:
            meta["output_schema"] = json.loads(output_schema.json())
        files.write_bytes(files.join(vdir, "params.json"),
                          json.dumps(meta, indent=2, sort_keys=True).encode("utf-8"))
        files.write_text_atomic(files.join(path, "LATEST"), version)
        return vdir

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VocabularyModel":
        version = files.read_bytes(files.join(path, "LATEST")).decode("utf-8").strip()
        vdir = files.join(path, "versions", version)
        meta = json.loads(files.read_bytes(files.join(vdir, "params.json")).decode("utf-8"))
        schema = T.StructType([
            T.StructField("token", T.StringType()), T.StructField("frequency", T.LongType()),
            T.StructField("id", T.LongType()), T.StructField("feature", T.StringType())])
        vocab = spark.read.schema(schema).parquet(files.join(vdir, "vocabulary"))
        p = meta["params"]
        params = VocabularyParams(top_k=p["top_k"], frequency_threshold=p["frequency_threshold"],
                                  num_oov_buckets=p["num_oov_buckets"], oov_hash=p["oov_hash"])
        return cls(vocabulary=vocab.select("feature", "token", "frequency", "id"),
                   features=list(meta["features"]), params=params,
                   sizes={k: int(v) for k, v in meta["sizes"].items()})

    @staticmethod
    def load_params(path: str) -> dict:
        version = files.read_bytes(files.join(path, "LATEST")).decode("utf-8").strip()
        return json.loads(files.read_bytes(
            files.join(path, "versions", version, "params.json")).decode("utf-8"))


@dataclass
class VocabularyEncoder:
    """Estimator: learns one vocabulary per listed feature."""

    features: Sequence[str]
    params: VocabularyParams = field(default_factory=VocabularyParams)

    def fit(self, df: DataFrame) -> VocabularyModel:
        p = self.params
        if _small_cut(p, self.features):
            counts = token_counts(df, self.features)
            rows = collect_top_k(counts, self.features, p.top_k, p.frequency_threshold)
            return model_from_rows(df.sparkSession, rows, self.features, p)
        vocab = fit_vocabularies(df, self.features, p)
        return model_from_table(vocab, self.features, p)


def model_from_rows(spark: SparkSession, rows: list, features: Sequence[str],
                    params: VocabularyParams) -> VocabularyModel:
    """A model from fetched ``(feature, token, frequency, id)`` rows, tokens as bytes."""
    data = [(r["feature"], bytes(r["token"]), r["frequency"], r["id"]) for r in rows]
    sizes = {f: 0 for f in features}
    for feature, *_ in data:
        sizes[feature] = sizes.get(feature, 0) + 1
    table = spark.createDataFrame(data, VOCAB_SCHEMA).withColumn(
        "token", F.col("token").cast("string"))
    return VocabularyModel(vocabulary=table, features=list(features), params=params,
                           sizes=sizes, rows=rows)


def model_from_table(vocabulary: DataFrame, features: Sequence[str],
                     params: VocabularyParams) -> VocabularyModel:
    """Wrap a ``(feature, token, frequency?, id)`` table as a model.

    The per-feature sizes come from one small aggregate.  They are one more than
    the highest id, so that ids for unknown tokens never meet a known token's,
    even if earlier ids are missing.
    """
    if "frequency" not in vocabulary.columns:
        vocabulary = vocabulary.withColumn("frequency", F.lit(None).cast("bigint"))
    sizes = {f: 0 for f in features}
    for r in vocabulary.groupBy("feature").agg(F.max("id").alias("last")).collect():
        if r["feature"] in sizes:
            sizes[r["feature"]] = int(r["last"]) + 1
    return VocabularyModel(vocabulary=vocabulary.select("feature", "token", "frequency", "id"),
                           features=list(features), params=params, sizes=sizes)


def extend_vocabularies(saved: DataFrame, df: DataFrame, features: Sequence[str],
                        frequency_threshold: int) -> DataFrame:
    """Saved vocabularies with the new tokens of ``df``; no saved id changes.

    ``saved`` is ``(feature, token, frequency, id)``.  Tokens of ``df`` that it lacks
    are added if they occur at least ``frequency_threshold`` times, in vocabulary
    order, with the ids after the feature's highest one.  Saved tokens stay even if
    they no longer occur; their frequency grows by the new occurrences.  Returns the
    same columns and ``added``.
    """
    checkpoint_dir(df.sparkSession)
    known = (saved.filter(F.col("feature").isin(list(features)))
             .groupBy("feature", "token").agg(F.min("id").alias("id"),
                                              F.max("frequency").alias("before")))
    counts = (token_occurrences(df, features).filter(F.col("token").isNotNull())
              .groupBy("feature", "token").agg(F.count(F.lit(1)).alias("now")))
    both = known.join(counts, ["feature", "token"], "full_outer").select(
        "feature", "token", "id",
        (F.coalesce("before", F.lit(0)) + F.coalesce("now", F.lit(0))).alias("frequency")
    ).checkpoint()
    fresh = both.filter(F.col("id").isNull() & (F.col("frequency") >= frequency_threshold)
                        & valid_token(F.col("token"))).select("feature", "token", "frequency")
    ranked = with_row_index(fresh, rank_order(), group=["feature"], index_col="rank")
    # One row per feature.
    ends = both.groupBy("feature").agg((F.coalesce(F.max("id"), F.lit(-1)) + 1).alias("end"))
    added = ranked.join(F.broadcast(ends), "feature").withColumn("id", F.col("end") + F.col("rank"))
    columns = ["feature", "token", "frequency", "id"]
    return (both.filter(F.col("id").isNotNull()).select(*columns, F.lit(False).alias("added"))
            .unionByName(added.select(*columns, F.lit(True).alias("added"))))
