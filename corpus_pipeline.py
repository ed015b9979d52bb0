"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, data_dir)`` that works on all rows
the stage before it kept.  The first four return the columns of ``documents``;
the last returns token pieces with their place in a training sequence.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureprep.llm import (
    corpus_jobs,
    exact_dedup,
    language_id,
    packing,
    passage_dedup,
    simhash_dedup,
)
from featureprep.session import work_dir
from featureprep.sources.tables import read_table


# Tables of up to this many files number their rows by file and place.
NUMBERED_FILES = 100_000


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Give each row a number of its own: ``row``, ``key`` (sorts by document id), ``text``
    and ``document``, which holds all columns, so that none can clash with the others.

    Document ids may be null or repeated.  Where the rows stand in their files gives
    them lasting numbers.  Rows from elsewhere are written once, because their numbers
    could differ each time they are computed.
    """
    whole = F.struct("*").alias("document")
    try:
        placed = docs.select(whole, F.col("_metadata.file_path").alias("file"),
                             F.col("_metadata.row_index").alias("place"))
        names = placed.select("file").distinct().limit(NUMBERED_FILES + 1).collect()
    except AnalysisException:
        names = []
    if 0 < len(names) <= NUMBERED_FILES:
        numbers = spark.createDataFrame(list(enumerate(sorted(r["file"] for r in names))),
                                        "number bigint, file string")
        keyed = placed.join(F.broadcast(numbers), "file").select(
            "document", (F.shiftleft("number", 40) + F.col("place")).alias("row"))
    else:
        path = work_dir(spark, "keyed-documents")
        docs.select(whole, F.monotonically_increasing_id().alias("row")).write.parquet(path + "/rows")
        keyed = spark.read.parquet(path + "/rows")
    return keyed.select("row", F.struct("document.doc_id", "row").alias("key"),
                        F.col("document.text").alias("text"), "document")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language.

    These are null texts and texts without letters.  The model is fitted on the
    labelled documents of this input.  Without any, no language can be told from
    another, and every text with a letter stays.
    """
    pieces = language_id.read_pieces(corpus_jobs.tokenizer_file("piece_bpe_32k.model"))
    model = language_id.train(docs, pieces)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs.select(F.struct("*").alias("document"), "text"), model)
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    keyed = with_row_keys(spark, docs)
    groups = exact_dedup.group_equal_texts(keyed, id_col="key")
    copies = groups.where("not kept").select("key.row")
    return keyed.join(copies, "row", "left_anti").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of nearly equal fingerprints."""
    keyed = with_row_keys(spark, docs)
    groups = simhash_dedup.group_near_texts(keyed, shingle=corpus_jobs.SHINGLE_WORDS,
                                            max_bits=corpus_jobs.MAX_BITS, id_col="key")
    copies = groups.where("key.row != component_id.row").select("key.row")
    return keyed.join(copies, "row", "left_anti").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that occur more than once; documents left empty go.

    Where a cut splits a character, a replacement character stands for the rest of it.
    """
    others = [F.col("document")[c].alias(c) for c in docs.columns if c not in ("text", "n_chars")]
    keyed = with_row_keys(spark, docs).select("row", "text", F.struct(*others).alias("others"))
    cleaned = passage_dedup.remove_repeated_passages(keyed, length=corpus_jobs.PASSAGE_BYTES,
                                                     id_col="row", carried="others")
    text = F.make_valid_utf8(F.col("rest").cast("string"))
    return (cleaned.select("others.*", text.alias("text")).where("text != ''")
            .withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their ids, sequence and offset."""
    pieces = packing.token_pieces(docs, corpus_jobs.tokenizer_file("word_bpe_49k.json"),
                                  corpus_jobs.SEQUENCE_TOKENS, corpus_jobs.PACKED_END,
                                  keep_ids=True)
    return packing.pack_pieces(pieces, corpus_jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    path = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        target = f"{path}/{number}"
        stage(spark, docs, data_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
