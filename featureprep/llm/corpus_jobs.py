"""Corpus jobs over stored tables, each a function of ``(spark, data_dir)``.

Tokenizer files are read from the folder named by the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureprep.llm import (
    byte_tokens,
    embedding_dedup,
    exact_dedup,
    hard_negatives,
    language_id,
    lexical_search,
    line_dedup,
    packing,
    passage_dedup,
    simhash_dedup,
    token_counts,
    token_files,
)
from featureprep.session import work_dir
from featureprep.sources import files
from featureprep.sources.tables import read_table

# Texts with more tokens than this don't fit one training window.
TOKEN_LIMIT = 1024

# Near-duplicate documents: words per shingle and differing fingerprint bits.
SHINGLE_WORDS = 3
MAX_BITS = 2

# Passages of this many bytes that occur twice in the corpus are removed.
PASSAGE_BYTES = 200

# Lines of this many characters that this many documents hold are kept once.
LINE_CHARS = 20
LINE_DOCS = 3

# Training sequences: their capacity, and the ids that end a document when packed
# into sequences and when stored in files.
SEQUENCE_TOKENS = 2048
PACKED_END = 0
STORED_END = 1


def tokenizer_file(name: str) -> str:
    return files.join(os.environ["TOKENIZER_DIR"], name)


def token_counts_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count of every document, whether it exceeds the training
    window, and how many of its bytes fit the window."""
    counted = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
        budgets=[TOKEN_LIMIT])
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        F.col("budget_bytes")[0].alias("window_bytes"))


def byte_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to byte-level tokens, decode the tokens again and
    give digests of both, to audit a tokenized copy of the corpus."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_tokens.encode_texts(read_table(spark, data_dir, "documents"), ranks)
    decoded = byte_tokens.decode_ids(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text, and which one of each stays."""
    return exact_dedup.group_equal_texts(read_table(spark, data_dir, "documents"))


def near_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles differ in
    at most two bits from one document to the next."""
    return simhash_dedup.group_near_texts(
        read_table(spark, data_dir, "documents"), shingle=SHINGLE_WORDS, max_bits=MAX_BITS)


def near_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups among embeddings of the same label that are nearly parallel."""
    return embedding_dedup.link_embeddings(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the
    labelled ones; the rest is held out to measure the accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out("doc_id"))
    model = language_id.train(docs.where("not held_out"),
                              language_id.read_pieces(tokenizer_file("piece_bpe_32k.model")))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def held_out(id_col: str) -> Column:
    """Whether a document is kept out of model fitting: a quarter, by its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of 200 bytes or more that also stands
    elsewhere, and a digest of what remains without it."""
    cleaned = passage_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), length=PASSAGE_BYTES)
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("rest")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes when the corpus is packed into as
    few training sequences as possible."""
    pieces = packing.token_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
        SEQUENCE_TOKENS, PACKED_END)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, read them back and give each
    document's place and a checksum of its ids."""
    path = work_dir(spark, "token-files") + "/ids"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  tokenizer_file("word_bpe_49k.json"), STORED_END)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def training_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every 50th embedding, to train a retrieval model.

    Every 7th label is moved on by one first, which gives anchors close rows of
    other labels where labels follow the vectors closely.
    """
    rows = read_table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(
        rows.withColumn("label", moved), F.col("vec_id") % 50 == 0)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses because other documents repeat them,
    and a digest of what remains without them."""
    docs = read_table(spark, data_dir, "documents")
    index = line_dedup.index_lines(docs, min_docs=LINE_DOCS, min_chars=LINE_CHARS)
    return line_dedup.drop_repeated_lines(docs, index).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item, to find
    leaked items and documents on the same subject."""
    found = lexical_search.search(read_table(spark, data_dir, "documents"),
                                  read_table(spark, data_dir, "benchmark"), limit=10)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"),
                        "score")
