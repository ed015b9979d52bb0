"""Ranked search for the documents that share the most telling words with a query.

Every document is folded into a sketch: its words are hashed to a few hundred
places, and each place keeps the largest impact of the words that fall there.
Looking up the words of many queries in the sketches of many documents is one
matrix product, which bounds every score from above.  Documents are then scored
exactly in the order of falling bounds, until no bound reaches the scores found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from featureprep.llm.texts import map_texts
from featureprep.session import ensure_package

# Queries are answered in blocks of this many bytes of text, or of one longer query.
BLOCK_BYTES = 1 << 18
QUERY_OVERHEAD = 256
# Documents and words whose sketches are in memory at the same time.
SLICE_DOCS = 256
SLICE_WORDS = 1 << 19
# Places of a sketch per different word of its document, at least, and the most
# places a sketch may have.
ROOM = 2
MOST_PLACES = 1 << 13

# Words consist of ASCII letters and digits and all characters beyond ASCII.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """The words of a text in UTF-8, only A-Z lower-cased."""
    return text.encode().lower().translate(_WORD_BYTES).split()


class Corpus(NamedTuple):
    """What scores need to know of all documents."""

    n_docs: int
    n_words: int
    weights: dict[bytes, int]


def word_weight(n_docs: int, n_holding: int) -> int:
    """How telling a word is that ``n_holding`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


def length_factor(n_words, corpus: Corpus):
    """A hundred times how long a document of ``n_words`` counts, 100 being average."""
    return 25 + 75 * n_words * corpus.n_docs // corpus.n_words


def impact(uses, factor):
    """What a word adds to a score before it is weighted; saturates with its uses."""
    return 1_000_000_000 * uses // (1000 * uses + 8 * factor)


def measure_corpus(docs: DataFrame, words: set[bytes], *, id_col: str = "doc_id",
                   text_col: str = "text") -> Corpus:
    """Count all documents and words, and weigh the given words."""
    spark = docs.sparkSession
    wanted = spark.sparkContext.broadcast(frozenset(words))

    def make_kernel():
        def kernel(_, texts):
            held, filled, total = Counter(), 0, 0
            for text in texts:
                found = words_of(text)
                filled += bool(found)
                total += len(found)
                held.update(wanted.value.intersection(found))
            return {"word": [None, *held], "n": [filled, *held.values()],
                    "total": [total, *[0] * len(held)]}

        return kernel

    # One row per queried word, and one with a null word for the totals.
    rows = (map_texts(docs, id_col, text_col, make_kernel, "word binary, n bigint, total bigint")
            .groupBy("word").agg(F.sum("n"), F.sum("total")).collect())
    n_docs, n_words = next(((n, total) for word, n, total in rows if word is None), (0, 0))
    held = {bytes(word): n for word, n, _ in rows if word is not None}
    return Corpus(n_docs, n_words, {w: word_weight(n_docs, held.get(w, 0)) for w in words})


class _Searcher:
    """The best documents for each query among those seen so far."""

    def __init__(self, queries: list[Counter], corpus: Corpus, limit: int):
        import numpy as np

        self._queries = [[(word, uses * corpus.weights[word]) for word, uses in query.items()]
                         for query in queries]
        self._corpus, self._limit = corpus, limit
        self._lookups: dict[int, np.ndarray] = {}
        self._waiting: dict[int, list] = {}
        self._docs = self._words = 0
        # Per query, the (score, id) found, and the score that the next must reach.
        self.best: list[list] = [[] for _ in queries]
        self._least = np.ones(len(queries))

    def _lookup(self, places: int):
        """Per place of a sketch and query, the weight of the words that fall there."""
        import numpy as np

        if places not in self._lookups:
            table = np.zeros((places, len(self._queries)), np.float32)
            for at, query in enumerate(self._queries):
                for word, weight in query:
                    table[hash(word) % places, at] += weight
            self._lookups[places] = table
        return self._lookups[places]

    def add(self, i, text: str) -> None:
        """Look at a further document."""
        found = words_of(text)
        if not found:
            return
        uses = Counter(found)
        places = min(MOST_PLACES, 1 << (ROOM * len(uses) - 1).bit_length())
        self._waiting.setdefault(places, []).append(
            (i, uses, length_factor(len(found), self._corpus)))
        self._docs += 1
        self._words += len(uses)
        if self._docs == SLICE_DOCS or self._words >= SLICE_WORDS:
            self.finish()

    def finish(self) -> None:
        """Score the documents that wait for it."""
        for places, group in self._waiting.items():
            self._rescore(group, self._bounds(group, places))
        self._waiting, self._docs, self._words = {}, 0, 0

    def _bounds(self, group: list, places: int):
        """Upper bounds of the scores, per document and query."""
        import numpy as np

        sizes = [len(uses) for _, uses, _ in group]
        spots = np.fromiter((hash(word) % places for _, uses, _ in group for word in uses),
                            np.int64, sum(sizes))
        counts = np.fromiter((n for _, uses, _ in group for n in uses.values()),
                             np.int64, sum(sizes))
        impacts = impact(counts, np.repeat([factor for *_, factor in group], sizes))
        sketches = np.zeros(len(group) * places, np.float32)
        np.maximum.at(sketches, np.repeat(np.arange(len(group)), sizes) * places + spots,
                      impacts.astype(np.float32))
        # The margin covers what single precision may round away.
        return sketches.reshape(len(group), places) @ self._lookup(places) * 1.001

    def _rescore(self, group: list, bounds) -> None:
        import numpy as np

        for at in np.flatnonzero((bounds >= self._least).any(axis=0)).tolist():
            column, best = bounds[:, at], self.best[at]
            rows = np.flatnonzero(column >= self._least[at])
            for row in rows[np.argsort(-column[rows])].tolist():
                if column[row] < self._least[at]:
                    break
                i, uses, factor = group[row]
                score = sum(weight * impact(uses[word], factor)
                            for word, weight in self._queries[at] if word in uses)
                if score >= self._least[at]:
                    best.append((score, i))
                    best.sort(key=_rank)
                    del best[self._limit:]
                    if len(best) == self._limit:
                        self._least[at] = best[-1][0]


def _rank(found: tuple):
    """Higher scores first, then smaller ids, null ids last."""
    score, i = found
    return -score, i is None, i


def _blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The (id, words) of all queries, in blocks of bounded size."""
    block, size = [], 0
    for i, text in queries.select(id_col, text_col).toLocalIterator():
        text = text or ""
        if block and size + len(text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((i, Counter(words_of(text))))
        size += len(text) + QUERY_OVERHEAD
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[tuple], limit: int, id_col: str, text_col: str,
                  schema: StructType) -> DataFrame:
    """The best documents for each query of a block within every task."""
    spark = docs.sparkSession
    queries = [words for _, words in block]
    corpus = measure_corpus(docs, {word for words in queries for word in words}, text_col=text_col,
                            id_col=id_col)
    shared = spark.sparkContext.broadcast((block, corpus))

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        block, corpus = shared.value
        searcher = _Searcher([words for _, words in block], corpus, limit)
        for batch in batches:
            for i, text in zip(batch.column(0), batch.column(1)):
                searcher.add(i.as_py(), text.as_py())
        searcher.finish()
        rows = [(at, block[at][0], i, score) for at, best in enumerate(searcher.best)
                for score, i in best]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in
                 zip(zip(*rows), to_arrow_schema(schema))], schema=to_arrow_schema(schema))

    return (docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")))
            .mapInArrow(run, schema))


def search(docs: DataFrame, queries: DataFrame, *, limit: int = 10, id_col: str = "doc_id",
           text_col: str = "text", query_id_col: str = "item_id",
           query_text_col: str = "text") -> DataFrame:
    """Rank all documents for every query and return the ``limit`` best.

    A score sums, over the words of the query, repeats included, the word's
    weight (rarer is higher) times its impact in the document (more uses and a
    shorter document are higher).  Returns ``query_id``, ``rank`` (from 1),
    ``id`` and ``score``; equal scores rank by ascending id, null ids last.

    Documents without a common word are never returned, so queries and documents
    that are null, empty or without words have no rows; neither have empty tables.
    Rows that repeat a query's id are answered one by one, and copies of a
    document rank as documents of their own.  Queries are read in blocks, and each
    block is sent to the tasks that hold the documents, whose texts do not move.
    """
    spark = docs.sparkSession
    ensure_package(spark)
    schema = StructType([
        StructField("query", LongType()),
        StructField("query_id", queries.schema[query_id_col].dataType),
        StructField("id", docs.schema[id_col].dataType), StructField("score", LongType())])
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    found = spark.createDataFrame([], schema).withColumn("rank", F.lit(1))
    for block in _blocks(queries, query_id_col, query_text_col):
        best = _search_block(docs, block, limit, id_col, text_col, schema)
        found = found.unionByName(best.withColumn("rank", F.row_number().over(order))
                                  .where(F.col("rank") <= limit))
    return found.select("query_id", "rank", "id", "score")
