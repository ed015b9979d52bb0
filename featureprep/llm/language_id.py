"""Language identification by unigram piece models.

Every language has its own probabilities over the pieces of one fixed public
vocabulary.  The probability of a word is the sum over all ways to cut it into
pieces, taken by a forward pass over its characters, so no single segmentation
has to be right.  A text belongs to the language that gives its words the
highest probability.

The probabilities are fitted by expectation maximisation on word counts.  Each
step is a Spark job that returns one number per piece and language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureprep.llm.texts import SLICE_ROWS, held_in_process, map_texts
from featureprep.session import checkpoint_dir, ensure_package
from featureprep.sources import files

UNDETERMINED = "und"
# Labelled rows per language that a model is fitted on, about; see train().
ROWS_PER_LANGUAGE = 1000
STEPS = 3
# Words whose segmentations are in memory at the same time: a few kilobytes each.
LATTICE_WORDS = 5000
# Longer words are scored in parts of this many characters.
WORD_LENGTH = 40
_LONGEST = 64  # a found piece is reported as its number times this, plus its length
_WORD_START = "▁"  # the vocabulary marks the start of a word with this sign
_WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def read_pieces(model_path: str) -> list[str]:
    """The ordinary pieces of a sentencepiece vocabulary."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=files.read_bytes(model_path))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def words_of(text: str) -> list[str]:
    """The words of a text in lower case, marked at their start."""
    out = []
    for word in _WORDS.findall(text):
        word = _WORD_START + word.lower()
        out.extend(word[i:i + WORD_LENGTH] for i in range(0, len(word), WORD_LENGTH))
    return out


class Lattice:
    """All segmentations of a list of words, as one array of piece uses.

    A character that no piece covers counts as one unknown piece, whose number
    is that of the pieces.
    """

    def __init__(self, words: list[str], finder, unknown: int):
        import numpy as np

        # The finder reports every piece at every place, in the order of its end.
        found = finder.iter("\n".join(words) + "\n") if words else ()
        found = np.fromiter(chain.from_iterable(found), np.int64).reshape(-1, 2)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.size = int(sizes.sum())
        self.lasts = np.cumsum(sizes) - 1
        self.firsts = self.lasts - sizes + 1
        ends = found[:, 0] + 1
        lengths, pieces = found[:, 1] % _LONGEST, found[:, 1] // _LONGEST
        bare = np.ones(self.size, bool)
        bare[ends[lengths == 1] - 1] = bare[self.lasts] = False
        bare = np.flatnonzero(bare)
        if len(bare):
            ends = np.concatenate([ends, bare + 1])
            by = np.argsort(ends, kind="stable")
            ends = ends[by]
            lengths = np.concatenate([lengths, np.ones_like(bare)])[by]
            pieces = np.concatenate([pieces, np.full_like(bare, unknown)])[by]
        self.starts, self.ends, self.pieces = ends - lengths, ends, pieces
        self._depth = (np.arange(self.size) - np.repeat(self.firsts, sizes)).astype(np.uint8)

    def _pass(self, weights, source, target, begin, backwards: bool):
        import numpy as np

        sums = np.zeros((self.size, weights.shape[1]))
        sums[begin] = 1
        by = np.argsort(target, kind="stable") if backwards else slice(None)
        source, target, weights = source[by], target[by], weights[by]
        depth = self._depth[target]
        order = np.argsort(depth, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
        # All uses that reach the same character position of any word are summed together.
        for group in groups[::-1] if backwards else groups:
            if len(group):
                reached = target[group]
                heads = np.flatnonzero(np.diff(reached, prepend=-1))
                sums[reached[heads]] = np.add.reduceat(
                    sums[source[group]] * weights[group], heads)
        return sums

    def forward(self, weights):
        """Per character position: the probability of the word up to there."""
        return self._pass(weights, self.starts, self.ends, self.firsts, False)

    def backward(self, weights):
        """Per character position: the probability of the word from there on."""
        return self._pass(weights, self.ends, self.starts, self.lasts, True)


def _finder(pieces: list[str]):
    """An automaton that finds all pieces in a string in one pass."""
    from ahocorasick import Automaton

    finder = Automaton()
    for i, piece in enumerate(pieces):
        if len(piece) <= WORD_LENGTH:
            finder.add_word(piece, i * _LONGEST + len(piece))
    finder.make_automaton()
    return finder


@dataclass
class LanguageModel:
    """Piece probabilities (pieces and the unknown one, by language) and shares."""

    pieces: list[str]
    languages: list[str]
    probabilities: object
    shares: list[float]


def _expected_uses(counts: DataFrame, model: LanguageModel):
    """Expected uses of every piece per language under ``model``, as an array."""
    import numpy as np

    n_languages, unknown = len(model.languages), len(model.pieces)

    def run(batches: Iterator):
        import numpy as np
        import pyarrow as pa

        finder = _finder(model.pieces)
        total = np.zeros((unknown + 1) * n_languages)
        for batch in batches:
            for at in range(0, batch.num_rows, LATTICE_WORDS):
                part = batch.slice(at, LATTICE_WORDS)
                lattice = Lattice(part.column("word").to_pylist(), finder, unknown)
                language = part.column("language").to_numpy()
                sizes = lattice.lasts - lattice.firsts + 1
                of_use = np.repeat(np.arange(len(language)), sizes)[lattice.starts]
                weights = model.probabilities[lattice.pieces, language[of_use]][:, None]
                forward, backward = lattice.forward(weights), lattice.backward(weights)
                uses = (forward[lattice.starts] * weights * backward[lattice.ends])[:, 0]
                scale = part.column("n").to_numpy() / forward[lattice.lasts, 0]
                total += np.bincount(lattice.pieces * n_languages + language[of_use],
                                     uses * scale[of_use], len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])],
                                         ["slot", "uses"])

    sums = (counts.mapInArrow(run, "slot bigint, uses double")
            .groupBy("slot").agg(F.sum("uses").alias("uses")).toPandas())
    out = np.zeros((unknown + 1) * n_languages)
    out[sums["slot"]] = sums["uses"]
    return out.reshape(unknown + 1, n_languages)


def train(labelled: DataFrame, pieces: list[str], *, text_col: str = "text",
          language_col: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on rows whose language is known.

    About ``rows_per_language`` rows of each language are used, chosen by a hash
    of their text; this bounds the fit, not what is scored.  Rows without text
    or language are ignored.  A table without a usable row gives a model without
    languages, which leaves every text undetermined.
    """
    import numpy as np

    spark = labelled.sparkSession
    checkpoint_dir(spark)
    known = labelled.select(F.col(text_col).alias("text"), F.col(language_col).alias("lang")
                            ).where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in
             known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    model = LanguageModel(pieces, languages, np.ones((len(pieces) + 1, len(languages))),
                          [sizes[x] / sum(sizes.values()) for x in languages])
    if not languages:
        return model
    slot = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    about = F.create_map(*[F.lit(v) for x in languages for v in
                           (x, float(min(1.0, rows_per_language / sizes[x])))])[F.col("lang")]
    number = F.create_map(*[F.lit(v) for i, x in enumerate(languages) for v in (x, i)])

    def make_kernel():
        from collections import Counter

        def kernel(ids, texts):
            found = Counter((i, w) for i, t in zip(ids, texts) for w in words_of(t))
            return {"language": [k[0] for k in found], "word": [k[1] for k in found],
                    "n": list(found.values())}

        return kernel

    sample = known.where(slot < about * 1_000_000).select(
        number[F.col("lang")].cast("bigint").alias("language"), "text")
    counts = (map_texts(sample, "language", "text", make_kernel,
                        "language bigint, word string, n bigint")
              .groupBy("language", "word").agg(F.sum("n").alias("n")).checkpoint())
    model.probabilities /= len(pieces) + 1
    for _ in range(STEPS):
        # A small constant keeps pieces possible that a language has not shown.
        uses = _expected_uses(counts, model) + 0.1
        model.probabilities = uses / uses.sum(axis=0)
    return model


# Parts that a process remembers scores of, at most, and numbers kept for them.
REMEMBERED_PARTS = 300_000
REMEMBERED_NUMBERS = 4_000_000


class _Scorer:
    """Scores texts, remembering the space-separated parts it has seen.

    When the memory is full, parts that are not used again are forgotten.
    """

    def __init__(self, model: LanguageModel):
        self.model, self._finder = model, _finder(model.pieces)
        self._limit = min(REMEMBERED_PARTS, REMEMBERED_NUMBERS // (len(model.languages) + 1))
        self._rows, self._table = {}, self._room(0)
        self._old_rows, self._old_table = self._rows, self._table

    def _room(self, rows: int):
        """Per part: its log-probability by language, and its number of words."""
        import numpy as np

        return np.zeros((max(1024, rows), len(self.model.languages) + 1))

    def _learn(self, parts: list[str]) -> None:
        first, needed = len(self._rows), len(self._rows) + len(parts)
        if needed > len(self._table):
            grown = self._room(max(needed, 2 * len(self._table)))
            grown[:len(self._table)] = self._table
            self._table = grown
        # Parts of the older memory move over, the others are scored.
        seen = [p for p in parts if p in self._old_rows]
        middle = first + len(seen)
        self._table[first:middle] = self._old_table[[self._old_rows[p] for p in seen]]
        new = [p for p in parts if p not in self._old_rows]
        self._table[middle:needed] = self._measure(new)
        self._rows.update(zip(seen + new, range(first, needed)))

    def _measure(self, parts: list[str]):
        import numpy as np

        out = np.zeros((len(parts), self._table.shape[1]))
        words = [words_of(p) for p in parts]
        distinct = sorted({w for ws in words for w in ws})
        if distinct:
            at = {w: i for i, w in enumerate(distinct)}
            logs = np.concatenate([self._log_chances(distinct[i:i + LATTICE_WORDS])
                                   for i in range(0, len(distinct), LATTICE_WORDS)])
            part = np.repeat(np.arange(len(parts)), [len(ws) for ws in words])
            uses = np.array([at[w] for ws in words for w in ws], np.int64)
            for column in range(logs.shape[1]):
                out[:, column] = np.bincount(part, logs[uses, column], len(parts))
            out[:, -1] = [len(ws) for ws in words]
        return out

    def _log_chances(self, words: list[str]):
        """The log-probability of each word by language."""
        import numpy as np

        lattice = Lattice(words, self._finder, len(self.model.pieces))
        return np.log(lattice.forward(self.model.probabilities[lattice.pieces])[lattice.lasts])

    def score_all(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and probability of each text; new parts are learned together."""
        # Commas and stops belong to no word, so "word," and "word." are one part.
        split = [t.lower().replace(",", " ").replace(".", " ").split() for t in texts]
        missing = {p for parts in split for p in parts if p not in self._rows}
        if len(self._rows) + len(missing) > self._limit and self._rows:
            self._old_rows, self._old_table = self._rows, self._table
            self._rows, self._table = {}, self._room(0)
            missing = {p for parts in split for p in parts}
        if missing:
            self._learn(sorted(missing))
        return [self._score(parts) for parts in split]

    def _score(self, parts: list[str]) -> tuple[str, float]:
        import numpy as np

        rows = np.fromiter(map(self._rows.__getitem__, parts), np.int64, len(parts))
        total = self._table[rows].sum(axis=0)
        if not total[-1] or not self.model.languages:
            return UNDETERMINED, 0.0
        logs = total[:-1] + np.log(self.model.shares)
        chances = np.exp(logs - logs.max())
        best = int(np.argmax(chances))
        return self.model.languages[best], float(chances[best] / chances.sum())


def _scorer(shared) -> _Scorer:
    return _Scorer(shared.value)


def identify(docs: DataFrame, model: LanguageModel, *, text_col: str = "text",
             language_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the predicted language of each whole text and its probability.

    The result keeps all columns; columns already named like the two new ones
    are replaced.  A null text, or one without a letter, gets ``und`` and 0.
    Equal texts get equal results; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = held_in_process(_scorer, shared)
        for texts in batches:
            found = []
            for at in range(0, len(texts), SLICE_ROWS):
                found += scorer.score_all([t or "" for t in texts[at:at + SLICE_ROWS]])
            yield pd.DataFrame(found, columns=["language", "score"])

    predict = F.pandas_udf(predict, "language string, score double")
    found = docs.withColumn("_identified", predict(F.col(text_col)))
    return (found.withColumns({language_col: F.col("_identified.language"),
                               score_col: F.col("_identified.score")}).drop("_identified"))
