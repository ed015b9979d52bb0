"""Exact token counts that also answer budget questions.

The prefix table of :mod:`featureprep.llm.byte_pair` holds the token count of
every prefix.  Summed over a text it gives the exact count, and the same table
tells where a token budget is used up, so truncating to any length needs no
second encoding.
"""

from __future__ import annotations

from collections.abc import Sequence

import regex
from pyspark.sql import DataFrame

from featureprep.llm.byte_pair import BytePairs, PieceCache, read_vocabulary_json
from featureprep.llm.texts import held_in_process, map_texts
from featureprep.sources import files


class TokenCounter:
    """Counts tokens of texts; special strings inside a text count as one token."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self._cache = PieceCache(lambda piece: pairs.prefix_table(piece)[1][-1], sum)
        longest_first = sorted(pairs.specials, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")"
                                      ) if longest_first else None

    def _spans(self, text: str) -> list[str]:
        """The text cut at special strings: ordinary and special spans in turn."""
        if self._special and any(s in text for s in self.pairs.specials):
            return self._special.split(text)
        return [text]

    def count(self, text: str) -> int:
        spans = self._spans(text)
        return len(spans) // 2 + sum(sum(self._cache.values(s)) for s in spans[::2] if s)

    def bytes_within(self, text: str, budget: int) -> int:
        """Length in bytes of the text's first ``budget`` tokens."""
        done = 0
        for i, span in enumerate(self._spans(text)):
            if i % 2:
                if not budget:
                    return done
                budget -= 1
                done += len(span.encode())
                continue
            values, by_part = self._cache.lookup(span) if span else ([], False)
            if sum(values) <= budget:
                budget -= sum(values)
                done += len(span.encode())
                continue
            for segment, n in zip(self._cache.segments(span, by_part), values):
                if n > budget:
                    return done + self._within_segment(segment, budget)
                budget -= n
                done += len(segment.encode())
        return done

    def _within_segment(self, segment: str, budget: int) -> int:
        done = 0
        for piece in self._cache.pieces(segment):
            last, counts = self.pairs.prefix_table(piece.encode())
            end = len(counts)
            while end and counts[end - 1] > budget:
                end -= len(self.pairs.token_bytes[last[end - 1]])
            done += end
            if end < len(counts):
                break
            budget -= counts[-1]
        return done


def _counter(vocabulary: bytes) -> TokenCounter:
    return TokenCounter(read_vocabulary_json(vocabulary))


def count_tokens(docs: DataFrame, vocabulary_path: str, *, id_col: str = "doc_id",
                 text_col: str = "text", budgets: Sequence[int] = ()) -> DataFrame:
    """Exact token counts of whole texts, without added begin or end tokens.

    Returns one row per input row: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``budget_bytes``, an array with the number of leading bytes that each of
    ``budgets`` tokens covers (the whole length if the text is shorter).

    Null and empty texts have no bytes and no tokens.  Repeated rows are counted
    each; an empty table gives an empty result.  Texts of any length are read
    whole, in time linear in their length.
    """
    vocabulary = files.read_bytes(vocabulary_path)
    wanted = [int(b) for b in budgets]
    id_type = docs.schema[id_col].dataType.simpleString()

    def make_kernel():
        counter = held_in_process(_counter, vocabulary)

        def kernel(ids, texts):
            sizes = [len(t.encode()) for t in texts]
            counts = [counter.count(t) for t in texts]
            within = [[size if n <= b else counter.bytes_within(t, b) for b in wanted]
                      for t, size, n in zip(texts, sizes, counts)]
            return {"id": ids, "n_bytes": sizes, "n_tokens": counts, "budget_bytes": within}

        return kernel

    return map_texts(docs, id_col, text_col, make_kernel,
                     f"`{id_col}` {id_type}, n_bytes bigint, n_tokens bigint, "
                     "budget_bytes array<bigint>")
