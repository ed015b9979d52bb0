"""Byte-pair encoding by prefix dynamic programming.

In byte-pair encoding every prefix of a piece has exactly one possible last
token: the token that ends the prefix's own encoding.  It is found from the
last tokens of shorter prefixes, because two tokens may stand side by side only
if no merge would have crossed their border.  One pass over a piece therefore
gives the last token and the token count of *every* prefix, in time linear in
its length, and appending or editing text only touches what follows.

A :class:`BytePairs` object is a few dictionaries and travels to Spark tasks as
a broadcast; its size is that of the vocabulary.
"""

from __future__ import annotations

import base64
import json

import regex

from featureprep.llm.texts import Recent

# The pieces that are encoded separately (a contraction, a word, a number, other
# signs, white space), as published with the vocabularies that use it.
PIECE_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

# Remembered answers about neighbouring tokens, at most.
_PAIR_LIMIT = 1_000_000


class BytePairs:
    """A byte-level vocabulary whose token ids are also its merge order.

    ``ranks`` maps token bytes to ids and must hold all 256 single bytes.
    ``specials`` maps strings that are taken whole out of a text to their ids.
    """

    def __init__(self, ranks: dict[bytes, int], specials: dict[str, int] | None = None):
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
        self.specials = dict(specials or {})
        self.token_bytes = {i: t for t, i in ranks.items()}
        self.token_bytes.update({i: s.encode() for s, i in self.specials.items()})
        self._halves: dict[int, tuple[int, int]] = {}
        self._joined: dict[tuple[int, int], int] = {}
        self._seen: dict[int, bool] = {}  # answers of adjacent()
        # Every ending of a token, with the token's id or -1: a search backwards
        # from a prefix's end stops at the first string that ends no token.
        self._endings: dict[bytes, int] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            if len(token) > 1:
                halves = self._find_halves(token, rank, ranks)
                if halves is None:
                    continue  # no text is ever encoded to this token
                self._halves[rank] = halves
                self._joined[halves] = rank
            for start in range(1, len(token)):
                self._endings.setdefault(token[start:], -1)
            self._endings[token] = rank

    def _find_halves(self, token, rank, ranks):
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)
            if (left < rank and right < rank and self._known(left) and self._known(right)
                    and self.adjacent(left, right)):
                return left, right
        return None

    def _known(self, token: int) -> bool:
        return token in self._halves or len(self.token_bytes[token]) == 1

    def adjacent(self, left: int, right: int) -> bool:
        """Whether an encoding can hold ``left`` directly before ``right``.

        Merges are undone from the latest to the earliest on the two sides of
        the border.  If the tokens then at the border have a merge of their own
        that comes before the one just undone, it would have happened first.
        """
        undone = 1 << 62
        while True:
            if self._joined.get((left, right), undone) < undone:
                return False
            left_halves, right_halves = self._halves.get(left), self._halves.get(right)
            if left_halves and (left > right or not right_halves):
                undone, left = left, left_halves[1]
            elif right_halves:
                # Equal merges happen from left to right, so the border's own
                # merge also wins against an equal one inside the right token.
                undone, right = right + 1, right_halves[0]
            else:
                return True

    def prefix_table(self, piece: bytes) -> tuple[list[int], list[int]]:
        """The last token and the token count of each prefix of ``piece``.

        Entry ``i`` of both lists belongs to the prefix of ``i + 1`` bytes.
        """
        last: list[int] = []
        counts: list[int] = []
        self.extend(piece, last, counts)
        return last, counts

    def extend(self, piece: bytes, last: list[int], counts: list[int]) -> None:
        """Complete the table of a piece whose first ``len(last)`` bytes are done."""
        endings, seen = self._endings, self._seen
        if len(seen) > _PAIR_LIMIT:
            seen.clear()
        for end in range(len(last) + 1, len(piece) + 1):
            start = end - 1
            while True:
                token = endings[piece[start:end]]
                if token >= 0:
                    if not start:
                        last.append(token)
                        counts.append(1)
                        break
                    pair = last[start - 1] << 32 | token
                    fits = seen.get(pair)
                    if fits is None:
                        fits = seen[pair] = self.adjacent(last[start - 1], token)
                    if fits:
                        last.append(token)
                        counts.append(counts[start - 1] + 1)
                        break
                start -= 1

    def encode_piece(self, piece: bytes) -> list[int]:
        """The token ids of one piece, read backwards from the prefix table."""
        last, _ = self.prefix_table(piece)
        out, end = [], len(piece)
        while end:
            out.append(last[end - 1])
            end -= len(self.token_bytes[out[-1]])
        return out[::-1]


def rank_table(data: bytes) -> dict[int, bytes]:
    """The bytes of each token id, from lines of ``<base64 token> <rank>``."""
    lines = (line.split() for line in data.splitlines() if line.strip())
    return {int(rank): base64.b64decode(token) for token, rank in lines}


def read_rank_file(data: bytes) -> BytePairs:
    """A vocabulary from lines of ``<base64 token> <rank>``."""
    return BytePairs({token: rank for rank, token in rank_table(data).items()})


def read_vocabulary_json(data: bytes) -> BytePairs:
    """A byte-level vocabulary from a ``tokenizer.json`` document.

    Only plain byte-level pair encoding is accepted: no normalizer, no added
    leading space, special strings matched as they are.
    """
    spec = json.loads(data)
    model, pieces = spec["model"], spec["pre_tokenizer"] or {}
    if (model["type"] != "BPE" or pieces.get("type") != "ByteLevel" or spec["normalizer"]
            or pieces.get("add_prefix_space") or not pieces.get("use_regex", True)):
        raise ValueError("not a plain byte-level pair encoding")
    byte_of = printable_bytes()
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()
             if token not in added}
    return BytePairs(ranks, added)


def printable_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in such documents:
    visible Latin-1 characters for themselves, the others counted from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{chr(b): b for b in shown}, **{chr(0x100 + i): b for i, b in enumerate(hidden)}}


# Stands for a part whose pieces depend on its neighbours.
_OPEN = object()


class PieceCache:
    """Maps whole texts through a function of their pieces, remembering results.

    Texts are first cut at single spaces, which always start a piece; a part is
    looked up as a whole.  Where white space touches a cut, the piece borders
    depend on the neighbours, and the text is cut by the pattern instead.
    """

    def __init__(self, of_piece, combine):
        self._of_piece, self._combine = of_piece, combine
        self._pattern = regex.compile(PIECE_PATTERN)
        self._parts = Recent(self._part, 300_000)  # parts that follow a space
        self._pieces = Recent(lambda piece: of_piece(piece.encode()), 150_000)

    def pieces(self, text: str) -> list[str]:
        return self._pattern.findall(text)

    def lookup(self, text: str) -> tuple[list, bool]:
        """The results for the segments of ``text`` in order, and whether the
        segments are its space-separated parts; see :meth:`segments`."""
        first, *rest = text.split(" ")
        if not rest or first and not first[-1].isspace():
            found = self._parts.get_all(rest)
            if _OPEN not in found:
                return [*self._pieces.get_all(self.pieces(first)), *found], True
        return self._pieces.get_all(self.pieces(text)), False

    def values(self, text: str) -> list:
        return self.lookup(text)[0]

    def segments(self, text: str, by_part: bool) -> list[str]:
        """The strings whose results :meth:`lookup` gave."""
        if not by_part:
            return self.pieces(text)
        first, *rest = text.split(" ")
        return [*self.pieces(first), *(" " + p for p in rest)]

    def _part(self, part: str):
        """The result for a part after a space, or ``_OPEN``."""
        if part.isalpha():
            return self._of_piece((" " + part).encode())
        if not part or part[0].isspace() or part[-1].isspace():
            return _OPEN
        letters = part.rstrip(",.")
        if letters.isalpha():  # letters and signs are pieces of their own
            return self._combine([self._parts[letters], self._pieces[part[len(letters):]]])
        return self._combine(self._pieces.get_all(self.pieces(" " + part)))
