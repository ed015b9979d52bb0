"""Token ids of whole texts for vocabularies that encode each word by itself."""

from __future__ import annotations

import re
from array import array

from featureprep.llm.byte_pair import printable_bytes
from featureprep.llm.texts import Recent, held_in_process

_SIGNS = frozenset(",.")
# Python takes these four for white space, tokenizers encode them.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_PARTS = re.compile(rf"[\S{_SEPARATORS}]+")
# Lower-case letters that no normalisation changes or joins with others.
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")


def split_parts(text: str) -> list[str]:
    """The parts of a text between what tokenizers take for white space."""
    if any(c in text for c in _SEPARATORS):
        return _PARTS.findall(text)
    return text.split()


class WordEncoder:
    """Encodes texts with a ``tokenizer.json`` document, one distinct part at a time.

    The tokenizer must drop white space and case, and split letters from signs, so a text's ids are those of its
    space-separated parts in order.  Most parts of a text have been seen before.
    Plain words skip the tokenizer's own search for words and go to its merges at once.
    """

    def __init__(self, tokenizer: bytes):
        import os

        # Spark already runs one task per core; more threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(tokenizer)
        self._model = self._tokenizer.model
        if self._whole("Aa") != self._whole("aa"):
            raise ValueError("the tokenizer does not lower the case")
        if any(len(self._whole(f"a{space}a")) != 2 * len(self._whole("a"))
               for space in (" ", "\n", "\t ")):
            raise ValueError("the tokenizer does not drop white space")
        self._shown = {b: c for c, b in printable_bytes().items()}
        self._merges_words = all(self._merged(w) == self._whole(w)
                                 for w in ("a", "the", "straße", "éà", "internationalisation"))
        self._known = Recent(self._ids)

    def _whole(self, part: str) -> bytes:
        return _pack(self._tokenizer.encode(part, add_special_tokens=False).ids)

    def _merged(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self._shown)
        return _pack([token.id for token in self._model.tokenize(word)])

    def _ids(self, part: str) -> bytes:
        if self._merges_words and part.isalpha() and part.isascii():
            return self._merged(part.lower())
        # Letters are always encoded apart from a sign that follows them.
        if part[-1] in _SIGNS and part[-2:-1].isalpha() and len(part[-2].lower()) == 1:
            return self._known[part[:-1]] + self._known[part[-1]]
        if self._merges_words:
            if max(part) < "\u0300":  # where lowering needs no context
                part = part.lower()
            if _PLAIN_WORD.fullmatch(part):
                return self._merged(part)
        return self._whole(part)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers, little-endian as processors are."""
        # Lower case is what the tokenizer makes of it, for ASCII letters at least.
        return [b"".join(self._known.get_all(split_parts(t.lower() if t.isascii() else t)))
                for t in texts]


def _pack(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def word_encoder(tokenizer: bytes) -> WordEncoder:
    return held_in_process(WordEncoder, tokenizer)
