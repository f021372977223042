"""Fast, exact encoding with byte-level BPE files of the ``tokenizers`` library.

Both kinds of file split a text before they merge, and never merge across a
split.  So a text's ids are those of its space-separated pieces in turn, and
each distinct piece needs to be encoded only once.
"""

from __future__ import annotations

import re
from array import array
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from logweave.llm.shared import share

CACHED_PIECES = 1_000_000


# Latin letters that are their own composed form and have a simple lower case.
_LATIN = "À-ÖØ-öø-įı-ňŊ-ž"


def _byte_characters() -> dict[int, str]:
    """The visible character that stands for each byte in the files' vocabularies.

    Visible Latin-1 characters stand for themselves, all other bytes take the
    characters from 256 on in turn.
    """
    hidden = [*range(33), *range(127, 161), 173]
    return {byte: chr(256 + i) for i, byte in enumerate(hidden)}


class PieceIds(dict):
    """The ids of text pieces as little-endian 32-bit integers, encoded on first use."""

    # What the files' own split patterns do to ASCII and Latin characters.
    _SPLIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z{_LATIN}]+| ?[0-9]+| ?[^\sA-Za-z0-9{_LATIN}]+"
                        r"|\s+(?!\S)|\s+")
    _SPLIT_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[a-z{_LATIN}]+|[0-9]|[^a-z0-9{_LATIN}]+")
    _PLAIN = re.compile(f"[ \n!-~{_LATIN}]+")

    def __init__(self, definition: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._merge_part = self._tokenizer.model.tokenize
        self.word_ends = self._tokenizer.normalizer is not None
        self._merged: dict[str, bytes] = {}
        self._characters = _byte_characters()

    def __missing__(self, piece: str | bytes) -> bytes:
        text = piece.decode() if isinstance(piece, bytes) else piece
        if self._PLAIN.fullmatch(text):
            parts = self._SPLIT_WORDS.findall(text.lower()) if self.word_ends else self._SPLIT.findall(text)
            ids = b"".join([self._merged.get(part) or self._merge(part) for part in parts])
        else:
            ids = array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[piece] = ids
        return ids

    def _merge(self, part: str) -> bytes:
        shown = part.replace(" ", "Ġ").replace("\n", "Ċ") if part.isascii() else \
            part.encode().decode("latin-1").translate(self._characters)
        ids = self._merged[part] = array("I", [token.id for token in self._merge_part(shown)]).tobytes()
        return ids

    def forget(self) -> None:
        """Free the pieces seen so far once there are many."""
        if len(self) + len(self._merged) > CACHED_PIECES:
            self.clear()
            self._merged.clear()


class TextEncoder:
    """Encodes whole texts with one tokenizer definition."""

    _BEFORE_WORD = re.compile(r" (?=\S)")

    def __init__(self, definition: str) -> None:
        self._definition, self._ids = definition, PieceIds(definition)

    def __reduce__(self) -> tuple:
        return TextEncoder, (self._definition,)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        self._ids.forget()
        if self._ids.word_ends:
            pieces = text.encode().split()  # at ASCII white space only
        else:
            # A space before a word belongs to the word.
            first, *rest = self._BEFORE_WORD.split(text)
            pieces = [first, *[" " + word for word in rest]] if first else [" " + word for word in rest]
        return b"".join(map(self._ids.__getitem__, pieces))


def share_encoder(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """A broadcast ``TextEncoder`` for a tokenizer file that the calling process can read.

    A Python worker unpacks a broadcast value once and keeps it, so the pieces
    that one task has encoded are known to the worker's next tasks.
    """
    return share(spark, TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8")))
