"""Word lists of texts, as language and toxicity models see them."""

from __future__ import annotations

# ASCII letters and all bytes of longer UTF-8 characters stay; the rest separates words.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text in order, without ASCII digits and punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split()
