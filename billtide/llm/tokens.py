"""Token ids of whole texts from a byte-level BPE tokenizer file, with a word cache.

Byte-level BPE first cuts a text into pieces and then merges inside each piece.
No piece continues across a space that follows a visible character, from a
letter or digit into punctuation or a line break, nor from a single line break
into what follows. So a text can be cut at those places, each distinct part
encoded once, and the ids joined: the result is what the tokenizer gives for the
whole text, and the cache only saves work. A part that is all letters is one
piece, so it goes straight to the tokenizer's merges. A text that spells out one
of the tokenizer's special tokens is encoded uncut.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Ends every document.
END_ID = 0
MAX_CACHED = 750_000
MAX_CACHED_LENGTH = 48

_BREAK = re.compile(r"(?<!\s)(?= )")
_WIDE_SPACE = re.compile(r"\s ")
_PART_END = re.compile(r"(?<=[^\W_])(?=[^\w\s]|\n)|(?<=\S\n)(?=\S)")
_SENTENCE_ENDS = ".,;:!?"

#: How byte-level vocabularies spell each byte: visible Latin-1 characters as they are, the others from U+0100 on.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LETTERS = {byte: 0x100 + at for at, byte in enumerate(sorted(set(range(0x100)) - set(_VISIBLE)))}
_SPACE_LETTER = chr(_BYTE_LETTERS[0x20])


class _Codes(dict):
    """Ids by run of text; a run that is not there yet is encoded when it is looked up."""

    def __init__(self, encode: Callable[[str | tuple[str]], bytes]) -> None:
        self._encode = encode

    def __missing__(self, run: str | tuple[str]) -> bytes:
        return self._encode(run)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids (as bytes)."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._merge = self._tokenizer.model.tokenize
        self._letters_are_pieces = self._tokenizer.normalizer is None and isinstance(self._tokenizer.pre_tokenizer, ByteLevel)
        self._marks = {mark: self._encode_whole(mark) for mark in _SENTENCE_ENDS}
        self._codes = _Codes(self._encode_run)

    @property
    def vocabulary_size(self) -> int:
        return self._tokenizer.get_vocab_size()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text; a null or empty text has none."""
        if len(self._codes) > MAX_CACHED:
            self._codes.clear()
        code = self._codes.__getitem__
        return [
            b"" if not text else self._encode_whole(text) if self._has_special(text) else b"".join(map(code, _runs(text)))
            for text in texts
        ]

    def _has_special(self, text: str) -> bool:
        return any(token in text for token in self._special)

    def _encode_run(self, run: str | tuple[str]) -> bytes:
        """Ids of a new run, put together from its parts; a word and its mark join so fast that only the word is kept."""
        if isinstance(run, str):
            if run.isalnum():
                return self._encode_part(run)
            mark = self._marks.get(run[-1:])
            if mark and run[:-1].isalnum():
                return self._codes[run[:-1]] + mark
        text = _spelled(run)
        first, *rest = _PART_END.split(text)
        if not rest:
            return self._encode_part(run)
        parts = [first[1:] if first[:1] == " " else (first,), *((part,) for part in rest)]
        return self._kept(run, text, b"".join([self._codes[part] for part in parts]))

    def _encode_part(self, part: str | tuple[str]) -> bytes:
        """Ids of a part that is not cut any further."""
        text = _spelled(part)
        word = part if isinstance(part, str) else text
        if not (self._letters_are_pieces and word.isalpha()):
            return self._kept(part, text, self._encode_whole(text))
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        merged = self._merge(letters if word is text else _SPACE_LETTER + letters)
        return self._kept(part, text, array("I", [token.id for token in merged]).tobytes())

    def _kept(self, run: str | tuple[str], text: str, code: bytes) -> bytes:
        """The ids, remembered if the run is short."""
        if len(text) <= MAX_CACHED_LENGTH:
            self._codes[run] = code
        return code

    def _encode_whole(self, text: str) -> bytes:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoded.ids).tobytes()


def _spelled(run: str | tuple[str]) -> str:
    return run[0] if isinstance(run, tuple) else " " + run


def _runs(text: str) -> list[str | tuple[str]]:
    """Cut a text at every space that follows a visible character.

    A run is named by what follows that space; the first, which no such space
    starts, is wrapped in a tuple.
    """
    if _WIDE_SPACE.search(text):
        first, *rest = _BREAK.split(text)
        return [(first,), *(run[1:] for run in rest)]
    runs = text.split(" ")
    runs[0] = (runs[0],)
    return runs


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TextEncoder:
    """The process's encoder for a tokenizer file, loaded once."""
    return TextEncoder(tokenizer_file)
