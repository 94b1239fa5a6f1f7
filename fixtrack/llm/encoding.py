"""Token ids of whole texts by a byte-level BPE tokenizer file, with each distinct piece merged once.

The tokenizer cuts a text into pieces (words with the space before them,
numbers, symbols, white space) and merges the bytes of each piece on its own.
Most pieces recur, so their ids are kept and only new ones reach the model.

A space after or before a visible character always begins a piece, so many texts
at once are cut there, by Arrow, and each distinct word among them is looked up once.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The tokenizer's split rule. Python's \w also counts numerals that are no
# decimal digits, and its \s some control characters; texts holding one of
# those, a character beyond 16 bits or a special token go whole to the library.
_PIECES = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
)
_LONGEST_KEPT = 64
# The same rule for Arrow, which cannot look ahead: for words without two blanks in a row.
_BLANK = r"\s\x0b\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_WORD_PIECES = rf"'(?:s|t|re|ve|m|ll|d)| ?\p{{L}}+| ?\p{{N}}+| ?[^{_BLANK}\p{{L}}\p{{N}}]+|[{_BLANK}]"
_UNFIT_WORD = rf"[{_BLANK}][{_BLANK}]|\x00"
# A space after a blank, with another blank or the end after it, lies inside a piece.
_INNER_SPACE = rf"[{_BLANK}] (?:[{_BLANK}]|$)"


def _differs(c: str) -> bool:
    return "\x1c" <= c <= "\x1f" or (c.isnumeric() and not c.isdecimal() and not c.isalpha())


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary's entries.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in own]
    return {b: chr(256 + i) for i, b in enumerate(rest)}


def _lists(found: list[bytes]) -> pa.ListArray:
    """One list of ids for each entry."""
    bounds = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype="<i4")))


def _chained(lists: pa.ListArray, bounds: pa.Array) -> pa.ListArray:
    """Joins the lists between each two neighbours of ``bounds`` into one."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)


class Remembered(dict):
    """Texts and what ``make`` gives for them, filled on first use.

    When it is full, its entries move to an older generation, from which those
    in use come back; so common texts stay and memory is bounded. Long ones are
    not kept.
    """

    def __init__(self, make: Callable, limit: int):
        super().__init__()
        self._make, self._limit = make, limit
        self._older: dict = {}

    def __missing__(self, text: str):
        found = self._older.get(text, self)
        if found is self:
            found = self._make(text)
        if len(text) > _LONGEST_KEPT:
            return found
        if len(self) >= self._limit:
            self._older = dict(self)
            self.clear()
        self[text] = found
        return found


class TextEncoder:
    """Encodes texts with a tokenizer file; ``kept_pieces`` bounds the memory.

    Without ``special_ids`` the names of special tokens inside a text are ordinary text.
    """

    _opened: dict[str, TextEncoder] = {}

    def __init__(self, path: str, kept_pieces: int = 300_000, special_ids: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_file(path)
        self._tokenize, self._letters = self._library.model.tokenize, _byte_letters()
        self._pieces = Remembered(self._merge, kept_pieces)
        self._library.encode_special_tokens = not special_ids
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()] if special_ids else []
        odd = "".join(re.escape(c) for c in map(chr, range(0x10000)) if _differs(c))
        self._odd = re.compile(f"[{odd}\U00010000-\U0010ffff]")

    def _merge(self, piece: str) -> bytes:
        """The ids of one piece as little-endian unsigned 32-bit integers."""
        plain = piece.isascii() and piece.isprintable()
        letters = piece.replace(" ", "Ġ") if plain else piece.encode().decode("latin-1").translate(self._letters)
        tokens = [t.id for t in self._tokenize(letters)]
        return struct.pack(f"<{len(tokens)}I", *tokens)

    @classmethod
    def open(cls, path: str) -> TextEncoder:
        """The encoder of this Python process, so that tasks on one worker share the pieces seen."""
        if path not in cls._opened:
            cls._opened[path] = cls(path)
        return cls._opened[path]

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if self._odd.search(text) or any(token in text for token in self._special):
            ids = self._library.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        return b"".join(map(self._pieces.__getitem__, _PIECES.findall(text)))

    def encode_all(self, texts: pa.Array, end: bytes = b"") -> pa.ListArray:
        """The ids of each text, then those in ``end``; null is an empty text."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _INNER_SPACE)
        for token in self._special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts, ends = words.offsets[:-1].to_numpy(), words.offsets[1:].to_numpy()
        coded = words.values.dictionary_encode()
        spaced = pc.binary_join_element_wise(" ", coded.dictionary, "")
        unfit = pc.match_substring_regex(spaced, _UNFIT_WORD)
        # The first word of a text has no space before it; a text that is not cut stands in its place.
        first = pc.if_else(whole, texts, words.values.take(words.offsets[:-1]))
        alone = [*spaced.filter(unfit).to_pylist(), *first.to_pylist()]
        table = pa.concat_arrays([self._encode_words(spaced), _lists([*map(self.encode, alone), end])])

        place = np.arange(len(spaced))
        place[unfit.to_numpy(zero_copy_only=False)] = np.arange(len(spaced), len(spaced) + len(alone) - len(first))
        codes = place[coded.indices.to_numpy()]
        codes[starts] = np.arange(len(table) - 1 - len(first), len(table) - 1)
        codes = np.insert(codes, ends, len(table) - 1)
        bounds = np.append(0, ends + np.arange(1, len(ends) + 1))
        return _chained(table.take(pa.array(codes)), pa.array(bounds))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word; each distinct piece among them is looked up once."""
        pieces = pc.split_pattern(pc.replace_substring_regex(words, _WORD_PIECES, "\\0\0"), "\0")
        coded = pieces.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        return _chained(_lists([*map(self._pieces.__getitem__, distinct)]).take(coded.indices), pieces.offsets)

    def encode_new(self, text: str) -> list[int]:
        """The ids of a text of which no piece is likely to have been seen."""
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        letters = {c: b for b, c in _byte_letters().items()}
        table = [b""] * self._library.get_vocab_size()
        for token, i in self._library.get_vocab().items():
            table[i] = bytes(letters.get(c, ord(c)) for c in token)
        return table
