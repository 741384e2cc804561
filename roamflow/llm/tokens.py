"""Token ids of whole texts, as the tokenizer library gives them but with words cached.

The vocabulary file splits texts at white space and treats every piece on its own, so a word has
the same ids wherever it stands.  Most words repeat: each is encoded once, kept under a 64-bit
hash of its bytes, and looked up for all texts of a chunk together.
"""

from __future__ import annotations

import re
import unicodedata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from roamflow.llm.words import Words, text_bytes

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# White space for Python and its patterns, but not for the vocabulary's.
_SEPARATORS = frozenset("\x1c\x1d\x1e\x1f")
# The same for vocabularies that keep a space with the word behind it.
_SPACED_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space other than the bytes that split words.
_OTHER_SPACES = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# Words after which the cache starts afresh.  An entry takes about 40 bytes.
CACHE_WORDS = 4_000_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the code points from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class WordTokenizer:
    """Encodes texts with one vocabulary file and remembers the words it has met.

    The file is one that drops white space and lower-cases words.
    """

    def __init__(self, path: str | Path):
        self.tokenizer = Tokenizer.from_file(str(path))
        self.model = self.tokenizer.model
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = byte_letters()
        self.forget()

    def split(self, texts: pa.Array) -> Words:
        """The parts of the texts that are encoded on their own."""
        return Words.read(texts)

    def forget(self) -> None:
        """Empty the cache: sorted hashes, and where each word's ids lie in the pool."""
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.counts = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype="<u4")

    def _piece(self, piece: str) -> list[int]:
        if not (piece.isascii() and piece.isprintable()):
            piece = piece.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.model.tokenize(piece)]

    def word(self, word: str) -> list[int]:
        """Ids of a text without ASCII white space."""
        # Lower case goes letter by letter, so a final capital sigma stays an ordinary one.
        low = (word if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ")).lower()
        if low.isalpha():
            return self._piece(low)
        if "<|" in word and any(token in word for token in self.special) or not _SEPARATORS.isdisjoint(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        return [i for piece in _PIECES.findall(low) for i in self._piece(piece)]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = [self.word(word) for word in words]
        counts = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        starts = len(self.pool) + np.cumsum(counts) - counts
        flat = np.fromiter((i for own in ids for i in own), dtype="<u4", count=int(counts.sum()))
        self.pool = np.concatenate([self.pool, flat])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.counts = np.insert(self.counts, at, counts)

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end``, and the bounds of each text's ids."""
        words = self.split(texts)
        hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        new = np.ones(len(hashes), dtype=bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] != hashes
        if len(self.hashes) + new.sum() > CACHE_WORDS:
            self.forget()
            new[:] = True
        data, chosen = words.data.tobytes(), first[new]
        self._learn(hashes[new], [data[s:e].decode() for s, e in zip(words.starts[chosen].tolist(), words.ends[chosen].tolist(), strict=True)])
        at = np.searchsorted(self.hashes, hashes)[which]
        # The end mark is one more id behind the pool.
        starts = np.insert(self.starts[at], words.bounds[1:], len(self.pool))
        counts = np.insert(self.counts[at], words.bounds[1:], 1)
        stops = np.cumsum(counts)
        ids = np.append(self.pool, np.uint32(end))[np.repeat(starts - stops + counts, counts) + np.arange(stops[-1] if len(stops) else 0)]
        bounds = np.concatenate([[0], stops[words.bounds[1:] + np.arange(len(texts))]])
        return ids.astype("<u4", copy=False), bounds


class SpacedTokenizer(WordTokenizer):
    """The same for a byte-level vocabulary file that keeps white space and case.

    Such a file joins a space to the word behind it.  A part is therefore a word with all white
    space before it, and the white space at the end of a text is a part of its own.
    """

    def __init__(self, path: str | Path):
        super().__init__(path)
        self.unsplittable = "|".join([_OTHER_SPACES, *map(re.escape, self.special)])

    def split(self, texts: pa.Array) -> Words:
        words = Words.read(texts)
        offsets = text_bytes(texts)[1]
        ends = np.insert(words.ends, words.bounds[1:], offsets[1:])
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(ends)]
        return Words(words.data, starts, ends, words.bounds + np.arange(len(texts) + 1))

    def word(self, word: str) -> list[int]:
        # All Unicode versions agree on which of these characters are letters.
        if not word or max(word) < "\u0220":
            return [token.id for piece in _SPACED_PIECES.findall(word)
                    for token in self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """As above; texts with other white space or a special token are encoded whole."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = np.flatnonzero(pc.match_substring_regex(texts, self.unsplittable).to_numpy(zero_copy_only=False))
        if not len(whole):
            return super().encode(texts, end)
        split = pc.if_else(pa.array(np.isin(np.arange(len(texts)), whole)), "", texts)
        ids, bounds = super().encode(split, end)
        own = [np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4") for text in texts.take(pa.array(whole)).to_pylist()]
        counts = np.diff(bounds)
        counts[whole] += [len(x) for x in own]
        at = np.repeat(bounds[whole], [len(x) for x in own])
        return np.insert(ids, at, np.concatenate(own)), np.concatenate([[0], np.cumsum(counts)])
