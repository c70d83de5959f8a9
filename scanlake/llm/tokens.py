"""Token ids of whole texts by a tokenizer file, remembering the ids of frequent words.

A byte-pair tokenizer first cuts a text into words and merges only within
them.  So the ids of a text are those of its words put together, and a word
met before need not be merged again.  The merges, the normaliser and the
vocabulary are those of the ``tokenizers`` library; only the cutting is done
here, with the pattern that the tokenizer file states.  Texts with unusual
white space, and tokenizers of other kinds, go to the library whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import numpy as np
import regex

#: White space and control characters that need the library's own cutting.
_UNUSUAL = re.compile("[\\x00-\\x08\\x0b-\\x1f\\x7f-\\xa0\\u1680\\u180e\\u2000-\\u200f"
                      "\\u2028-\\u202f\\u205f-\\u206f\\u3000\\ufeff]")
#: Pieces of text that no word of a byte-level tokenizer reaches across.
_PIECES = re.compile(r"\s?\S+|\s+(?!\S)|\s+")
#: White space that is one such piece and more than one character long.
_LONG_SPACE = re.compile(r"\s\s(?:\s|\Z)")
#: How byte-level tokenizers cut words unless their file says otherwise.
BYTE_LEVEL_WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                    r"|\s+(?!\S)|\s+")


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order.
    """
    itself = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    others = [b for b in range(256) if b not in itself]
    return {b: chr(b) for b in itself} | {b: chr(256 + i) for i, b in enumerate(others)}


def text_pieces(text: str) -> list[str]:
    """The pieces of a text without unusual white space: words, each with the white space before it."""
    if _LONG_SPACE.search(text):
        return _PIECES.findall(text)
    for space in " \n\t":
        text = text.replace(space, "\0" + space)
    return text.split("\0")


class Remembered(dict):
    """Ids by piece of text, worked out by ``learn`` when a piece is first looked up."""

    def __init__(self, learn):
        super().__init__()
        self.learn = learn

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.learn(piece)
        return ids


class TokenIds:
    """Encodes whole texts with the tokenizer in file ``path``.

    At most about twice ``limit`` pieces and words are remembered.
    """

    def __init__(self, path: str, limit: int = 350_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            parts = json.load(f)
        cutting, normaliser = parts.get("pre_tokenizer") or {}, parts.get("normalizer")
        self.spaced = self.split = False
        pattern = _word_pattern(cutting)
        if pattern:
            self.split, self.words = True, regex.compile(pattern)
        elif cutting.get("type") == "ByteLevel" and cutting.get("use_regex", True) \
                and not cutting.get("add_prefix_space") and normaliser is None:
            self.spaced, self.words = True, regex.compile(BYTE_LEVEL_WORDS)
        self.normalise = self.tokenizer.normalizer.normalize_str if normaliser else str
        self.lowers = bool(normaliser) and _only_lowers_ascii(normaliser)
        # Letters alone are one word where nothing but contractions is tried before them.
        tried = (pattern or BYTE_LEVEL_WORDS).split("|")
        self.letters_stay = next((t for t in tried if t[:1] != "'"), "") in (r"[\p{L}]+", r" ?\p{L}+")
        self.merge = self.tokenizer.model.tokenize
        self.letters = {b: ord(c) for b, c in byte_alphabet().items()}
        self.of_word: dict[str, bytes] = {}
        self.of_piece: dict = Remembered(self._piece_ids) if self.spaced else {}
        self.limit = limit

    def _merge(self, word: str) -> bytes:
        letters = word  # visible ASCII characters stand for themselves
        if not word.isascii() or word[0] <= " ":
            letters = word.encode().decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.merge(letters)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _piece_ids(self, piece: str) -> bytes:
        """The ids of a piece that may hold several words, such as a word and a comma."""
        if piece.removeprefix(" ").isalpha():
            return self._merge(piece)
        words = self.words.findall(piece)
        return self._merge(piece) if words == [piece] else b"".join(map(self.of_piece.__getitem__, words))

    def _learn(self, pieces: list) -> None:
        """Work out the ids of pieces not met before, all normalised in one go."""
        if self.lowers:
            ascii_only = [p for p in pieces if p.isascii()]
            self._learn_words(ascii_only, b" ".join(ascii_only).lower().decode().split(" "))
            pieces = [p for p in pieces if not p.isascii()]
        self._learn_words(pieces, self.normalise(b" ".join(pieces).decode()).split(" "))

    def _learn_words(self, pieces: list, texts: list[str]) -> None:
        known, merge = self.of_word, self._merge
        for piece, text in zip(pieces, texts):
            if self.letters_stay and text.isalpha():
                ids = known.get(text)
                if ids is None:
                    ids = known[text] = merge(text)
            else:
                ids = b""
                for word in self.words.findall(text):
                    if word not in known:
                        known[word] = merge(word)
                    ids += known[word]
            self.of_piece[piece] = ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.spaced and not _UNUSUAL.search(text):
            if len(self.of_piece) > 2 * self.limit:
                self.of_piece.clear()
            return b"".join(map(self.of_piece.__getitem__, text_pieces(text)))
        if self.split and not _UNUSUAL.search(text):
            pieces = text.encode().split()
            for known in (self.of_word, self.of_piece):
                if len(known) > self.limit:
                    known.clear()
            new = set(pieces).difference(self.of_piece)
            if new:
                self._learn(list(new))
            return b"".join(map(self.of_piece.__getitem__, pieces))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _only_lowers_ascii(normaliser: dict) -> bool:
    """Whether ASCII text without white space is put in lower case and nothing else."""
    steps = normaliser.get("normalizers") or [normaliser]
    kinds = {s.get("type") for s in steps if s.get("pattern") != {"Regex": r"\s+"}}
    return "Lowercase" in kinds and kinds <= {"Lowercase", "NFC", "NFD", "NFKC", "NFKD"}


def _word_pattern(cutting: dict) -> str | None:
    """The pattern of words, if the tokenizer takes words by one that excludes white space."""
    first, *rest = cutting.get("pretokenizers") or [{}]
    pattern = first.get("pattern", {}).get("Regex", "") if first.get("type") == "Split" else ""
    taken = first.get("invert") and first.get("behavior") == "Removed" and r"[^\s" in pattern
    bytes_only = [(r.get("type"), r.get("use_regex"), r.get("add_prefix_space")) for r in rest] \
        == [("ByteLevel", False, False)]
    return pattern if taken and bytes_only and " " not in pattern and r"\s+" not in pattern else None


@lru_cache(maxsize=4)
def token_ids(path: str) -> TokenIds:
    """One encoder per file and Python worker."""
    return TokenIds(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
