"""Byte-pair vocabularies read from the JSON files of the tokenizers library.

The merges of such a file are handed to tiktoken as byte ranks; both then
make the same tokens, and tiktoken makes them several times as fast.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

WORD_END = "\x01"
"""Stands for the word-end suffix while a word is encoded."""

GPT_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
             r"|\s+(?!\S)|\s+")
"""How byte-level vocabularies split a text before merging."""


def printable_bytes() -> dict[str, int]:
    """The character that writes each byte in a vocabulary file, to that byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    shown = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass(frozen=True)
class Vocabulary:
    encoding: tiktoken.Encoding
    ids: np.ndarray
    """Id in the file of each rank of ``encoding``."""
    same_ids: bool
    token_bytes: dict[int, bytes]
    specials: dict[str, int]
    merges: list[tuple[bytes, bytes]]

    @property
    def special_split(self) -> regex.Pattern:
        return _alternatives(tuple(self.specials))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text without special tokens, as unsigned 32-bit numbers."""
        ranks = self.encoding.encode_to_numpy(text, disallowed_special=())
        return ranks if self.same_ids else self.ids[ranks]


@lru_cache(maxsize=None)
def _alternatives(words: tuple[str, ...]) -> regex.Pattern:
    return regex.compile("(" + "|".join(map(regex.escape, words)) + ")")


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a BPE vocabulary; kept for the life of the Python process."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, alphabet = spec["model"], printable_bytes()
    suffix = model.get("end_of_word_suffix") or ""
    end = WORD_END.encode()

    def raw(token: str) -> bytes:
        if suffix and token.endswith(suffix):
            return bytes(map(alphabet.__getitem__, token[:-len(suffix)])) + end
        return bytes(map(alphabet.__getitem__, token))

    vocab = model["vocab"]
    ranks, ids = {}, []

    def add(token: bytes, name: str) -> None:
        if token not in ranks:
            ranks[token] = len(ranks)
            ids.append(vocab[name])

    letters = sorted(alphabet, key=vocab.__getitem__)
    for letter in letters:
        add(bytes([alphabet[letter]]), letter)
    if suffix:
        for letter in letters:
            add(bytes([alphabet[letter]]) + end, letter + suffix)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    for left, right in merges:
        add(raw(left) + raw(right), left + right)
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    table = np.array(ids, dtype=np.uint32)
    return Vocabulary(
        encoding=tiktoken.Encoding(
            path, pat_str=f"[^{WORD_END}]+{WORD_END}" if suffix else GPT_SPLIT,
            mergeable_ranks=ranks, special_tokens={}),
        ids=table, same_ids=bool((table == np.arange(len(table))).all()),
        token_bytes={ids[rank]: token for token, rank in ranks.items()}
        | {number: text.encode() for text, number in specials.items()},
        specials=specials, merges=[(raw(a), raw(b)) for a, b in merges])


@lru_cache(maxsize=4)
def _word_rules(path: str) -> tuple[Tokenizer, regex.Pattern, re.Pattern]:
    """The library's own tokenizer of a word vocabulary, and its split pattern.

    The last item is that pattern for Latin-1 text alone, with its classes
    written out, which is faster to search.
    """
    with open(path, encoding="utf-8") as file:
        first = json.load(file)["pre_tokenizer"]["pretokenizers"][0]
    pattern = latin = first["pattern"]["Regex"]
    letters = [chr(i) for i in range(256)]
    for name in (r"\p{L}", r"\p{N}", r"\s"):
        members = "".join(re.escape(c) for c in letters if regex.fullmatch(name, c))
        latin = latin.replace(name, members)
    return Tokenizer.from_file(path), regex.compile(pattern), re.compile(latin)


def _split_words(path: str, text: str) -> list[str]:
    """The words of a text after normalisation, which only lowers Latin-1 text."""
    tokenizer, words, latin_words = _word_rules(path)
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return words.findall(tokenizer.normalizer.normalize_str(text))
    return latin_words.findall(text.lower())


def encode_words(path: str, text: str) -> np.ndarray:
    """Ids of a text in a vocabulary that marks word ends, as the library gives them.

    The library normalises the text; words then go to the faster encoder.  A
    text that holds the marker itself is left to the library.
    """
    vocabulary = load_vocabulary(path)
    if WORD_END in text:
        return np.array(_word_rules(path)[0].encode(text, add_special_tokens=False).ids, dtype=np.uint32)
    parts = []
    for part in vocabulary.special_split.split(text):
        if part in vocabulary.specials:
            parts.append(np.array([vocabulary.specials[part]], dtype=np.uint32))
        elif part:
            found = _split_words(path, part)
            if found:
                parts.append(vocabulary.encode(WORD_END.join(found) + WORD_END))
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint32)
