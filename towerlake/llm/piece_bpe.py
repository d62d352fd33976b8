"""SentencePiece encoding and decoding with vectorised merge rounds.

All new words of a batch lie in one flat array of symbols.  Each round finds
the best-ranked pair of neighbours of every word, merges it wherever it stands,
from the left, and closes the gaps, until no pair is left that a piece spells.
Words that occur again are looked up.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from towerlake.llm.corpus import read_table, small_batches, texts, tokenizer_file

SPACE = "▁"
"""Stands for a space in pieces."""
KNOWN_TOKENS = 1_000_000
"""Tokens of known words after which a process forgets them and starts anew."""

RESULT = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                    ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
NO_RANK = np.int64(1) << 40


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all members of some runs, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class SortedTable:
    """Numbers looked up by 64-bit keys; a key that is not there gives ``missing``."""

    def __init__(self, entries: dict[int, int], missing: int) -> None:
        keys = np.fromiter(entries, dtype=np.int64, count=len(entries))
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        values = np.fromiter(entries.values(), dtype=np.int64, count=len(entries))
        self._values, self._missing = np.append(values[order], missing), missing

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._keys, keys)
        return np.where(self._keys[at] == keys, self._values[at], self._missing)


class PieceVocabulary:
    """A BPE model file of the sentencepiece library, as tables for merge rounds."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)}
        self.byte_ids = np.zeros(256, dtype=np.uint32)
        self.token_bytes = [b""] * size
        ids = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.token_bytes[i] = bytes([int(piece[3:-1], 16)])
            elif i not in special:
                ids[piece] = i
                self.token_bytes[i] = piece.replace(SPACE, " ").encode()
        self.token_sizes = np.array([len(b) for b in self.token_bytes], dtype=np.int64)
        self.starts_word = np.zeros(size, dtype=bool)
        self.starts_word[[i for piece, i in ids.items() if piece[0] == SPACE]] = True

        # Symbols are pieces by id, and all other characters by code point behind them.
        self.size = size
        symbols = ids | {c: size + ord(c) for piece in ids for c in piece if c not in ids}
        self._letters = np.arange(size, size + 0x110000)
        for piece, i in ids.items():
            if len(piece) == 1:
                self._letters[ord(piece)] = i
        pairs, near = {}, {}
        for piece, i in ids.items():
            for k in range(1, len(piece)):
                near[(ord(piece[k - 1]) << 21) + ord(piece[k])] = 1
                left, right = symbols.get(piece[:k]), symbols.get(piece[k:])
                if left is not None and right is not None:
                    pairs[(left << 21) + right] = i
        self._merged, self._near = SortedTable(pairs, size), SortedTable(near, 0)
        scores = np.array([model.get_score(i) for i in range(size)])
        self._rank = np.append(np.unique(-scores, return_inverse=True)[1], NO_RANK)

        # Blanks have equal scores at every length, so a long run of them is cut from
        # the left into the longest blank piece; the last one may go to the next word.
        blanks = [piece for piece in ids if not piece.strip(SPACE)]
        longest = max(map(len, blanks), default=1)
        equal = len(blanks) == longest and len({model.get_score(ids[b]) for b in blanks[1:]}) <= 1
        long_run = f"{SPACE}{{{longest}}}(?={SPACE})|" if equal and longest > 1 else ""
        self.crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in ids)
        self.words = re.compile(".+" if self.crossing else f"{long_run}{SPACE}*[^{SPACE}]+|{SPACE}+",
                                re.DOTALL)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[(left << 21) + right]

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words one after the other, and the number of ids of each."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"),
                               dtype=np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        # A run ends where the word does, and where no piece holds both characters.
        last = np.ones(len(points), dtype=bool)
        last[:-1] = (word[1:] != word[:-1]) | (
            self._near[(points[:-1] << 21) + points[1:]] == 0)
        symbols, done = self._letters[points], []
        pair = np.full(len(points), self.size)
        inner = np.flatnonzero(~last)
        pair[inner] = self._pairs(symbols[inner], symbols[inner + 1])
        place = np.arange(len(points))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, last[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            best = np.minimum.reduceat(self._rank[pair], starts)
            open_runs = best < NO_RANK
            if not open_runs.all():
                keep = np.repeat(open_runs, lengths)
                done.append((place[~keep], symbols[~keep]))
                symbols, pair, last, place = (a[keep] for a in (symbols, pair, last, place))
                lengths, best = lengths[open_runs], best[open_runs]
                if not len(symbols):
                    break
            run = np.repeat(np.arange(len(best)), lengths)
            at = self._leftmost(symbols, pair, last, run, best[run])
            symbols[at], last[at] = pair[at], last[at + 1]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            symbols, pair, last, place = (a[keep] for a in (symbols, pair, last, place))
            at -= np.arange(len(at))
            touched = np.append(at, at[at > 0] - 1)
            pair[touched] = self.size
            touched = touched[~last[touched]]
            pair[touched] = self._pairs(symbols[touched], symbols[touched + 1])
        if not done:
            return np.empty(0, dtype=np.uint32), np.zeros(len(words), dtype=np.int64)
        place, symbols = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(place)
        return self._with_bytes(symbols[order], word[place[order]], len(words))

    def _leftmost(self, symbols: np.ndarray, pair: np.ndarray, last: np.ndarray,
                  run: np.ndarray, best: np.ndarray) -> np.ndarray:
        """Where the best pair of each run is merged in this round.

        Of pairs that overlap, the left one wins.  A merge may make a new pair
        that ranks as high; that one comes first then, so the merges further
        right in its run wait.
        """
        at = np.flatnonzero(self._rank[pair] == best)
        first = np.flatnonzero(np.append(True, np.diff(at) != 1))
        at = at[(np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))) % 2 == 0]
        new, before, after = pair[at], np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
        left = symbols[before]
        follows = np.append(False, np.diff(at) == 2)
        left[follows] = new[np.flatnonzero(follows) - 1]
        has_left = (at > 0) & ~last[before]
        left_rank = np.where(has_left | follows & (run[at - 1] == run[at]),
                             self._rank[self._pairs(left, new)], NO_RANK)
        right_rank = np.where(last[at + 1], NO_RANK, self._rank[self._pairs(new, symbols[after])])
        stops = np.cumsum(np.minimum(left_rank, right_rank) <= best[at])
        before_stops = np.append(0, stops[:-1])
        of_run = np.flatnonzero(np.append(True, np.diff(run[at]) != 0))
        at_start = np.repeat(before_stops[of_run], np.diff(np.append(of_run, len(at))))
        return at[before_stops == at_start]

    def _with_bytes(self, symbols: np.ndarray, word: np.ndarray, words: int
                    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of final symbols; a character without a piece becomes its UTF-8 bytes."""
        sizes = np.ones(len(symbols), dtype=np.int64)
        strange = np.flatnonzero(symbols >= self.size)
        letters = [chr(c).encode("utf-8", "surrogatepass")
                   for c in (symbols[strange] - self.size).tolist()]
        sizes[strange] = [len(b) for b in letters]
        ids = np.repeat(symbols, sizes).astype(np.uint32)
        ids[np.repeat(symbols >= self.size, sizes)] = self.byte_ids[
            np.frombuffer(b"".join(letters), dtype=np.uint8)]
        return ids, np.bincount(word, weights=sizes, minlength=words).astype(np.int64)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids; control ids are silent, bytes that are no UTF-8 become U+FFFD."""
        ids = [i for i in ids if self.token_bytes[i]]
        data = b"".join(map(self.token_bytes.__getitem__, ids))
        added = 1 if ids and self.starts_word[ids[0]] else 0
        return data[added:].decode("utf-8", "towerlake.each_byte")


codecs.register_error("towerlake.each_byte", lambda e: ("�" * (e.end - e.start), e.end))


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


class PieceEncoder:
    """Encodes batches of texts, keeping the ids of words seen before."""

    def __init__(self, path: str) -> None:
        self.vocabulary = piece_vocabulary(path)
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._ids = np.empty(0, dtype=np.uint32)
        self._starts = self._lengths = np.empty(0, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        ids, lengths = self.vocabulary.merge_words(words)
        self._number.update(zip(words, range(len(self._number), len(self._number) + len(words))))
        self._starts = np.append(self._starts, len(self._ids) + np.cumsum(lengths) - lengths)
        self._lengths = np.append(self._lengths, lengths)
        self._ids = np.append(self._ids, ids)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without begin and end ids."""
        if len(self._ids) > KNOWN_TOKENS:
            self._forget()
        split = [self.vocabulary.words.findall(f"{SPACE}{text.replace(' ', SPACE)}")
                 if text else [] for text in texts]
        if new := list(set(chain.from_iterable(split)) - self._number.keys()):
            self._learn(new)
        found = []
        for words in split:
            numbers = np.fromiter(map(self._number.__getitem__, words), np.int64, len(words))
            found.append(self._ids[gather(self._starts[numbers], self._lengths[numbers])])
        return found


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of this process, which goes on from batch to batch."""
    return PieceEncoder(path)


def round_trip(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    One row per input row: ``doc_id``, ``n_tokens`` (begin and end ids
    included), ``ids_sha256`` (of the ids as little-endian 32-bit numbers) and
    ``decoded_sha256``.  A null text counts as empty and has two ids; repeated
    rows stay repeated; other columns are ignored.  Needs no shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        vocabulary = encoder.vocabulary
        for batch in small_batches(batches):
            counts, numbers, words = [], [], []
            for ids in encoder.encode(batch["text"].to_pylist()):
                ids = np.concatenate([[vocabulary.begin], ids, [vocabulary.end]]).astype("<u4")
                counts.append(len(ids))
                numbers.append(hashlib.sha256(ids.tobytes()).hexdigest())
                words.append(hashlib.sha256(vocabulary.decode(ids.tolist()).encode()).hexdigest())
            yield pa.record_batch([batch["doc_id"], counts, numbers, words], schema=RESULT)

    return texts(documents).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document, with the piece vocabulary."""
    return round_trip(read_table(spark, tables, "documents"),
                      tokenizer_file("piece_bpe_32k.model"))
