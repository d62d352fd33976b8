"""Byte-pair encoding and decoding as streaming transducers.

A merge can change the tokens of a text only within a bounded distance to the
left of where the text goes on.  ``sufficient_lookahead`` computes that
distance from the merge list.  ``encode_stream`` emits a token once the text
seen reaches that far beyond it, so its memory does not grow with the text,
not even within one endless word.  ``TextDecoder`` turns ids back into text
piece by piece and holds at most one unfinished character.
"""

from __future__ import annotations

import codecs
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from towerlake.llm.corpus import read_table, small_batches, texts, tokenizer_file
from towerlake.llm.vocabulary import GPT_SPLIT, Vocabulary, load_vocabulary

PIECE = 1 << 16
"""Characters that the encoder takes up before it looks for a place to cut."""

RESULT = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                    ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes of further text after which a token can no longer change.

    More text can move the last boundary that is certain to the left only if
    the token before it merges with what follows.  Each such merge comes later
    in the list than the one before, and its right part begins with the left
    part of that one.  The longest chain of left parts bounds the distance.
    """
    reach: dict[bytes, int] = {}
    for left, right in merges:
        behind = max((reach.get(right[:i], 0) for i in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), behind + len(left))
    return max(reach.values(), default=0)


@lru_cache(maxsize=4)
def _lookahead(path: str) -> int:
    return sufficient_lookahead(load_vocabulary(path).merges)


_SPLIT = regex.compile(GPT_SPLIT)


def _space_cut(text: str) -> int:
    """The last place before a space and a visible character, or 0."""
    at = text.rfind(" ", 0, len(text) - 1)
    while at > 0 and text[at + 1].isspace():
        at = text.rfind(" ", 0, at)
    return max(at, 0)


def _stable_part(vocabulary: Vocabulary, text: str, lookahead: int) -> tuple[np.ndarray, str]:
    """Ids that more text cannot change, and the text that is still open."""
    cut = _space_cut(text)
    if not cut:
        starts = [m.start() for m in _SPLIT.finditer(text)]
        if len(text) - starts[-1] > len(text) // 2:
            return _inside_run(vocabulary, text, starts[-1], lookahead)
        cut = starts[-4] if len(starts) > 4 else 0
    return vocabulary.encode(text[:cut]), text[cut:]


def _inside_run(vocabulary: Vocabulary, text: str, start: int, lookahead: int
                ) -> tuple[np.ndarray, str]:
    """Cut the long last word after its last certain token that ends a character."""
    run = text[start:].encode("utf-8", "surrogatepass")
    ids = vocabulary.encode(text[start:])
    ends = np.cumsum([len(vocabulary.token_bytes[i]) for i in ids.tolist()])
    after = np.frombuffer(run + b"\0", dtype=np.uint8)[ends]
    sure = np.flatnonzero((ends < len(run) - lookahead - 8) & (after & 0xC0 != 0x80))
    if not len(sure):
        return vocabulary.encode(text[:start]), text[start:]
    last = int(sure[-1])
    return (np.concatenate([vocabulary.encode(text[:start]), ids[:last + 1]]),
            run[ends[last]:].decode("utf-8", "surrogatepass"))


def encode_stream(path: str, pieces: Iterable[str], piece: int = PIECE) -> Iterator[np.ndarray]:
    """Ids of the text that ``pieces`` make up, in arrays, as they become certain.

    The ids are those that the tokenizers library gives the whole text with
    the vocabulary file at ``path``; the strings of special tokens become those.
    """
    vocabulary = load_vocabulary(path)
    longest = max(map(len, vocabulary.specials), default=0)
    held = ""
    for more in pieces:
        for start in range(0, len(more), piece):
            held += more[start:start + piece]
            if vocabulary.specials:
                *done, held = vocabulary.special_split.split(held)
                for part in done:
                    special = vocabulary.specials.get(part)
                    yield (vocabulary.encode(part) if special is None
                           else np.array([special], dtype=np.uint32))
            if len(held) >= max(piece, 2 * longest):
                ids, held = _stable_part(vocabulary, held, _lookahead(path))
                yield ids
    yield vocabulary.encode(held)


def encode_text(path: str, text: str) -> np.ndarray:
    """All ids of one text in one array."""
    vocabulary = load_vocabulary(path)
    if len(text) < PIECE and not any(special in text for special in vocabulary.specials):
        return vocabulary.encode(text)
    return np.concatenate(list(encode_stream(path, [text])))


class TextDecoder:
    """Ids to text, piece by piece; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, path: str) -> None:
        self._bytes = load_vocabulary(path).token_bytes
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int]) -> str:
        return self._utf8.decode(b"".join(map(self._bytes.__getitem__, ids)))

    def finish(self) -> str:
        return self._utf8.decode(b"", final=True)


def _digests(path: str, text: str) -> tuple[int, str, str]:
    count, numbers, words = 0, hashlib.sha256(), hashlib.sha256()
    decoder = TextDecoder(path)
    for array in encode_stream(path, [text]):
        ids = array.tolist()
        if not ids:
            continue
        numbers.update(((("," if count else "") + ",".join(map(str, ids)))).encode())
        words.update(decoder.feed(ids).encode())
        count += len(ids)
    words.update(decoder.finish().encode())
    return count, numbers.hexdigest(), words.hexdigest()


def round_trip(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the
    decimal ids joined by commas) and ``decoded_sha256`` (of the decoded text).
    A null text counts as empty and has no tokens; repeated rows stay repeated;
    other columns are ignored.  Needs no shuffle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [_digests(vocabulary_file, text) for text in batch["text"].to_pylist()]
            columns = [list(c) for c in zip(*found)] or [[], [], []]
            yield pa.record_batch([batch["doc_id"], *columns], schema=RESULT)

    return texts(documents).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document, with the byte-level vocabulary."""
    return round_trip(read_table(spark, tables, "documents"),
                      tokenizer_file("byte_bpe_50k.json"))
