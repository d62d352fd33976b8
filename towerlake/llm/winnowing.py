"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed, and of each ``WINDOW`` neighbouring
hashes the smallest is kept with its position, the rightmost on ties.  Two texts
that share at least ``GRAM + WINDOW - 1`` characters in a row therefore share a
fingerprint, wherever the passage stands.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from towerlake.llm.corpus import small_batches
from towerlake.llm.hashing import gram_hashes, window_minima

GRAM = 16
WINDOW = 40


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes (32 bits) and their positions, in order; none for an empty text."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    hashes = gram_hashes(letters.astype(np.uint64), min(GRAM, max(1, len(letters))))
    at = window_minima(hashes, min(WINDOW, max(1, len(hashes))), rightmost=True)
    kept = at[np.concatenate([[True], at[1:] != at[:-1]])] if len(at) else at
    return (hashes[kept] >> np.uint64(32)).astype(np.uint32), kept


def packed(hashes: np.ndarray, places: np.ndarray) -> str:
    """Base64 of all hashes (4 bytes each), then of the gaps between places (1 byte)."""
    gaps = np.diff(places, prepend=0).astype(np.uint8)
    return base64.b64encode(hashes.astype("<u4").tobytes() + gaps.tobytes()).decode()


def unpacked(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and places that ``packed`` wrote."""
    raw = base64.b64decode(fingerprint)
    count = len(raw) // 5
    return (np.frombuffer(raw[:4 * count], dtype="<u4"),
            np.cumsum(np.frombuffer(raw[4 * count:], dtype=np.uint8), dtype=np.int64))


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Dice coefficient of two sets of hashes; 1 if both are empty."""
    one, other = np.unique(one), np.unique(other)
    both = len(one) + len(other)
    return 2 * len(np.intersect1d(one, other, assume_unique=True)) / both if both else 1.0


def fingerprint_texts(rows: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprints of several text columns of each row, and how near they are.

    Adds ``fingerprint`` for the column ``text`` and, for each name and column in
    ``others``, ``<name>_fingerprint`` and ``near_<name>``, its likeness to the
    first.  Nulls count as empty texts; equal texts have equal fingerprints;
    the other columns are kept.
    """
    columns = [c for c in rows.columns if c not in {text, *others.values()}]
    plain = rows.select(*columns, text, *others.values())
    added = ["fingerprint"] + [f"{n}_fingerprint" for n in others] + [f"near_{n}" for n in others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            first = [winnow(t or "") for t in batch[text].to_pylist()]
            more = [[winnow(t or "") for t in batch[c].to_pylist()] for c in others.values()]
            prints = [pa.array([packed(*p) for p in ps], pa.string()) for ps in (first, *more)]
            near = [pa.array([likeness(a[0], b[0]) for a, b in zip(first, ps)], pa.float64())
                    for ps in more]
            yield pa.record_batch([*(batch[c] for c in columns), *prints, *near],
                                  names=[*columns, *added])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema
                     if f.name in columns)
    new = ", ".join(f"{c} {'double' if c.startswith('near_') else 'string'}" for c in added)
    return plain.mapInArrow(run, f"{kept}, {new}")
