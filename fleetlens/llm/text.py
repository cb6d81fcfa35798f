"""Words of a text, their fingerprints, and ragged numpy arrays."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash

# ASCII letters and digits and everything beyond ASCII, on lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

CACHED_WORDS = 1 << 17


def lowered(text: str | None) -> bytes:
    """UTF-8 of a text with A-Z in lower case; null counts as empty."""
    return (text or "").encode("utf-8").lower()


def words(text: str | None) -> list[bytes]:
    """The letter-and-digit words of a text in reading order."""
    return WORD.findall(lowered(text))


class Fingerprints(dict):
    """64-bit hashes of words, kept for the words seen last."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value
        return value

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens))


class Numbers(dict):
    """Numbers words from 0 in the order in which they first occur."""

    def __missing__(self, word: str | bytes) -> int:
        self[word] = value = len(self)
        return value

    def of(self, tokens: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def shingles(tokens: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive word fingerprints.

    A shorter text that has words gives one hash of all of them.
    """
    count = len(tokens)
    if not count:
        return tokens
    width = min(size, count)
    out = np.zeros(count - width + 1, np.uint64)
    for k in range(width):
        out = mix(out + tokens[k:count - width + 1 + k])
    return out


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of many slices, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def offsets(lengths: Iterable[int]) -> np.ndarray:
    """Start of each slice, and the end of the last."""
    return np.concatenate(([0], np.cumsum(np.fromiter(lengths, np.int64)))).astype(np.int64)


def portions(batches: Iterable[pa.RecordBatch], column: str = "text",
             most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches so that each holds a few megabytes of text.

    A longer text makes a portion of its own; it is never cut.
    """
    for batch in batches:
        sizes = [s or 0 for s in
                 pa.compute.binary_length(batch.column(column)).to_pylist()]
        start, held = 0, 0
        for row, size in enumerate(sizes):
            if held and held + size > most_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def without_spans(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """Cut runs of words, given as first word and end, out of a text.

    The characters from the first word up to the next word that stays go.
    """
    raw = text.encode("utf-8")
    starts = [m.start() for m in WORD.finditer(raw.lower())] + [len(raw)]
    kept, at = [], 0
    for first, end in sorted(map(tuple, spans)):
        first, end = min(first, len(starts) - 1), min(end, len(starts) - 1)
        if starts[end] > at:
            kept.append(raw[at:max(at, starts[first])])
            at = starts[end]
    return b"".join((*kept, raw[at:])).decode("utf-8")
