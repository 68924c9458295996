"""Words of a batch of texts as 64-bit hashes, computed in numpy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z are lower-cased first.  Hashes are the same
in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in chunks of about this many bytes; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    """A random-looking code for each byte, upper-case letters as lower-case."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    if len(_powers[name]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name][:n]


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A hash of the bytes from each start up to its end.  With ``fold`` on, A-Z count as a-z."""
    sums = np.concatenate((np.zeros(1, np.uint64),
                           np.cumsum((_CODES if fold else _EXACT_CODES)[data] * _power("up", _BASE, len(data)), dtype=np.uint64)))
    raw = (sums[ends] - sums[starts]) * _power("down", _INVERSE, len(data))[starts]
    return mix(raw + (ends - starts).astype(np.uint64))


def hash_words(texts: list[str | None], fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): the words of text i are ``hashes[bounds[i]:bounds[i + 1]]``.

    A missing text has no words.  With ``fold`` off, A-Z differ from a-z.
    """
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    joined = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    ends_of_texts = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)
    space = _SPACE[joined]
    before = np.concatenate(([True], space[:-1]))
    starts = np.flatnonzero(before & ~space)
    ends = np.flatnonzero(space & ~before)
    bounds = np.concatenate(([0], np.searchsorted(starts, ends_of_texts))).astype(np.int64)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    return hash_slices(joined, starts, ends, fold), bounds


def hash_spans(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the values from each start up to its end, whatever their number."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _power("up", _BASE, len(hashes)), dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * _power("down", _INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def hash_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` successive values."""
    starts = np.arange(max(0, len(hashes) - width + 1))
    return hash_spans(hashes, starts, starts + width)


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``size`` bytes of ``column``, and one row at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size)) + 1), len(lengths)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def chunks(texts: Iterable[str | None], most: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of a list of texts, each of about ``most`` bytes."""
    start = size = n = 0
    for n, text in enumerate(texts, 1):
        size += len(text or "") + 1
        if size >= most:
            yield slice(start, n)
            start, size = n, 0
    if start < n:
        yield slice(start, n)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``width`` words of each text, as hashes.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    hashes, bounds = hash_words(texts)
    salts = mix(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
    n = len(hashes) - width + 1
    rolled = np.zeros(0, np.uint64)
    if n > 0:
        rolled = hashes[:n] * salts[0]
        for j in range(1, width):
            rolled += hashes[j:n + j] * salts[j]
        rolled = mix(rolled)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= width:
            s = np.sort(rolled[start:end - width + 1])
            sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif end > start:
            few = hashes[start:end]
            sets.append(mix((few * salts[:len(few)]).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(few))))
        else:
            sets.append(no_shingles())
    return sets


def no_shingles() -> np.ndarray:
    """The empty set of shingles."""
    return np.zeros(0, np.uint64)
