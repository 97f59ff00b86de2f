"""Small helpers for operators that read texts in Arrow batches."""

from __future__ import annotations

import contextlib
import ctypes
import functools
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task.

    An idle worker otherwise keeps the memory of its largest batch from the stages that follow.
    """
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(AttributeError):  # only the GNU C library has it
        ctypes.CDLL(None).malloc_trim(0)


def returns_memory(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on the batches of a task, followed by :func:`release_memory`."""

    @functools.wraps(work)
    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        release_memory()

    return run


def utf8_rows(texts: pa.Array) -> Iterator[bytes]:
    """The texts as UTF-8; NULL as an empty one."""
    return (text or b"" for text in texts.cast(pa.binary()).to_pylist())


def index_words(texts: list[bytes], split: Callable[[bytes], list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of all texts, the number of each word in turn, and the words per text."""
    sizes = []

    def words():
        for text in texts:
            found = split(text)
            sizes.append(len(found))
            yield from found

    vocabulary: defaultdict = defaultdict(itertools.count().__next__)
    at = np.fromiter(map(vocabulary.__getitem__, words()), np.int64)
    return list(vocabulary), at, np.array(sizes, np.int64)


def chunks(texts: Iterable[bytes], size: int = 8 << 20) -> Iterator[list[bytes]]:
    """Lists of texts of about ``size`` bytes together; a longer text is a list of its own."""
    chunk, held = [], 0
    for text in texts:
        if chunk and held + len(text) > size:
            yield chunk
            chunk, held = [], 0
        chunk.append(text)
        held += len(text)
    if chunk:
        yield chunk


def values_of(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``values`` of the ``keys`` (distinct, unsigned) equal to each wanted one; all must be there.

    Hashed lookup of whole arrays, several times faster than binary search: keys that lose their slot
    to another are looked up in a next, smaller round with another hash.
    """
    found = np.empty(len(wanted), values.dtype)
    left, factor = np.arange(len(wanted)), 0x9E3779B97F4A7C15
    first = True
    while len(keys):
        bits = max(4, int(len(keys) * 4).bit_length())
        shift = np.uint64(64 - bits)
        slots = np.full(1 << bits, len(keys), np.int64)
        own = (keys * np.uint64(factor)) >> shift
        slots[own] = np.arange(len(keys))
        at = slots[((wanted if first else wanted[left]) * np.uint64(factor)) >> shift]
        hit = keys[np.minimum(at, len(keys) - 1)] == (wanted if first else wanted[left])
        found[left[hit]] = values[at[hit]]
        left, lost = left[~hit], slots[own] != np.arange(len(keys))
        keys, values, first = keys[lost], values[lost], False
        factor = factor * 0xBF58476D1CE4E5B9 % (1 << 64)
    return found
