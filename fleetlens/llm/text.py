"""Columnar word handling inside Arrow functions.

Texts reach Python as Arrow string arrays.  These helpers cut them into words
without making a Python object per word, in slices of bounded size, so that a
batch of very long texts needs no more memory than one of short ones.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

_ASCII = bytes(range(256))
LOWER = _ASCII.translate(bytes(b + 32 if 65 <= b <= 90 else b for b in range(256)))


def _release_memory() -> None:
    """Give freed memory back to the system: Spark keeps Python workers for
    later tasks, beside each other in an executor's memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library only
    if trim:
        trim(0)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` (NULL read as empty) of about ``limit``
    bytes; a longer text is a part of its own."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(first, last - first)
        first = last
    _release_memory()


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """Map single ASCII bytes by ``table``; every other character stays."""
    texts = pa.concat_arrays([texts])
    valid, offsets, data = texts.buffers()
    mapped = (data.to_pybytes() if data else b"").translate(table)
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(mapped), valid, -1, texts.offset)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words between ASCII white space (space, tab to carriage return).

    Returns the words of all texts in one array, and bounds: text ``i`` owns
    the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    if not filled.all():
        bounds = np.concatenate([[0], np.cumsum(filled)])[bounds]
        words = words.filter(pa.array(filled))
    return bounds, words


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, computed once for every distinct word."""
    coded = words.dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    return hashes[coded.indices.to_numpy()] if len(words) else hashes


def joined(bounds: np.ndarray, words: pa.Array) -> pa.Array:
    """The words of each text joined by single spaces."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words), " ")


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
