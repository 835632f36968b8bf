"""Arrow and numpy helpers that the text operators share inside their tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def release_memory() -> None:
    """Give memory that past batches took back to the system; a worker would else hold it through all later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def byte_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES, release: bool = True) -> Iterator[pa.Array]:
    """Cut an array of texts into runs of about ``max_bytes``, so that memory follows the run and not the batch.

    Every text stays whole; one longer than ``max_bytes`` is a run of its own. Nulls become empty texts. Callers that
    hand back memory themselves, as once a task, turn ``release`` off.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
    if release:
        release_memory()


def word_codes(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of split texts as (text index, word code, distinct words), without empty strings."""
    parents, words = pc.list_parent_indices(lists), lists.flatten()
    keep = pc.not_equal(words, "")
    words = pc.filter(words, keep).dictionary_encode()
    return (pc.filter(parents, keep).to_numpy(zero_copy_only=False).astype(np.int64),
            words.indices.to_numpy(zero_copy_only=False).astype(np.int64), words.dictionary)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))
