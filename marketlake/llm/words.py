"""Words between ASCII white space, as arrays of 64-bit names."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from marketlake.llm.documents import text_bytes

SPACES = b" \t\n\v\f\r"

_RANDOM = np.random.default_rng(11)
_PLACES = _RANDOM.integers(0, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Names of bytes; white space counts as nothing.
BYTES = _RANDOM.integers(0, 2**64 - 1, 256, dtype=np.uint64)
BYTES[list(SPACES)] = 0
#: The same, with A-Z named as a-z.
CASELESS_BYTES = BYTES.copy()
CASELESS_BYTES[65:91] = BYTES[97:123]

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True


def word_starts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where words begin; a text's end also ends a word."""
    space = _IS_SPACE[data]
    begins = np.empty(len(data), dtype=bool)
    begins[:1] = True
    begins[1:] = space[:-1]
    begins[ends[ends < len(data)]] = True
    return np.flatnonzero(begins & ~space)


def word_names(texts: pa.Array, names: np.ndarray = BYTES, size: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """The names of all words of a batch, and each text's end among them."""
    data, ends = text_bytes(texts)
    starts = word_starts(data, ends)
    out = np.empty(len(starts), dtype=np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), size)), len(starts)))
    for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        a, b = starts[i], starts[j] if j < len(starts) else len(data)
        own = starts[i:j] - a
        place = np.arange(b - a) - np.repeat(own, np.diff(own, append=b - a))
        value = names[data[a:b]] * (_PLACES[place & 4095] + (place >> 12 << 1).astype(np.uint64))
        sums = np.add.reduceat(value, own)
        out[i:j] = sums ^ (sums >> np.uint64(32))
    return out, np.searchsorted(starts, ends)
