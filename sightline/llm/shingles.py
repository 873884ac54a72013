"""Sets of word shingles as sorted 48-bit hashes.

Words are runs without white space, with ASCII letters in lower case. A text of
fewer words than a shingle has is one shingle; a text without words has none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The distinct shingles of each text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(column, "")))
    flat = words.flatten().dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, flat.dictionary.to_pylist()), np.uint64, len(flat.dictionary))
    blank = pc.equal(flat.dictionary, "").to_numpy(zero_copy_only=False)
    codes = flat.indices.to_numpy(zero_copy_only=False)
    lengths = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    if blank.any():  # white space at the start or end of a text leaves an empty word there
        used = ~blank[codes]
        lengths = np.add.reduceat(np.append(used, False).astype(np.int64), np.cumsum(lengths) - lengths) * (lengths > 0)
        codes = codes[used]
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    own = hashes[codes] if len(codes) else np.empty(0, np.uint64)
    whole = np.zeros(max(0, len(own) - size + 1), np.uint64)
    for k in range(size):
        whole = _mixed(whole, own[k : k + len(whole)])
    whole >>= np.uint64(16)
    sets = []
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= size:
            found = np.sort(whole[start : end - size + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
        elif end > start:
            short = np.full(1, end - start, np.uint64)
            for word in own[start:end]:
                short = _mixed(short, np.array([word], np.uint64))
            sets.append(short >> np.uint64(16))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _mixed(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    state = (state ^ word) * _MIX
    return state ^ (state >> np.uint64(32))
