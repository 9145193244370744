"""Words of many texts at once, as numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from deskflow.llm.batches import spread


class Words:
    """The words of an array of texts: ``code`` of each word, ``offsets`` of the texts, ``distinct`` words.

    Words are runs of anything but ASCII white space; a null text has none.
    ``lower`` turns A-Z, and no other letters, to lower case.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "")
        parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        bounds = np.asarray(parts.offsets, dtype=np.int64)
        words = parts.flatten()
        real = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
        coded = words.filter(pa.array(real)).dictionary_encode()
        self.code = coded.indices.to_numpy()
        self.distinct = coded.dictionary
        self.offsets = spread(real)[bounds - bounds[0]]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        digest = xxhash.xxh64_intdigest
        return np.array([digest(w, seed) for w in self.distinct.to_numpy(zero_copy_only=False).tolist()], dtype=np.uint64)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
