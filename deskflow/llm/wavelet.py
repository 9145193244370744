"""Token shards: a compressed file of token ids that answers questions without being unpacked.

A shard holds the ids of whole documents as a wavelet matrix.  The highest bit
of every id forms the first bit-plane; ids are then parted into those with a 0
and those with a 1, in order, and the next bit forms the next plane.  Counting
ones up to a place in each plane (rank) leads to any id, and to the number and
places of any id's occurrences.  Frequent ids of common tokenizers are small,
which leaves long equal runs in the planes; each plane is compressed.

Layout, little-endian: ``TWM1``, length of the header (uint32), header (JSON:
n, bits, docs, sizes of the parts, ones per plane), document ids (int64),
document ends (int64), null flags of the ids (uint8), then the planes, each a
zstd frame.
"""

from __future__ import annotations

import json
import struct

import numpy as np
import zstandard

MAGIC = b"TWM1"


def write_shard(out, ids: np.ndarray, ends: np.ndarray, doc_ids: list[int | None]) -> None:
    """Write ids of documents whose last ids are before ``ends``."""
    bits = max(1, int(ids.max(initial=0)).bit_length())
    level = ids.astype(np.uint16 if bits <= 16 else np.uint32)
    pack = zstandard.ZstdCompressor(level=1).compress
    parts = [pack(np.array([d or 0 for d in doc_ids], "<i8").tobytes()), pack(ends.astype("<i8").tobytes()),
             pack(np.array([d is None for d in doc_ids], np.uint8).tobytes())]
    ones = []
    for bit in reversed(range(bits)):
        on = (level & level.dtype.type(1 << bit)) != 0
        parts.append(pack(np.packbits(on, bitorder="little").tobytes()))
        ones.append(int(np.count_nonzero(on)))
        if bit:
            level = np.concatenate([level[~on], level[on]])
    header = json.dumps({"n": len(ids), "bits": bits, "docs": len(doc_ids), "parts": [len(p) for p in parts], "ones": ones}).encode()
    for part in (MAGIC, struct.pack("<I", len(header)), header, *parts):
        out.write(part)


class TokenShard:
    """A shard read from bytes; planes are unpacked when first needed."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token shard")
        size = struct.unpack_from("<I", data, 4)[0]
        header = json.loads(data[8: 8 + size])
        self.n, self.bits, self._ones = header["n"], header["bits"], header["ones"]
        at, self._parts = 8 + size, []
        for length in header["parts"]:
            self._parts.append(data[at: at + length])
            at += length
        self._planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        empty = self._unpack(2) != 0
        self.doc_ids = [None if e else int(i) for i, e in zip(self._unpack(0).view("<i8"), empty)]
        self.doc_ends = self._unpack(1).view("<i8")

    def _unpack(self, part: int) -> np.ndarray:
        return np.frombuffer(zstandard.ZstdDecompressor().decompress(self._parts[part]), np.uint8)

    def _plane(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """A plane as 64-bit words, and the ones before each word."""
        if level not in self._planes:
            raw = self._unpack(3 + level)
            words = np.zeros(len(raw) // 8 + 2, np.uint64)
            words.view(np.uint8)[: len(raw)] = raw
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1]])
            self._planes[level] = words, before
        return self._planes[level]

    def _rank(self, level: int, places: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        words, before = self._plane(level)
        mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return before[places >> 6] + np.bitwise_count(words[places >> 6] & mask)

    def access(self, places) -> np.ndarray:
        """Ids at the given places."""
        places = np.asarray(places, np.int64)
        found = np.zeros(len(places), np.uint32)
        for level in range(self.bits):
            words, _ = self._plane(level)
            on = (words[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1) != 0
            found = found * 2 + on
            ones = self._rank(level, places)
            places = np.where(on, self.n - self._ones[level] + ones, places - ones)
        return found

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token in [start, end) stand below the last plane."""
        if token >> self.bits:
            return 0, 0
        span = np.array([start, end], np.int64)
        for level in range(self.bits):
            ones = self._rank(level, span)
            span = self.n - self._ones[level] + ones if token >> (self.bits - 1 - level) & 1 else span - ones
        return int(span[0]), int(span[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a token in [start, end)."""
        low, high = self._range(token, start, self.n if end is None else end)
        return high - low

    def select(self, token: int, which) -> np.ndarray:
        """Places of the given occurrences of a token, counted from 0."""
        places = np.asarray(which, np.int64) + self._range(token, 0, self.n)[0]
        for level in reversed(range(self.bits)):
            zeros = self.n - self._ones[level]
            on = token >> (self.bits - 1 - level) & 1
            bits = np.unpackbits(self._plane(level)[0].view(np.uint8), bitorder="little")[: self.n]
            places = np.flatnonzero(bits == on)[places - zeros * on]
        return places

    def find(self, token: int) -> np.ndarray:
        """Places of all occurrences of a token."""
        return self.select(token, np.arange(self.count(token)))

    def tokens(self) -> np.ndarray:
        """All ids in order: the planes' partings undone from the last to the first."""
        ids = np.zeros(self.n, np.uint16 if self.bits <= 16 else np.uint32)
        for level in reversed(range(self.bits)):
            on = np.unpackbits(self._unpack(3 + level), count=self.n, bitorder="little").view(bool)
            zeros = self.n - self._ones[level]
            above = np.empty_like(ids)
            above[~on] = ids[:zeros]
            above[on] = ids[zeros:] | ids.dtype.type(1 << (self.bits - 1 - level))
            ids = above
        return ids
