"""Fast encoding of many texts with a file of the ``tokenizers`` library.

Most of a corpus is the same words again.  Tokenizers that split at white space
before they merge give a word the same ids wherever it stands, so words are
encoded once and remembered, and the texts are put together from their ids.
Punctuation behind a word is a part of its own: tokenizers split there too, and
``word``, ``word,`` and ``word.`` need only one place in memory.
"""

from __future__ import annotations

import os
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskflow.llm.batches import spread, take_ranges

# Words after which a worker remembers no more; common ones come early. A million take about 200 MB.
KNOWN_WORDS = 1_000_000
# White space in a row: splitting there could part what the tokenizer keeps together.
_LOOSE = r"\x01|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][ \n]"
# Punctuation right behind a Latin letter, but for U+0130, whose lower case ends in a combining dot.
# The mark \x01 put between them stands for "no space here".
_TAIL = r"([A-Za-z\x{c0}-\x{d6}\x{d8}-\x{f6}\x{f8}-\x{12f}\x{131}-\x{24f}])([!#$%&*,.:;?])"


class WordwiseEncoder:
    """Encodes arrays of texts; the ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Fit for byte-level tokenizers that keep the space at a word's front and for
    those that drop white space, if they never merge letters with punctuation
    behind them.
    """

    def __init__(self, path: str, known_words: int = KNOWN_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        self._known_words = known_words

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, offsets of the texts); null is an empty text.

        ``end_id`` is put after each text.
        """
        texts = pc.fill_null(texts, "")
        loose = np.flatnonzero(pc.match_substring_regex(texts, _LOOSE).to_numpy(zero_copy_only=False))
        whole = texts.take(pa.array(loose)).to_pylist()
        if len(loose):
            mask = np.zeros(len(texts), dtype=bool)
            mask[loose] = True
            texts = pc.if_else(pa.array(mask), "", texts)
        texts = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " \n"), _TAIL, "\\1 \x01\\2")
        parts = pc.split_pattern(texts, " ")
        offsets = np.asarray(parts.offsets, dtype=np.int64)
        offsets = offsets - offsets[0]
        words = parts.flatten().dictionary_encode()
        code = words.indices.to_numpy().astype(np.int64)
        # A text's first word has no space before it; loose texts stand whole in that place.
        first = [""] * len(texts)
        for at, word in zip(range(len(first)), words.dictionary.take(pa.array(code[offsets[:-1]])).to_pylist()):
            first[at] = word
        for at, text in zip(loose.tolist(), whole):
            first[at] = text
        code[offsets[:-1]] = len(words.dictionary) + np.arange(len(texts))
        spaced = pc.binary_join_element_wise("", words.dictionary, " ")
        spaced = pc.if_else(pc.starts_with(words.dictionary, "\n"), words.dictionary, spaced)
        tail = pc.starts_with(words.dictionary, "\x01")
        distinct = pc.if_else(tail, pc.utf8_slice_codeunits(words.dictionary, 1), spaced).to_numpy(zero_copy_only=False).tolist() + first
        flat, lengths = self._ids(distinct)
        starts = spread(lengths)[:-1]
        if end_id is not None:  # one more part per text, at its end
            code = np.insert(code, offsets[1:], len(distinct))
            offsets = offsets + np.arange(len(offsets))
            starts, lengths = np.append(starts, len(flat)), np.append(lengths, 1)
            flat = np.append(flat, np.uint32(end_id))
        sizes = lengths[code]
        return take_ranges(flat, starts[code], sizes), spread(sizes)[offsets]

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = list(map(self._known.get, texts))
        new = [t for t, i in zip(texts, ids) if i is None]
        fresh = {}
        for at in range(0, len(new), 50_000):
            part = new[at: at + 50_000]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            fresh.update(zip(part, [array("I", e.ids).tobytes() for e in found]))
        ids = [fresh[t] if i is None else i for t, i in zip(texts, ids)]
        if len(self._known) < self._known_words:  # whole texts and other long strings hardly return
            self._known.update((t, i) for t, i in fresh.items() if len(t) <= 100)
        return np.frombuffer(b"".join(ids), dtype=np.uint32), np.fromiter(map(len, ids), np.int64, len(ids)) // 4


@lru_cache(maxsize=2)
def encoder(path: str, known_words: int = KNOWN_WORDS) -> WordwiseEncoder:
    """The encoder of a file, kept with its words for the next tasks of the same worker."""
    return WordwiseEncoder(path, known_words)


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))
