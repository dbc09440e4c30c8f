"""Cached tokenization that encodes each distinct chunk of text only once.

Most of a corpus repeats the same few hundred thousand words. Texts are split into chunks at
boundaries that no token can span. Only uncached chunks are split into words, only uncached words
are encoded, and the token ids are reassembled with Arrow.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourahead.llm.kernels.arrays import as_binaries, as_lists, flat_bytes
from hourahead.llm.kernels.words import WordSplitter

# A cache is reset once its keys and token ids exceed this many bytes.
MAX_MEMO_BYTES = 24 << 20

# Byte classes, as bit flags. In UTF-8, all non-ASCII whitespace starts with C2 or E1-E3.
_BREAK = 1
_MAYBE_SPACE = 2
_ALPHANUMERIC = 4
_MARK = 8
_KINDS = np.array(
    [_ALPHANUMERIC * bytes([byte]).isalnum() for byte in range(256)], np.uint8
)
_KINDS[list(b" \n\r\t")] |= _BREAK
_KINDS[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] |= _MAYBE_SPACE
_KINDS[list(b'!"#$%&()*+,-.:;=?@')] |= _MARK

# Maps each binary value to a list of token ids.
Encode = Callable[[pa.Array], pa.ListArray]


class TextEncoder:
    """Encodes whole texts, caching chunk and word encodings across calls."""

    def __init__(self, splitter: WordSplitter, encode_words: Encode):
        word_cache = _EncodingCache(encode_words, splitter.added_words)

        def encode_chunks(chunks: pa.Array) -> pa.ListArray:
            words = splitter.split(chunks)
            return _concatenate(word_cache(words.values), words.offsets.to_numpy())

        self._ids_of_chunks = _EncodingCache(encode_chunks, {})

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flat_bytes(texts)
        boundaries = _find_chunk_boundaries(data, offsets)
        ids = self._ids_of_chunks(as_binaries(data, boundaries))
        return _concatenate(ids, np.searchsorted(boundaries, offsets))


class _EncodingCache:
    """Memoizes `encode`, calling it only for values that are neither cached nor in `fixed_ids`."""

    def __init__(self, encode: Encode, fixed_ids: Mapping[bytes, int]):
        self._encode, self._fixed = encode, fixed_ids
        self._forget()

    def __call__(self, values: pa.Array) -> pa.ListArray:
        if self._seen.nbytes + self._ids.nbytes > MAX_MEMO_BYTES:
            self._forget()
        distinct = values.dictionary_encode()
        cache_indices = np.array(
            pc.index_in(distinct.dictionary, self._seen).fill_null(-1)
        )
        misses = distinct.dictionary.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(self._seen) + np.arange(len(misses))
            self._seen = pa.concat_arrays([self._seen, misses])
            self._ids = pa.concat_arrays([self._ids, self._encode(misses)])
        return self._ids.take(cache_indices).take(distinct.indices)

    def _forget(self) -> None:
        self._seen = pa.array(list(self._fixed), pa.binary())
        self._ids = pa.array([[i] for i in self._fixed.values()], pa.list_(pa.int32()))


def _concatenate(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return as_lists(lists.values, lists.offsets.to_numpy()[offsets])


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the chunk boundaries.

    Boundaries fall between texts, before the last whitespace character preceding a word, and
    between a word and the punctuation that follows it.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    left, right = byte_classes[:-1], byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (left & _BREAK > 0) & (right & _MAYBE_SPACE == 0)
    is_boundary[1:-1] |= (left & _ALPHANUMERIC > 0) & (right & _MARK > 0)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
