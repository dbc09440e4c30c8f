"""64-bit SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash

HASH_SEED = 42
_SHINGLES_PER_BATCH = np.iinfo(np.uint16).max


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's SimHash fingerprint as a signed 64-bit integer."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [_compute_fingerprint(content, shingle_words) for content in contents],
        pa.int64(),
    )


def _compute_fingerprint(content: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII letters and ASCII whitespace.
    words = content.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))

    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )
