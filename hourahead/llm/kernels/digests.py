"""Digests of token id lists, computed over the ids as little-endian 32-bit integers."""

import hashlib
import zlib
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from hourahead.llm.kernels.arrays import flat_items, value_lengths

ROUND_TRIP_SCHEMA = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def compute_round_trip_digests(
    decode: Callable[[pa.Array], pa.Array], keep_ids: bool, id_lists: pa.Array
) -> pa.StructArray:
    """Compute the `ROUND_TRIP_SCHEMA` fields per list, preceded by `token_ids` if `keep_ids`."""
    fields = {"token_ids": id_lists} if keep_ids else {}
    fields["n_tokens"] = value_lengths(id_lists).astype(np.int64)
    fields["ids_sha256"] = _sha256(_split_id_lists(id_lists))
    fields["decoded_sha256"] = _sha256(decode(id_lists).cast(pa.binary()).to_pylist())
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def crc32_of_ids(id_lists: pa.Array) -> pa.Array:
    """Return the unsigned CRC-32 of each token id list."""
    return pa.array([zlib.crc32(ids) for ids in _split_id_lists(id_lists)], pa.int64())


def _sha256(contents: Iterable) -> pa.Array:
    return pa.array(
        [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
    )


def _split_id_lists(id_lists: pa.Array) -> list[np.ndarray]:
    ids, offsets = flat_items(id_lists)
    return np.split(ids.astype("<u4"), offsets[1:-1])
