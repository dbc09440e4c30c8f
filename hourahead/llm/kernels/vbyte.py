"""Stream VByte (Lemire, Kurz and Rupp, 2018): 1- to 4-byte integers with separate length storage.

Each control byte stores (length - 1) for four integers, starting from the low bits. The data bytes
store the integers in little-endian order. A control byte fully determines the offsets within its
group, so decoding takes only a few vectorised table lookups.
"""

import numpy as np

GROUP_SIZE = 4

# Lookup tables indexed by control byte: the length, start offset and byte mask of each integer.
_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE) & 3) + 1
_STARTS = _LENGTHS.cumsum(axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype("<u4")
_USED_BYTES = _MASKS.view(np.uint8) > 0
GROUP_BYTES = _LENGTHS.sum(axis=1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as (control bytes, data bytes). The count must be a multiple of four."""
    groups = np.ascontiguousarray(values, "<u4").reshape(-1, GROUP_SIZE)
    length_codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[:, i] << 2 * i for i in range(GROUP_SIZE))
    return control, groups.view(np.uint8).ravel().compress(
        _USED_BYTES.take(control, 0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the data bytes into uint32 values, four per control byte."""
    sizes = GROUP_BYTES.take(control)
    if sizes.sum() != len(data):
        raise ValueError("the control bytes do not fit the data bytes")
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    unaligned_words = np.ndarray(len(data), "<u4", padded, strides=1)
    starts = _STARTS.take(control, 0) + (sizes.cumsum() - sizes)[:, None]
    return (unaligned_words[starts] & _MASKS.take(control, 0)).ravel()
