"""Normalisation and pre-tokenization for a byte-level BPE tokenizer."""

import json
import re
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hourahead.llm.kernels.arrays import as_lists

# Tokens use one character per byte: printable bytes map to themselves, the rest to U+0100 onwards.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, 256)
)
BYTE_TO_CHAR = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)

# This byte never occurs in valid UTF-8, so it is a safe prefix for marking added tokens.
_ADDED_TOKEN_MARKER = b"\xff"
_SEPARATOR = "\0"
_CHUNKS_PER_BATCH = 200
_END_OF_LATIN = 0x250


def token_to_bytes(spelling: str) -> bytes:
    """Convert a byte-level token string to its raw bytes."""
    return spelling.translate(_CHAR_TO_BYTE).encode("latin-1")


class WordSplitter:
    """Extracts added tokens from text chunks, then normalises the rest and splits it into words.

    Normalisation and pre-tokenization are delegated to the tokenizers library because they depend
    on its Unicode tables. Most chunks contain only letters and skip the splitting step.
    """

    def __init__(self, spec: dict):
        added_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.added_words = {
            _ADDED_TOKEN_MARKER + content.encode(): i
            for content, i in added_ids.items()
        }
        longest_first = map(re.escape, sorted(added_ids, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._reserved = [_SEPARATOR, *added_ids]
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._definition = json.dumps(spec | empty_model)

        # Latin letters never combine, so a run of normalised letters is itself already normalised.
        normalise, _ = self._steps
        unchanged = (
            c
            for c in map(chr, range(_END_OF_LATIN))
            if c.isalpha() and normalise(c) == c
        )
        self._always_normal = f"^ ?[{''.join(unchanged)}]+$"

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_steps"}

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words, returned as bytes."""
        chunks = chunks.cast(pa.string())
        needs_normalising = pc.invert(
            pc.match_substring_regex(chunks, self._always_normal)
        )
        replacements = self._normalise(chunks.filter(needs_normalising))
        normalised = pc.replace_with_mask(chunks, needs_normalising, replacements)
        is_word = np.array(pc.match_substring_regex(normalised, r"^ ?\pL+$"))

        single_words = normalised.filter(is_word)
        if self._split_one(" a") == [b"a"]:
            single_words = pc.ascii_ltrim(single_words, " ")
        fast_path_words = as_lists(
            single_words.cast(pa.binary()), np.arange(len(single_words) + 1)
        )
        slow_path_words = pa.array(
            map(self._split_one, chunks.filter(~is_word).to_pylist()),
            fast_path_words.type,
        )
        source_indices = np.concatenate(
            [np.flatnonzero(is_word), np.flatnonzero(~is_word)]
        )
        return pa.concat_arrays([fast_path_words, slow_path_words]).take(
            np.argsort(source_indices)
        )

    def _normalise(self, chunks: pa.Array) -> pa.Array:
        """Normalise chunks in batches. Chunks with an added token or the separator become empty."""
        normalise, _ = self._steps
        has_reserved = np.any(
            [pc.match_substring(chunks, text) for text in self._reserved], axis=0
        )
        masked_chunks = pc.if_else(has_reserved, "", chunks)
        batches = batched(
            masked_chunks.to_numpy(zero_copy_only=False), _CHUNKS_PER_BATCH
        )
        joined = pa.array(
            [normalise(_SEPARATOR.join(batch)) for batch in batches], pa.string()
        )
        return pc.split_pattern(joined, _SEPARATOR).flatten()

    def _split_one(self, chunk: str) -> list[bytes]:
        (normalise, pre_tokenize), words = self._steps, []
        for index, part in enumerate(self._added_pattern.split(chunk)):
            if index % 2:
                words.append(_ADDED_TOKEN_MARKER + part.encode())
            else:
                words += [
                    token_to_bytes(word) for word, _ in pre_tokenize(normalise(part))
                ]
        return words

    @cached_property
    def _steps(self) -> tuple:
        tokenizer = Tokenizer.from_str(self._definition)
        normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        return normalise, tokenizer.pre_tokenizer.pre_tokenize_str
