"""From words to ids and from ids to text, by a byte-level BPE tokenizer's parsed JSON file."""

import json
import os
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hourahead.llm.kernels.arrays import (
    as_lists,
    flat_bytes,
    flat_items,
    lengths_to_offsets,
)
from hourahead.llm.kernels.merges import Merges
from hourahead.llm.kernels.words import BYTE_TO_CHAR, token_to_bytes

_WORDS_PER_BATCH = 200


class SpeculativeModel:
    """Encodes words by speculating and verifying."""

    def __init__(self, spec: dict):
        ids = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        rules = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        self._merges = Merges(rules, max(ids.values()) + 1)
        self._inner_symbol, self._last_symbol = (
            np.array([ids[chr(code) + ending] for code in BYTE_TO_CHAR], np.int32)
            for ending in ("", suffix)
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word."""
        data, offsets = flat_bytes(words)
        symbols = self._inner_symbol[data]
        lasts = offsets[1:] - 1
        symbols[lasts] = self._last_symbol[data[lasts]]
        return as_lists(*self._merges.encode(symbols, offsets))


class LibraryModel:
    """Encodes words with the tokenizers library."""

    def __init__(self, spec: dict):
        at_spaces = {"type": "CharDelimiterSplit", "delimiter": " "}
        self._definition = json.dumps(
            {"pre_tokenizer": at_spaces, "model": spec["model"]}
        )
        ids = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        self._n_bytes = np.zeros(max(ids.values()) + 1, np.int32)
        self._n_bytes[list(ids.values())] = [
            len(token.removesuffix(suffix)) for token in ids
        ]

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    def encode(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word. Many go in one call, and the tokens' lengths tell them apart."""
        data, offsets = flat_bytes(words)
        spelled = np.insert(np.array(BYTE_TO_CHAR, "<u2")[data], offsets[1:], ord(" "))
        text = spelled.tobytes().decode("utf-16-le")
        starts = offsets + np.arange(len(offsets))
        spans = pairwise([*starts[::_WORDS_PER_BATCH].tolist(), len(text)])
        encodings = (
            self._tokenizer.encode_batch_fast([text[a:b]])[0] for a, b in spans
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return as_lists(
            ids, np.searchsorted(lengths_to_offsets(self._n_bytes[ids]), offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so the library's own threads would only get in the way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)


class Decoder:
    """Turns ids into text: by their bytes, or, if the file names no decoder, as spaced tokens."""

    def __init__(self, spec: dict):
        self._between = b"" if spec["decoder"] else b" "
        spell = token_to_bytes if spec["decoder"] else str.encode
        spellings = {i: spell(token) for token, i in spec["model"]["vocab"].items()}
        spellings |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._spellings = pa.array(
            map(spellings.get, range(max(spellings) + 2)), pa.binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """The text of each list. Unknown ids are skipped, and broken characters become U+FFFD."""
        ids, offsets = flat_items(id_lists)
        is_known = np.array(self._spellings.is_valid())[
            ids.clip(-1, len(self._spellings) - 1)
        ]
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_known), offsets)
        tokens = as_lists(self._spellings.take(ids[is_known]), offsets)
        texts = pc.binary_join(tokens, self._between).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())
