"""Document-level and span-level language identification with a trained network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourahead.llm.kernels.arrays import as_lists, flat_bytes
from hourahead.llm.kernels.gru import (
    Network,
    predict_byte_classes,
    pooled_probabilities,
)

UNDETERMINED = "und"
LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A network and the language label of each class. `network` is None if there are no languages."""

    languages: tuple[str, ...] = ()
    network: Network | None = None

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely `language`, with its mean per-byte probability as `score`."""
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            probs[:, 1:] = pooled_probabilities(self.network, *flat_bytes(texts))
            probs[
                ~pc.match_substring_regex(texts, LETTER).to_numpy(zero_copy_only=False)
            ] = 0
        labels = pa.array([UNDETERMINED, *self.languages]).take(probs.argmax(axis=1))
        scores = probs.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays([labels, scores], ["language", "score"])

    def spans(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into spans of consecutive bytes with the same predicted language."""
        data, offsets = flat_bytes(texts)
        classes = np.zeros(len(data), np.intp)
        if self.languages:
            classes = 1 + predict_byte_classes(self.network, data, offsets)
        boundaries = np.union1d(offsets, 1 + np.flatnonzero(np.diff(classes)))
        list_offsets = np.searchsorted(boundaries, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            classes[boundaries[:-1]]
        )
        fields = [boundaries[:-1] - text_starts, boundaries[1:] - text_starts, labels]
        return as_lists(
            pa.StructArray.from_arrays(fields, ["start", "end", "language"]),
            list_offsets,
        )
