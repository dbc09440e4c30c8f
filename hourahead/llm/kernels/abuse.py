"""Dense features for abuse detection: lexicon hits, second-person use, all caps and obfuscation."""

import string
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourahead.llm.kernels.arrays import as_lists, lengths_to_offsets, value_lengths

# Common English insults and profanity, which count as hits even if absent from the labeled data.
ABUSIVE_TERMS = """
    asshole bastard bitch bullshit clown coward crap creep cretin dickhead disgusting dumb dumbass
    fool freak fuck fucker fucking garbage idiot idiotic imbecile jerk liar loser moron pathetic
    prick scum scumbag shit slut stupid trash ugly useless vermin whore worthless
""".split()
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = """
    you your youre yours yourself u ur
    du dich dir dein deine ihr euch
    tu toi ton vous votre
    tú usted ustedes vosotros eres
""".split()
# Maps leetspeak characters to the letters they stand for.
LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi"))

# A term is either a word or a stem: a word prefix followed by this marker.
STEM_MARK = "-"
STEM_LENGTHS = (4, 6)
PROXIMITY_WINDOW_WORDS = 5
PASSAGE_WORDS = 100

FEATURES = (
    "known_density",
    "sure_word_density",
    "sure_stem_density",
    "likely_density",
    "hit_density",
    "hits_in_worst_passage",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hit_density",
)

_EDGE_PUNCTUATION_PATTERN = r"^[^\pL\pN@$]+|[^\pL\pN\pM]+$"
_OBFUSCATION_PATTERN = r"\pL[\d@$!*]+\pL|(\pL[.*_-]){2}\pL|" + "|".join(
    3 * c for c in string.ascii_lowercase
)
_REPEATED_LETTER_PATTERN = "|".join(f"{c}{{3,}}" for c in string.ascii_lowercase)


@dataclass(frozen=True)
class Lexicon:
    """Learned abusive terms, with high (`sure`) or at least moderate (`likely`) confidence."""

    sure: tuple[str, ...] = ()
    likely: tuple[str, ...] = ()

    def features(self, texts: pa.Array) -> pa.ListArray:
        """Compute the `FEATURES` vector for each text. Empty texts get all zeros."""
        tokens = _Tokens(texts)
        words, *stems = tokens.terms()
        known = _is_in(words, [*ABUSIVE_TERMS, *(f"{word}s" for word in ABUSIVE_TERMS)])
        sure_word = _is_in(words, self.sure)
        sure_stem = np.any([_is_in(stem, self.sure) for stem in stems], axis=0)
        hit = known | sure_word | sure_stem
        likely = hit | np.any(
            [_is_in(terms, self.likely) for terms in (words, *stems)], axis=0
        )
        second_person = _is_in(words, SECOND_PERSON)
        hit_positions = tokens.places(hit)
        second_person_positions = tokens.places(second_person)
        values = {
            "known_density": tokens.rate(known),
            "sure_word_density": tokens.rate(sure_word),
            "sure_stem_density": tokens.rate(sure_stem),
            "likely_density": tokens.rate(likely),
            "hit_density": tokens.rate(hit),
            "hits_in_worst_passage": _max_hits_per_passage(tokens, hit_positions),
            "second_person_density": tokens.rate(second_person),
            "second_person_proximity": _proximity(
                tokens, hit_positions, second_person_positions
            ),
            "capitals_rate": tokens.rate(
                _matches(tokens.distinct, r"^\PL*\p{Lu}{2}\P{Ll}*$")
            ),
            "punctuation_rate": tokens.rate(_matches(tokens.distinct, r"[\pP\pS]")),
            "exclamation_rate": tokens.rate(_matches(tokens.distinct, r"[!?]\PL*$")),
            "obfuscation_rate": tokens.rate(tokens.disguised),
            "obfuscated_hit_density": tokens.rate(tokens.disguised & hit),
        }
        matrix = np.column_stack([values[name] for name in FEATURES])
        return as_lists(matrix.ravel(), len(FEATURES) * np.arange(len(texts) + 1))


def distinct_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct words and stems of each text."""
    tokens = _Tokens(texts)
    terms = pa.concat_arrays(tokens.terms()).dictionary_encode()
    term_ids = terms.indices.to_numpy().reshape(-1, len(tokens.distinct))[
        :, tokens.numbers
    ]
    text_indices = tokens.owners(np.arange(len(tokens.numbers)))
    pairs = np.sort((text_indices << 32 | term_ids).ravel())
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
    return as_lists(terms.dictionary.take(pairs & 0xFFFFFFFF), offsets)


class _Tokens:
    """Whitespace-tokenized texts, dictionary-encoded so each distinct token is processed once."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.utf8_split_whitespace(texts.cast(pa.string()))
        encoded = token_lists.flatten().dictionary_encode()
        self.offsets = lengths_to_offsets(value_lengths(token_lists))
        self.distinct = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.n_texts = len(texts)
        self._n_tokens = self._count(value_lengths(self.distinct) > 0).clip(1)

        lower = pc.utf8_lower(self.distinct)
        trimmed = _rewrite(lower, ~_to_numpy_mask(pc.utf8_is_alpha(lower)), _trim)
        self.disguised = _matches(trimmed, _OBFUSCATION_PATTERN)
        needs_cleanup = self.disguised | ~_to_numpy_mask(pc.utf8_is_alpha(trimmed))
        self._words = _rewrite(
            trimmed, needs_cleanup & _matches(trimmed, r"\pL"), _deobfuscate
        )

    def terms(self) -> list[pa.Array]:
        """Return the distinct tokens' normalized words, followed by one array per stem length."""
        prefixes = (
            pc.utf8_slice_codeunits(self._words, 0, length) for length in STEM_LENGTHS
        )
        return [
            self._words,
            *(pc.binary_join_element_wise(p, STEM_MARK, "") for p in prefixes),
        ]

    def places(self, mask: np.ndarray) -> np.ndarray:
        """Return the position of every occurrence of the distinct tokens selected by `mask`."""
        return np.flatnonzero(mask[self.numbers])

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each token position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def rate(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's tokens selected by `mask`."""
        return self._count(mask) / self._n_tokens

    def _count(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(self.places(mask), self.offsets))


def _max_hits_per_passage(tokens: _Tokens, hits: np.ndarray) -> np.ndarray:
    """Return each text's maximum hit count in any window of `PASSAGE_WORDS` tokens.

    Unlike a density, this is not diluted when an abusive passage appears in a long text.
    """
    text_indices = tokens.owners(hits)
    ends = np.minimum(hits + PASSAGE_WORDS, tokens.offsets[text_indices + 1])
    max_hits = np.zeros(tokens.n_texts)
    np.maximum.at(
        max_hits, text_indices, np.searchsorted(hits, ends) - np.arange(len(hits))
    )
    return max_hits


def _proximity(
    tokens: _Tokens, hits: np.ndarray, second_person_positions: np.ndarray
) -> np.ndarray:
    """Return 1 / the minimum distance from a hit to a second-person word, or 0 if out of range."""
    text_indices = tokens.owners(hits)
    scores = np.zeros(tokens.n_texts)
    for distance in range(PROXIMITY_WINDOW_WORDS, 0, -1):
        for positions in (hits - distance, hits + distance):
            found = np.isin(positions, second_person_positions) & (
                tokens.owners(positions) == text_indices
            )
            scores[text_indices[found]] = 1 / distance
    return scores


def _trim(tokens: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(tokens, _EDGE_PUNCTUATION_PATTERN, "")


def _deobfuscate(tokens: pa.Array) -> pa.Array:
    """Normalize obfuscated spellings such as `1d!ot`, `i.d.i.o.t` and `idioooot`."""
    for leet_char, letter in LEETSPEAK_MAP.items():
        tokens = pc.replace_substring(tokens, leet_char, letter)
    letters = pc.replace_substring_regex(tokens, r"[^\pL\pM]+", "")
    return _rewrite(
        letters, _matches(letters, _REPEATED_LETTER_PATTERN), _collapse_repeated_letters
    )


def _collapse_repeated_letters(words: pa.Array) -> pa.Array:
    for letter in string.ascii_lowercase:
        words = pc.replace_substring_regex(words, f"{letter}{{3,}}", letter)
    return words


def _rewrite(values: pa.Array, mask: np.ndarray, transform) -> pa.Array:
    """Apply an expensive transform only to the values selected by `mask`."""
    return pc.replace_with_mask(values, mask, transform(values.filter(mask)))


def _is_in(values: pa.Array, terms: Collection[str]) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(values, pa.array(terms, pa.string())))


def _matches(values: pa.Array, pattern: str) -> np.ndarray:
    return _to_numpy_mask(pc.match_substring_regex(values, pattern))


def _to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    return booleans.to_numpy(zero_copy_only=False)
