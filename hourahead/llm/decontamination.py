"""Benchmark decontamination by spaced seeds, with DataFrame functions only.

A document is contaminated if a window of its words equals a window of a benchmark item but for a
few substituted words. Words are runs of letters and digits, in lower case; a Chinese or Japanese
character is a word of its own.

A seed is the hash of those words of a span that a mask selects. The masks are such that, wherever
the substitutions lie in a window, some seed inside it avoids them all. So joining the seeds of
documents and items misses no overlap, and comparing the words around each hit admits no other.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourahead.llm.bloom import BloomFilter
from hourahead.llm.documents import (
    document_key,
    unwrap_rows,
    text_or_empty,
    join_decisions,
)
from hourahead.operators.skew import Lookup
from hourahead.storage.scratch import checkpoint

# Kana and Han characters, which are written without spaces.
_CJK_RANGES = r"\x{3041}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]+|[{_CJK_RANGES}]"


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is `window` words with at most `substitutions` of them replaced.

    An item that is shorter than the window must occur whole, with as many substitutions as the
    masks are sure to see through: by default none in 8 or 9 words, and one in 10 to 12. An item
    that is shorter than the masks could occur by chance, and contaminates nothing.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")

    def __post_init__(self):
        if {len(mask) for mask in self.masks} != {self.span} or self.span > self.window:
            raise ValueError(
                "the masks must be equally long, and no longer than the window"
            )
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError("these masks would miss some overlaps")

    @property
    def span(self) -> int:
        """The number of words that a mask covers."""
        return len(self.masks[0])

    @property
    def margin(self) -> int:
        """How far a window can reach beyond a seed inside it, on either side."""
        return self.window - self.span

    @property
    def selected(self) -> list[list[int]]:
        """For each mask, the positions whose words it hashes."""
        return [
            [i for i, mark in enumerate(mask) if mark == "1"] for mask in self.masks
        ]

    def tolerance(self, n_words: int) -> int:
        """The most substitutions, up to the allowed ones, that always spare a seed; -1 if none."""
        shifts = range(n_words - self.span + 1)
        seeds = [
            {shift + i for i in mask} for mask in self.selected for shift in shifts
        ]
        for n_replaced in range(self.substitutions + 1):
            for replaced in combinations(range(n_words), n_replaced):
                if not any(seed.isdisjoint(replaced) for seed in seeds):
                    return n_replaced - 1
        return self.substitutions


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Each window of a document that overlaps with an item of `benchmark` (`item_id`, `text`).

    Returns `doc_id`, `first_word` (from 0), `n_words`, and the `item_id` and `substitutions` of
    the closest item; among equally close ones, the smallest id, with null first. Repeated rows on
    either side give an overlap once.
    """
    return _match_windows(docs, benchmark, rule).select(
        "document.doc_id",
        "first_word",
        "n_words",
        "closest.item_id",
        "closest.substitutions",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add `contaminated` and `n_overlaps`, the number of windows that overlap with an item.

    Null and empty texts are clean, and so is every text if the benchmark is empty.
    """
    counts = _match_windows(docs, benchmark, rule).groupBy("document").count()
    return unwrap_rows(
        join_decisions(docs, counts),
        contaminated=F.isnotnull("count"),
        n_overlaps=F.coalesce("count", F.lit(0)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The rows, unchanged, that `flag_contaminated` finds clean."""
    counts = _match_windows(docs, benchmark, rule).groupBy("document").count()
    return unwrap_rows(join_decisions(docs, counts).filter(F.isnull("count")))


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Seeds that no item has are discarded as they are made, so only the hits can be shuffled."""
    item_seeds = _build_seed_lookup(benchmark, rule)
    seeds = _generate_seeds(docs, document_key().alias("document"), rule)
    likely = BloomFilter(item_seeds.rows, "seed", item_seeds.n_rows).filter(seeds)
    hits = likely.select(
        "document", "position", "seed", _seed_context(rule).alias("context")
    )
    if not item_seeds.is_small:
        # A salted join reads the hits twice, which must not mean reading the corpus twice.
        hits = checkpoint(hits)
    closest = F.min(F.struct("substitutions", "item_id")).alias("closest")
    verified = _verify_candidates(item_seeds.join(hits), rule)
    return verified.groupBy("document", "first_word", "n_words").agg(closest)


def _build_seed_lookup(benchmark: DataFrame, rule: OverlapRule) -> Lookup:
    """A passage that many items share, such as an instruction, is listed only once."""
    n_words = F.least(F.size("words") - 2 * rule.margin, F.lit(rule.window))
    passages = _generate_seeds(benchmark, F.col("item_id"), rule).groupBy(
        "seed", _seed_context(rule).alias("item_context"), n_words.alias("n_words")
    )
    listed = passages.agg(F.min(F.struct("item_id"))["item_id"].alias("item_id"))
    return Lookup(
        listed, ["seed"], width=rule.window + rule.margin + len(listed.columns)
    )


def _generate_seeds(texts: DataFrame, owner: Column, rule: OverlapRule) -> DataFrame:
    """A `seed` for each `position` and mask, beside the hashed `words` between margins of nulls.

    Generated code hands `words` from step to step by reference. It must be cut down by `_context`
    before any step that would copy it.
    """
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD), 0)
    margin = F.array_repeat(F.lit(None).cast("long"), rule.margin)
    padded = F.concat(margin, F.transform(words, lambda word: F.xxhash64(word)), margin)
    last = F.size("words") - 2 * rule.margin - rule.span
    spans = (
        texts.select(owner, padded.alias("words"))
        .withColumn(
            "position", F.explode(F.sequence(F.lit(0), F.greatest(last, F.lit(0))))
        )
        .filter(F.col("position") <= last)
    )
    first = F.col("position") + rule.margin
    seeds = (
        F.xxhash64(F.lit(number), *(F.get("words", first + i) for i in mask))
        for number, mask in enumerate(rule.selected)
    )
    return spans.withColumn("seed", F.explode(F.array(*seeds)))


def _seed_context(rule: OverlapRule) -> Column:
    """The words of a seed's span and of the margin on both sides."""
    return F.slice("words", F.col("position") + 1, rule.window + rule.margin)


def _verify_candidates(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Slide a window over the two contexts of each hit, and keep the places where they agree."""
    shift, n_words = F.col("shift"), F.col("n_words")
    ours, theirs = (
        F.slice(side, shift + 1, n_words) for side in ("context", "item_context")
    )
    differences = F.zip_with(ours, theirs, lambda a, b: (a != b).cast("int"))
    # A window that reaches beyond either text meets a null, which makes its sum null.
    substitutions = F.aggregate(differences, F.lit(0), lambda total, one: total + one)
    tolerances = F.lit([rule.tolerance(length) for length in range(rule.window + 1)])
    return (
        hits.withColumn("shift", F.explode(F.lit(list(range(rule.margin + 1)))))
        .withColumn("substitutions", substitutions)
        .filter(F.col("substitutions") <= F.get(tolerances, n_words))
        .withColumn("first_word", F.col("position") - rule.margin + shift)
    )
