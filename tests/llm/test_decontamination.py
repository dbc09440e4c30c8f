"""Test spaced-seed matching against a brute-force window scan, using synthetic benchmark items."""

import random
import re
from itertools import combinations

import pytest

from hourahead.llm import queries
from hourahead.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from hourahead.llm.tables import read_table
from hourahead.operators import skew
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    sort_rows,
    create_docs_from_texts,
    generate_random_words,
    add_conflicting_columns,
)
from tests.support.plans import get_physical_plan
from tests.support.tables import create_df

OVERLAP_RULE = OverlapRule()
BENCHMARK_TEXT = (
    "one two three four five six seven eight nine ten eleven twelve thirteen"
)


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id bigint, text string", rows)


def reference_overlaps(texts, items):
    matches_by_window = {}
    for item_id, item in enumerate(items):
        item_words = re.findall(r"\w+", item.lower())
        n = min(len(item_words), OVERLAP_RULE.window)
        max_mismatches = OVERLAP_RULE.tolerance(n)
        for doc_id, text in enumerate(texts):
            doc_words = re.findall(r"\w+", text.lower())
            for doc_start in range(len(doc_words) - n + 1):
                for item_start in range(len(item_words) - n + 1):
                    mismatches = sum(
                        a != b
                        for a, b in zip(
                            doc_words[doc_start : doc_start + n],
                            item_words[item_start:],
                        )
                    )
                    if mismatches <= max_mismatches:
                        matches_by_window.setdefault((doc_id, doc_start, n), []).append(
                            (mismatches, item_id)
                        )
    return [
        (*window, *reversed(min(matches)))
        for window, matches in matches_by_window.items()
    ]


def test_masks_determine_mismatch_tolerance_for_short_items():
    assert [OVERLAP_RULE.tolerance(n) for n in range(7, 14)] == [-1, 0, 0, 1, 1, 1, 2]
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("11111111",))


def test_overlaps_allow_at_most_two_substitutions(spark):
    substitutions = [
        positions for n in range(4) for positions in combinations(range(13), n)
    ]
    texts = [
        " ".join(
            "x" if i in positions else w for i, w in enumerate(BENCHMARK_TEXT.split())
        )
        for positions in substitutions
    ]
    overlaps_df = find_overlaps(
        create_docs_from_texts(spark, texts),
        create_benchmark_df(spark, [(5, BENCHMARK_TEXT)]),
    )
    expected = [
        (i, 0, 13, 5, len(positions))
        for i, positions in enumerate(substitutions)
        if len(positions) < 3
    ]
    assert sorted(overlaps_df.collect()) == expected


@pytest.mark.parametrize("broadcast_cells", [0, 10**6], ids=["salted", "broadcast"])
def test_overlaps_match_brute_force(spark, monkeypatch, broadcast_cells):
    monkeypatch.setattr(skew, "MAX_BROADCAST_CELLS", broadcast_cells)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5)
    rng = random.Random(3)
    vocabulary = generate_random_words(rng, 4)
    items = [rng.choices(vocabulary, k=n) for n in (3, 7, 8, 9, 10, 12, 13, 14, 30, 30)]
    texts = []
    for _ in range(60):
        quoted_words = rng.choice(items)[rng.randrange(2) :]
        leaked_words = [
            word if rng.random() < 0.88 else "other" for word in quoted_words
        ]
        padding = [rng.choices(vocabulary, k=rng.randrange(12)) for _ in range(2)]
        texts.append(
            rng.choice([" ", ", ", "\n"])
            .join(padding[0] + leaked_words + padding[1])
            .title()
        )
    items = [" ".join(words) for words in [*items, items[-1]]]
    overlaps_df = find_overlaps(
        create_docs_from_texts(spark, texts),
        create_benchmark_df(spark, list(enumerate(items))),
    )
    expected = reference_overlaps(texts, items)
    assert len(expected) > 100 and sort_rows(overlaps_df.collect()) == sort_rows(
        expected
    )


def test_contamination_is_evaluated_per_row_for_edge_cases(spark):
    cjk_text = "".join(chr(0x4E00 + i) for i in range(15))
    contaminated_rows = [
        (4, BENCHMARK_TEXT),
        (4, BENCHMARK_TEXT),
        (None, BENCHMARK_TEXT.upper()),
        (5, f"{LONG_TEXT} {BENCHMARK_TEXT}"),
        (6, cjk_text),
    ]
    docs = add_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_ROWS + contaminated_rows), "contaminated"
    )
    items = [
        (None, BENCHMARK_TEXT),
        (1, BENCHMARK_TEXT),
        (2, None),
        (3, ""),
        (4, "the same"),
        (5, cjk_text[1:-1]),
    ]
    benchmark_df = create_benchmark_df(spark, items)

    flagged_rows = flag_contaminated(docs, benchmark_df).collect()
    actual = [
        (row.doc_id, row.text, row.contaminated, row.n_overlaps) for row in flagged_rows
    ]
    expected = [(*row, False, 0) for row in EDGE_CASE_ROWS] + [
        (*row, True, 1) for row in contaminated_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert_conflicting_columns_preserved(flagged_rows)

    clean_df = drop_contaminated(docs, benchmark_df)
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        EDGE_CASE_ROWS
    )
    assert clean_df.columns == docs.columns and "Python" not in get_physical_plan(
        clean_df
    )


def test_handles_empty_inputs(spark):
    assert flag_contaminated(
        create_docs_df(spark, []), create_benchmark_df(spark, [(1, BENCHMARK_TEXT)])
    ).isEmpty()
    assert (
        drop_contaminated(
            create_docs_from_texts(spark, [BENCHMARK_TEXT]),
            create_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_tables):
    items = [
        row.text for row in read_table(spark, sample_tables, "benchmark").collect()
    ]
    docs = read_table(spark, sample_tables, "documents").collect()
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    result = queries.benchmark_contamination(spark, sample_tables).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert (
        len(result) == len(docs) and exact_match_ids and exact_match_ids <= flagged_ids
    )
    assert len(flagged_ids) < 1.5 * len(exact_match_ids)
