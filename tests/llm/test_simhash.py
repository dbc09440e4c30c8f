"""Test SimHash fingerprints against a reference and anchor-point search against brute force."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from hourahead.llm import bloom, queries
from hourahead.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    flag_near_duplicates,
)
from hourahead.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    sort_rows,
    generate_random_words,
    add_conflicting_columns,
)
from tests.support.tables import create_df


def reference_fingerprint(text):
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_text)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxhash.xxh64(' '.join(s).encode(), 42).intdigest():064b}" for s in shingles
    ]
    majority_bits = ("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
    return int("0" + "".join(majority_bits), 2)


def reference_connected_components(fingerprints):
    """Map each fingerprint to the set of fingerprints in its connected component."""
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_rows(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_connected_components(fingerprints)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            other_id
            for (other_id, _), other_fingerprint in zip(rows, fingerprints)
            if other_fingerprint in components[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (i for i in ids if i is not None), default=None
        ), len(ids)


def to_signed_int64(number):
    return number - (number >> 63 << 64)


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows plus near-duplicates generated by successive single-word edits."""
    rng = random.Random(4)
    words = generate_random_words(rng, 1_500)
    edited_rows = []
    for doc_id in rng.sample(range(100, 200), 40):
        words[rng.randrange(len(words))] = "changed"
        edited_rows.append((doc_id, " ".join(words)))
    return [
        *EDGE_CASE_ROWS,
        (8, "THE same\x0bfew  words"),
        (9, "a\xa0b"),
        (10, "a b"),
        *edited_rows,
    ]


@pytest.mark.parametrize(
    ("distance", "max_words"), [(1, 10**6), (2, 10**6), (2, 0), (3, 10**6)]
)
def test_finds_each_pair_within_hamming_distance_once(
    spark, monkeypatch, distance, max_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    rng, fingerprints = random.Random(5), {0, 1, 2**63, 2**63 + 1, 2**64 - 1}
    for centre in [0, *(rng.getrandbits(64) for _ in range(12))]:
        bits = [0, 63, *rng.sample(range(1, 63), 8)]
        fingerprints |= {
            centre ^ sum(1 << b for b in rng.sample(bits, n % 5)) for n in range(30)
        }
    fingerprints_df = create_df(
        spark,
        "fingerprint long",
        [(to_signed_int64(fingerprint),) for fingerprint in fingerprints],
    )
    expected = [
        p
        for p in combinations(fingerprints, 2)
        if (p[0] ^ p[1]).bit_count() <= distance
    ]
    actual = find_near_duplicate_pairs(fingerprints_df, distance).collect()
    assert sorted(map(sorted, actual)) == sorted(
        sorted(map(to_signed_int64, pair)) for pair in expected
    )


def test_components_match_brute_force(spark, rows):
    flagged_rows = flag_near_duplicates(
        add_conflicting_columns(create_docs_df(spark, rows), "fingerprint")
    ).collect()
    actual = [
        (r.doc_id, r.fingerprint % 2**64, r.component_id, r.component_size)
        for r in flagged_rows
    ]
    assert sort_rows(actual) == sort_rows(expected_rows(rows))
    assert (
        max(
            map(
                len,
                reference_connected_components(
                    {fingerprint for _, fingerprint, *_ in actual}
                ).values(),
            )
        )
        > 3
    )
    assert_conflicting_columns_preserved(flagged_rows)


def test_keeps_one_row_with_min_id_per_component(spark, rows):
    docs = add_conflicting_columns(create_docs_df(spark, rows))
    deduplicated_rows = drop_near_duplicates(docs).collect()
    components = reference_connected_components(
        [reference_fingerprint(text) for _, text in rows]
    )
    expected = {
        (min_id, min(components[fingerprint]))
        for _, fingerprint, min_id, _ in expected_rows(rows)
    }
    actual = [
        (row.doc_id, min(components[reference_fingerprint(row.text)]))
        for row in deduplicated_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_handles_empty_input(spark):
    assert flag_near_duplicates(create_docs_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id, _ in expected_rows(docs)
    ]
    assert sorted(queries.near_duplicates(spark, data_dir).collect()) == sorted(
        expected
    )
