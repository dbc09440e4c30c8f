"""Test speculative BPE encoding against a naive merge reference and the tokenizers library."""

import hashlib
import json
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourahead.llm import bpe, queries
from hourahead.llm import documents as shared
from hourahead.llm.kernels import chunks
from hourahead.llm.kernels.arrays import lengths_to_offsets
from hourahead.llm.kernels.merges import Merges
from hourahead.llm.kernels.vocabulary import Decoder, LibraryModel, SpeculativeModel
from hourahead.llm.kernels.words import WordSplitter
from hourahead.llm.tables import read_table, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_docs_df,
    add_conflicting_columns,
)
from tests.support.plans import get_physical_plan
from tests.support.tables import create_df

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
# Fragments that, when concatenated, exercise every kind of token boundary.
TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}",
    *".,!#'aZ7Σİßé中🙂",
    *("'s", "'ll", "<|endoftext|>", "the", "aaa"),
]


@cache
def read_tokenizer_json(name):
    return Path(tokenizer_path(name).removeprefix("file://")).read_text(
        encoding="utf-8"
    )


@cache
def load_reference_tokenizer(name):
    return Tokenizer.from_str(read_tokenizer_json(name))


@cache
def load_tokenizer_component(name, kind):
    return kind(json.loads(read_tokenizer_json(name)))


def build_encoder(name, model=SpeculativeModel):
    return chunks.TextEncoder(
        load_tokenizer_component(name, WordSplitter),
        load_tokenizer_component(name, model).encode,
    )


def round_trip(name, text):
    tokenizer = load_reference_tokenizer(name)
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def reference_bpe_merge(rules, word):
    for left, right, result in rules:
        i = 0
        while i < len(word) - 1:
            if word[i : i + 2] == [left, right]:
                word = [*word[:i], result, *word[i + 2 :]]
            i += 1
    return word


@pytest.mark.parametrize("seed", range(30))
def test_merges_match_reference_on_random_three_symbol_vocabularies(seed):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 25:
        n_tokens = 3 + len(pairs)
        pairs.setdefault(
            tuple(int(n_tokens * rng.random() ** 2) for _ in range(2)), n_tokens
        )
    rules = [(*pair, result) for pair, result in pairs.items()]
    words = [
        rng.choices(range(3), [6, 3, 1], k=rng.choice([1, 2, 5, 9, 150]))
        for _ in range(200)
    ]
    symbols = np.concatenate(words).astype(np.int32)
    offsets = lengths_to_offsets(list(map(len, words)))
    tokens, token_offsets = Merges(rules, 28).encode(symbols, offsets)
    actual = [tokens[start:end].tolist() for start, end in pairwise(token_offsets)]
    assert actual == [reference_bpe_merge(rules, word) for word in words]


def test_falls_back_to_merging_only_when_speculation_fails(monkeypatch):
    a, b, c, bc, ab = range(5)
    merges = Merges([(b, c, bc), (a, b, ab)], 5)
    merged_words = []
    original_merge = merges.merge
    monkeypatch.setattr(
        merges, "merge", lambda word: merged_words.append(word) or original_merge(word)
    )
    tokens, _ = merges.encode(
        np.array([a, b, a, a, b, c], np.int32), np.array([0, 3, 6])
    )
    assert tokens.tolist() == [ab, a, a, bc] and merged_words == [[a, b, c]]


@pytest.mark.parametrize("model", [SpeculativeModel, LibraryModel])
@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_round_trip_matches_library_on_arbitrary_text(name, model, texts):
    ids = build_encoder(name, model)(pa.array(texts))
    actual = list(
        zip(
            ids.to_pylist(),
            load_tokenizer_component(name, Decoder).decode(ids).to_pylist(),
        )
    )
    assert actual == [round_trip(name, text) for text in texts]


def test_library_recognises_all_letters_matched_by_arrow_regex():
    characters = pa.array(
        [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    )
    letters = "".join(
        characters.filter(pc.match_substring_regex(characters, r"\pL")).to_pylist()
    )
    assert (
        len(
            load_reference_tokenizer(TOKENIZER_FILES[0]).pre_tokenizer.pre_tokenize_str(
                letters
            )
        )
        == 1
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(chunks, "MAX_MEMO_BYTES", 100)
    encode = build_encoder(TOKENIZER_FILES[0])
    for text in (f"number {n} of many" for n in range(20)):
        assert encode(pa.array([text])).to_pylist() == [
            round_trip(TOKENIZER_FILES[0], text)[0]
        ]


@pytest.mark.parametrize(
    ("name", "encode"),
    [(TOKENIZER_FILES[0], bpe.encode), (TOKENIZER_FILES[1], bpe.encode_with_library)],
)
def test_handles_edge_case_rows_and_very_long_word(spark, monkeypatch, name, encode):
    monkeypatch.setattr(shared, "KERNEL_INPUT_SIZE", 16)
    long_word = "".join(random.Random(1).choices("etaoin", k=100_000))
    docs_df = add_conflicting_columns(
        create_docs_df(spark, [*EDGE_CASE_ROWS, (5, long_word)]), "token_ids", "decoded"
    )
    path = tokenizer_path(name)
    rows = bpe.decode(encode(docs_df, path), path).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert all(
        (row.token_ids, row.decoded) == round_trip(name, row.text) for row in rows
    )
    assert_conflicting_columns_preserved(rows)
    assert encode(create_docs_df(spark, []), path).collect() == []


def test_decode_skips_invalid_token_ids(spark):
    rows = [(0, None), (1, [None, -4, 64, 10**6, 65]), (2, [127])]
    decoded_df = bpe.decode(
        create_df(spark, "n int, token_ids array<int>", rows),
        tokenizer_path(TOKENIZER_FILES[1]),
    )
    assert [row.decoded for row in decoded_df.orderBy("n").collect()] == ["", "ab", "�"]


@pytest.mark.parametrize(
    ("step", "change", "complaint"),
    [
        ("model", {"dropout": 0.1}, "dropout"),
        ("pre_tokenizer", {"add_prefix_space": True}, "split"),
    ],
)
def test_rejects_unsupported_tokenizer_configs(
    spark, tmp_path, step, change, complaint
):
    spec = json.loads(read_tokenizer_json(TOKENIZER_FILES[1]))
    (tmp_path / "changed.json").write_text(
        json.dumps(spec | {step: spec[step] | change})
    )
    with pytest.raises(ValueError, match=complaint):
        bpe.encode(create_docs_df(spark, []), str(tmp_path / "changed.json"))


def test_round_trip_query_matches_library_on_sample_data(spark, sample_tables):
    expected = []
    for doc in read_table(spark, sample_tables, "documents").collect():
        ids, decoded = round_trip(TOKENIZER_FILES[0], doc.text)
        digests = (
            hashlib.sha256(x).hexdigest()
            for x in (np.array(ids, "<u4"), decoded.encode())
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert sorted(queries.token_round_trip(spark, sample_tables).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("keep_ids", [True, False])
def test_round_trip_to_digests_uses_single_python_worker(
    spark, sample_tables, keep_ids
):
    encoded_df = bpe.encode(
        read_table(spark, sample_tables, "documents"), tokenizer_path()
    )
    digests_df = bpe.decode_to_digests(encoded_df, tokenizer_path(), keep_ids=keep_ids)
    assert get_physical_plan(digests_df).count(") ArrowEvalPython") == 1
    assert ("token_ids" in digests_df.columns) == keep_ids
