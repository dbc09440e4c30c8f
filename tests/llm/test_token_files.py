"""Test VByte encoding against hand-computed bytes, and lossless token file round trips."""

import json
import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from hourahead.llm import queries
from hourahead.llm.kernels import vbyte
from hourahead.llm.tables import read_table, tokenizer_path
from hourahead.llm.token_files import MANIFEST, read_token_files, write_token_files
from tests.llm.support import sort_rows, add_conflicting_columns
from tests.support.tables import create_df

TOKENS_SCHEMA = "doc_id bigint, token_ids array<int>"


def test_vbyte_encoding_matches_known_bytes():
    control, data = vbyte.encode(np.array([0xFF, 0x0100, 0x030201, 0x04030201]))
    assert control.tolist() == [0b11_10_01_00]
    assert data.tobytes().hex(" ") == "ff 00 01 01 02 03 01 02 03 04"


@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * 4)))
def test_vbyte_round_trip(groups):
    values = np.array(groups, np.uint32).ravel()
    assert vbyte.decode(*vbyte.encode(values)).tolist() == values.tolist()


@pytest.mark.parametrize("end_id", [None, 2])
def test_edge_case_rows_round_trip_in_order_across_partitions_files_and_blocks(
    spark, tmp_path, end_id
):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (i, rng.choices(range(999), k=i % 11)) for i in rng.sample(range(-50, 350), 400)
    ]
    rows += [
        (None, [1]),
        (None, None),
        (7, [10, 13]),
        (7, [10, 13]),
        (2**62, list(range(70_000))),
    ]
    docs = add_conflicting_columns(
        create_df(session, TOKENS_SCHEMA, rows).repartition(3), "start", "part"
    )
    write_token_files(
        docs, str(tmp_path / "out"), end_id, block_tokens=50, blocks_per_file=2
    )

    actual = read_token_files(spark, str(tmp_path / "out")).collect()
    expected = [(doc_id, (ids or []) + [end_id] * bool(end_id)) for doc_id, ids in rows]
    assert sort_rows((row.doc_id, row.token_ids) for row in actual) == sort_rows(
        expected
    )
    actual.sort(
        key=lambda row: (
            row.doc_id is not None,
            row.doc_id or 0,
            row.start,
            row.token_ids,
        )
    )
    expected_offsets = accumulate(
        (len(row.token_ids) for row in actual[:-1]), initial=0
    )
    assert [row.start for row in actual] == list(expected_offsets)

    files = sorted((tmp_path / "out").glob("part-*"))
    header_positions = [
        np.fromfile(file, "<u8", count=2, offset=8).tolist() for file in files
    ]
    assert len(files) > 16 and header_positions == sorted(header_positions)


def test_frequent_ids_use_one_byte_and_corruption_is_detected(spark, tmp_path):
    output_dir = tmp_path / "out"
    docs = create_df(spark, TOKENS_SCHEMA, [(1, [9, 4] + [1_000_000] * 9_998)])
    write_token_files(docs, str(output_dir))
    assert json.loads((output_dir / MANIFEST).read_text())["id_of_rank"] == [
        1_000_000,
        4,
        9,
    ]
    (file,) = output_dir.glob("part-*")
    assert 12_500 < file.stat().st_size < 12_600

    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(output_dir))
    # Delete the .crc sidecar so the deliberate corruption bypasses the filesystem's own checksum.
    (output_dir / f".{file.name}.crc").unlink()
    file.write_bytes(file.read_bytes()[:-100] + b"\x01" + file.read_bytes()[-99:])
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(output_dir)).collect()


def test_handles_empty_input_and_rejects_invalid_ids_and_missing_directory(
    spark, tmp_path
):
    write_token_files(
        create_df(spark, TOKENS_SCHEMA, []), str(tmp_path / "empty"), end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "empty")).collect() == []
    with pytest.raises(ValueError, match="token ids"):
        write_token_files(
            create_df(spark, TOKENS_SCHEMA, [(1, [3, None, -1])]), str(tmp_path / "bad")
        )
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path / "bad"))


def test_query_matches_reference_tokenizer_on_sample_data(spark, sample_tables):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path().removeprefix("file://"))
    expected, offset = [], 0
    for doc in (
        read_table(spark, sample_tables, "documents").orderBy("doc_id").collect()
    ):
        ids = [*reference_tokenizer.encode(doc.text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc.doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
    assert sorted(queries.token_file_index(spark, sample_tables).collect()) == expected
