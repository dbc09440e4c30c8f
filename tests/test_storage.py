"""Tests for resumable output and checkpoint storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hourahead.plans.prepare import LabelledHours
from hourahead.storage import files, scratch
from hourahead.storage.output import OutputFolder


def test_table_is_reused_only_when_resuming_with_success_marker(spark, tmp_path):
    fresh_output, resumed_output = (
        OutputFolder(spark, str(tmp_path), resume) for resume in (False, True)
    )
    (tmp_path / "notes.txt").write_text("not ours")
    fresh_output.table("t", lambda: spark.range(1))
    assert fresh_output.table("t", lambda: spark.range(2)).count() == 2
    assert resumed_output.table("t", lambda: spark.range(3)).count() == 2
    (tmp_path / "t" / "_SUCCESS").unlink()
    assert resumed_output.table("t", lambda: spark.range(4)).count() == 4
    assert (tmp_path / "notes.txt").exists()


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.OwnedFolder(spark, str(tmp_path))


def test_scratch_space_uses_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.new_run_folder(spark, "job").startswith(f"{checkpoint_dir}/job-")
    assert scratch.checkpoint(spark.range(3)).count() == 3
    assert list(Path(checkpoint_dir).glob("*/rdd-*"))


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(scratch.get_shared_folder(make_fake_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session("yarn"))


def test_labelled_hours_checkpoint_is_smaller_than_uncompressed_rows(spark):
    def list_checkpoint_files():
        return {
            path
            for path in Path(scratch.get_shared_folder(spark)).rglob("*")
            if path.is_file()
        }

    feature_exprs = (f"double(nullif(id % {n}, 1)) as x_{n}" for n in range(2, 22))
    df = spark.range(20_000).selectExpr("id", *feature_exprs)
    existing_files = list_checkpoint_files()
    checkpointed_df = LabelledHours(df, []).checkpoint().rows
    assert (
        0
        < sum(path.stat().st_size for path in list_checkpoint_files() - existing_files)
        < 20_000 * 21 * 2
    )
    assert checkpointed_df.orderBy("id").collect() == df.collect()


def test_checkpointed_measures_are_smaller_than_default_parquet(spark, tmp_path):
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "round(5000 * sin(id), 1) as demand_mw"
    )
    df.write.parquet(str(tmp_path / "plain"))
    (baseline_file,) = (tmp_path / "plain").glob("*.parquet")
    (checkpoint_uri,) = scratch.checkpoint_columns(df).inputFiles()
    assert (
        Path(urlparse(checkpoint_uri).path).stat().st_size
        < 0.95 * baseline_file.stat().st_size
    )
