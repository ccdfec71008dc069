"""Tests for snapshot publishing and temporary table storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from shelfgauge.concurrency import run_concurrently
from shelfgauge.sources.scratch import (
    materialize,
    materialize_step,
    get_checkpoint_dir,
    temporary_tables,
)
from shelfgauge.sources.snapshots import Snapshot, publishing, revising
from tests.helpers import assert_same_rows


def test_failed_write_publishes_no_tables(spark, output):
    with publishing(spark, output, "job") as draft:
        draft.write("numbers", spark.range(3))
    with (
        pytest.raises(PySparkException, match="on purpose"),
        publishing(spark, output, "job") as draft,
    ):
        draft.write("numbers", spark.range(5))
        draft.write(
            "broken",
            spark.range(1).selectExpr("string(raise_error('on purpose')) AS x"),
        )
    latest = Snapshot.latest(spark, output)
    assert (latest.version, list(latest.tables), latest.read("numbers").count()) == (
        1,
        ["numbers"],
        3,
    )
    assert len(list(Path(output).glob("*/v0*"))) == 1


def test_old_snapshots_stay_readable_and_unused_folders_are_listed(spark, output):
    snapshots = []
    for size in range(1, 6):
        with publishing(spark, output, "job") as draft:
            draft.write(
                "numbers" if size > 1 else "dropped", spark.range(size, numPartitions=1)
            )
        snapshots.append(Snapshot.latest(spark, output))
    assert [snapshot.version for snapshot in snapshots] == [1, 2, 3, 4, 5]
    assert [snapshot.read("numbers").count() for snapshot in snapshots[1:]] == [
        2,
        3,
        4,
        5,
    ]
    replaced_paths = snapshots[0].paths("dropped") + snapshots[1].paths("numbers")
    assert snapshots[2].unused_folders() == replaced_paths


def test_second_writer_fails_on_version_conflict(spark, output):
    base = Snapshot.latest(spark, output)
    with revising(base, "job") as draft:
        draft.write("numbers", spark.range(1))
    with pytest.raises(FileExistsError), revising(base, "job") as draft:
        draft.write("numbers", spark.range(2))
    assert Snapshot.latest(spark, output).read("numbers").count() == 1


def test_job_cannot_overwrite_tables_owned_by_another_job(spark, output):
    with publishing(spark, output, "warehouse") as draft:
        draft.write("numbers", spark.range(1))
    with (
        pytest.raises(ValueError, match="belongs to warehouse"),
        publishing(spark, output, "job"),
    ):
        pass
    assert list(Snapshot.latest(spark, output).tables) == ["numbers"]


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, output):
    texts = [
        "a\r\nb",
        "\r",
        "\n",
        " x ",
        '"',
        '\\"',
        "a\\",
        "#c",
        "\0",
        "\ufeffx",
        "\x85",
        "NA",
        None,
    ]
    df = spark.createDataFrame(
        [(text, 1, text) for text in texts], "a STRING, no INT, b STRING"
    )
    with publishing(spark, output, "job") as draft:
        draft.write("texts", df, file_format="csv")
    assert_same_rows(Snapshot.latest(spark, output).read("texts"), df)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_cleanup_deletes_only_temporary_tables_created_in_scope(spark):
    def materialize_file(**options):
        (file,) = materialize(
            spark.range(3, numPartitions=1), "numbers", **options
        ).inputFiles()
        return Path.from_uri(file)

    existing = materialize_file()
    with temporary_tables():
        temporary = [materialize_file(), *run_concurrently(spark, materialize_file)]
        persistent = materialize_file(lasting=True)
    assert [file.exists() for file in (existing, persistent, *temporary)] == [
        True,
        True,
        False,
        False,
    ]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_materialize_step_deletes_intermediates_and_keeps_result_until_scope_exit(
    spark,
):
    def list_step_tables():
        return {
            path.name.split("-")[1]
            for path in Path(get_checkpoint_dir(spark)).glob("*/step-*")
        }

    def step():
        return materialize(spark.range(3), "step-inner").where("id > 0")

    with temporary_tables():
        assert materialize_step(step, "step-result").count() == 2
        assert list_step_tables() == {"result"}
    assert not list_step_tables()
