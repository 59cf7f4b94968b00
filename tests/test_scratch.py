from pathlib import Path
from types import SimpleNamespace

import pytest

from orderloom import scratch
from orderloom.concurrency import map_concurrently


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_short_lived_scratch_deletes_only_tables_created_in_scope(spark):
    retained_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch(spark):
        temp_files = scratch.materialize(spark.range(3)).inputFiles()
    assert temp_files and not any(
        Path(path.removeprefix("file://")).exists() for path in temp_files
    )
    assert retained_df.count() == 3


def test_map_concurrently_waits_for_all_actions_before_raising(spark):
    completed_counts = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark,
            lambda n: completed_counts.append(spark.range(6 // n).count()),
            [0, 1, 2],
        )
    assert sorted(completed_counts) == [3, 6]
