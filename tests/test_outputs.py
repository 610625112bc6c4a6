from pathlib import Path
from types import SimpleNamespace

import pytest

from reelwright.operators.checks import DataCheckError, require_unique
from reelwright.outputs import OutputStore
from reelwright.storage import (
    StoragePath,
    ScratchDir,
    checkpoint,
    get_shared_dir,
    stored,
)


def test_rerun_replaces_table_without_deleting_previous_version(spark, tmp_path):
    outputs = OutputStore(spark, tmp_path)
    previous_df = outputs.write_table("ids", spark.range(3))
    outputs.write_table("ids", spark.range(5))
    assert OutputStore(spark, tmp_path).read_table("ids").count() == 5
    assert previous_df.count() == 3


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    outputs = OutputStore(spark, tmp_path)
    outputs.write_table("ids", spark.range(3))

    def write_then_fail(path):
        spark.range(5).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        outputs.publish("ids", write_then_fail)
    assert outputs.read_table("ids").count() == 3
    outputs.write_table("ids", spark.range(7))
    assert outputs.read_table("ids").count() == 7


def test_table_is_not_published_when_validation_fails(spark, tmp_path):
    outputs = OutputStore(spark, tmp_path)
    with pytest.raises(DataCheckError):
        outputs.write_table(
            "ids",
            spark.range(2).union(spark.range(1)),
            check=lambda df: require_unique(df, "id"),
        )
    assert not outputs.has("ids")
    with pytest.raises(FileNotFoundError):
        outputs.read_table("ids")


def test_special_partition_values_round_trip(spark, tmp_path):
    values = [("",), ("007",), ("a/b=c",), ("tést 1+%",), (None,)]
    written_df = OutputStore(spark, tmp_path).write_table(
        "rows", spark.createDataFrame(values, "split string"), per="split"
    )
    assert set(written_df.collect()) == set(values)


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    configured_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(OutputStore(spark).folder.path).parent == configured_dir
    assert checkpoint(spark.range(3)).count() == 3
    assert str(configured_dir) in spark.sparkContext.getCheckpointDir()


def test_new_session_can_override_checkpoint_dir(spark, tmp_path):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    new_session.conf.set("spark.checkpoint.dir", f"{tmp_path}/")
    for _ in range(2):
        checkpoint(new_session.range(3))
    (checkpoint_dir,) = tmp_path.iterdir()
    assert len(list(checkpoint_dir.glob("rdd-*"))) > 0


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_cleanup_deletes_temp_tables_and_keeps_stored_tables(spark):
    with ScratchDir(spark) as scratch:
        temp_df = scratch.store(spark.range(3))
        stored_df, [temp_file, *_] = stored(temp_df), temp_df.inputFiles()
    assert not StoragePath(spark, temp_file).exists()
    assert stored_df.count() == 3
