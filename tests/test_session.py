"""Tests for the shared staging directory and temporary Spark config overrides."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from stacktide.session import CHECKPOINT_SETTING, overridden, get_staging_dir, staging
from stacktide.sources.paths import own_folder


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_cluster_uses_configured_staging_dir():
    assert (
        get_staging_dir(
            make_mock_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_staging_dir_raises(master):
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_staging_dir(make_mock_session(master, {}))


def test_local_session_defaults_to_temp_dir():
    spark = make_mock_session("local[2]", {})
    staging_dir = get_staging_dir(spark)
    assert Path(staging_dir).is_dir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(staging_dir)


def test_overridden_config_is_restored_after_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), overridden(
        spark, {"spark.sql.shuffle.partitions": "1", "new.key": "x"}
    ):
        assert spark.conf.get("new.key") == "x"
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_staging_cleans_up_only_its_own_tables(spark, tmp_path):
    (tmp_path / "other").mkdir()
    get_staging_dir(spark)
    overrides = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        CHECKPOINT_SETTING: str(tmp_path),
    }
    with overridden(spark, overrides), staging(spark, "trial") as stage:
        assert stage(spark.range(3)).count() == 3 and any(
            tmp_path.glob("trial-*/0/part-*")
        )
    with pytest.raises(FileExistsError), own_folder(spark, str(tmp_path / "other")):
        pass
    assert [path.name for path in tmp_path.iterdir()] == ["other"]
