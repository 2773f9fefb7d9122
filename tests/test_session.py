from unittest.mock import Mock

import pytest

from meterlake.session import get_shared_folder


def session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = (
        checkpoint_dir and f"{checkpoint_dir}/some-id"
    )
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared")
    assert get_shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session("yarn"))


def test_local_session_sets_default_checkpoint_dir():
    spark = session("local[2]")
    shared_dir = get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)
