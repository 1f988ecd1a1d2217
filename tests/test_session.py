"""Tests for the checkpoint directory, bounded collects and Spark config overrides."""

from unittest.mock import Mock

import pytest

from barwright.session import collect_bounded, overridden, get_shared_folder


def create_stub_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = create_stub_session("yarn", "hdfs:///shared/")
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises_instead_of_using_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(create_stub_session("yarn", None))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_config_is_restored_only_after_last_overlapping_override_exits(spark):
    key = "spark.sql.shuffle.partitions"
    original_value, (first_override, second_override) = spark.conf.get(key), (
        overridden(spark, {key: "77"}) for _ in "ab"
    )
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert spark.conf.get(key) == "77"
    assert spark.conf.get(key) == original_value
