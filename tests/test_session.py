"""Test session helpers: the shared checkpoint directory, caching, and concurrent steps."""

from __future__ import annotations

from contextlib import ExitStack
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from quoteloom.session import cached, materialize, run_concurrently, get_shared_folder
from quoteloom.sources.database import Database


def mock_unconfigured_session(master: str) -> Mock:
    session = Mock()
    session.sparkContext.master = master
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    return session


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cached_coalesces_small_df_then_unpersists_and_restores_conf(spark):
    original_conf = spark.conf.getAll
    with cached(spark.range(100).groupBy(F.col("id") % 10).count()) as counts_df:
        assert len(counts_df.select(F.spark_partition_id()).distinct().collect()) == 1
    assert not counts_df.is_cached and spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir_and_jdbc_url(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_unconfigured_session(master))
    with pytest.raises(ValueError, match="spark.quoteloom.jdbc.url"):
        ExitStack().enter_context(Database.embedded(mock_unconfigured_session(master)))


def test_run_concurrently_completes_other_steps_on_failure(spark):
    successful_step = Mock()
    failing_step = Mock(side_effect=KeyError)
    with pytest.raises(KeyError):
        run_concurrently(spark, failing_step, successful_step)
    with pytest.raises(ExceptionGroup, match="2 of 3"):
        run_concurrently(spark, failing_step, failing_step, successful_step)
    assert successful_step.call_count == 2
