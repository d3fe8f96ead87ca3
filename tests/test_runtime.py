import re
import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest

from tabkiln.queries.tables import INCOMING, PAYMENTS
from tabkiln.runtime import (
    cached,
    run_concurrently,
    get_checkpoint_dir,
    ensure_parallelism,
)


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_configured_checkpoint_dir():
    configured_session = make_session("yarn", "hdfs:///scratch/")
    assert get_checkpoint_dir(configured_session) == "hdfs:///scratch"
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///scratch/"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_session("yarn", None))


def test_cached_only_unpersists_dataframes_it_persisted(spark):
    uncached_df = spark.range(3)
    persisted_df = spark.range(4).persist()
    with cached(uncached_df), cached(persisted_df):
        assert uncached_df.storageLevel.useMemory
    assert (
        persisted_df.storageLevel.useMemory and not uncached_df.storageLevel.useMemory
    )
    persisted_df.unpersist()


def test_scan_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(0, 1000, 1, 2 * spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark.range(5).count, lambda: 1 / 0)


@pytest.mark.slow
def test_readme_example_runs(small, tmp_path):
    example = re.search(
        r"```python\n(.*?)```",
        (Path(__file__).parents[1] / "README.md").read_text(),
        re.DOTALL,
    )[1]
    shutil.copy(small.folder / f"{PAYMENTS}.parquet", tmp_path / "payments.parquet")
    shutil.copy(small.folder / f"{INCOMING}.parquet", tmp_path / "incoming.parquet")
    namespace = {}
    exec(
        re.sub(r'"(\w+\.parquet|fraud-model)"', rf'"{tmp_path}/\1"', example), namespace
    )
    assert namespace["reasons"].count() == 3 * namespace["predictions"].count() > 0
