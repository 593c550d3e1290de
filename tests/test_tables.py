"""Helpers for broadcasts, shared folders and column checks."""

import pytest

from newsgrain.sources.tables import bounded_broadcast, new_run_folder, require_columns, shared_root


def test_broadcast_only_within_the_bound(spark):
    small = spark.range(3)
    assert bounded_broadcast(small, max_rows=10) is not small
    assert bounded_broadcast(small, max_rows=2) is small
    derived = small.groupBy("id").count()
    assert bounded_broadcast(derived, max_rows=2, bound_by=small) is derived


def test_shared_root_follows_the_session_setting(spark):
    root = shared_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
    first, second = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert first != second and first.startswith(root)


def test_require_columns_orders_and_rejects(spark):
    df = spark.createDataFrame([(1, 2)], "b int, a int")
    assert require_columns(df, ["a", "b"]).columns == ["a", "b"]
    with pytest.raises(ValueError):
        require_columns(df, ["a", "c"])
