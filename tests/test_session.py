"""Session helpers: the checkpoint folder, materialized tables and the broadcast
size check."""

from __future__ import annotations

from basketmine.session import (BROADCAST_BYTES_CONF, checkpoint_dir, materialize,
                                maybe_broadcast, scratch_path)


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = checkpoint_dir(spark)
    assert folder == spark.sparkContext.getCheckpointDir()
    assert scratch_path(spark, "x").startswith(folder.rstrip("/") + "/scratch/x-")
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_materialized_tables_cut_lineage(spark):
    df = spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count()
    saved = materialize(df)
    plan = saved._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan
    assert sorted(r["count"] for r in saved.collect()) == sorted(
        r["count"] for r in df.collect())


def test_broadcast_only_within_the_limit(spark):
    spark.conf.set(BROADCAST_BYTES_CONF, "50")
    try:
        big_plan = spark.range(1000).join(maybe_broadcast(spark.range(10)), "id")
        assert "ResolvedHint" not in big_plan._jdf.queryExecution().analyzed().toString()
        hinted = spark.range(1000).join(maybe_broadcast(spark.range(3)), "id")
        assert "broadcast" in hinted._jdf.queryExecution().analyzed().toString().lower()
    finally:
        spark.conf.unset(BROADCAST_BYTES_CONF)
