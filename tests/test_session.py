"""Storage locations come from the session's settings."""

from __future__ import annotations

from tracelens.session import checkpoint_root, fresh_dir, output_root


def test_locations_follow_the_session(spark):
    root = checkpoint_root(spark)
    assert "checkpoints" in root
    assert output_root(spark) == spark.conf.get("tracelens.output.dir").rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(output_root(spark) + "/job/run-")
