"""Session helpers: work folders under the checkpoint folder."""

from __future__ import annotations

from inkframe.session import checkpoint_root, materialize, new_workspace


def test_workspaces_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_workspace(spark, "job"), new_workspace(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    df = materialize(spark.range(10))
    assert df.count() == 10
