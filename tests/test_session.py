"""Session helpers: shuffle sizing and the shared work folder."""

from __future__ import annotations

from farebox.session import checkpoint_root, run_folder, sized_conf


def test_sized_conf_grows_with_input():
    small, big = sized_conf(10 * 2 ** 20), sized_conf(100 * 2 ** 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 2000
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2 ** 40 // (256 * 2 ** 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 2 ** 20)


def test_run_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "lake"), run_folder(spark, "lake")
    assert a != b and a.startswith(root) and b.startswith(root)
