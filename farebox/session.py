"""Spark session and shared work folders."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs rely on. Shuffle partition counts are left to AQE, which
# coalesces small stages and splits skewed joins at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Broadcast only on measured sizes: no broadcast from plan estimates, but
    # adaptive execution may broadcast a side whose shuffle output it has
    # measured below the bound. Lookups are broadcast explicitly after a count.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Shuffles start with many partitions and small ones are merged: an aggregate's are never split later.
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


# Target bytes per shuffle partition and per scan split.
PARTITION_BYTES = 256 * 1024 * 1024


def sized_conf(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Shuffle and scan settings for a job reading ``input_bytes``.

    The initial shuffle partition count is the input size over the target
    partition size, so the largest stages fit executor memory; adaptive
    execution then coalesces partitions that come out small. Scan splits use
    the same target.
    """
    partitions = max(int(DEFAULT_CONF["spark.sql.shuffle.partitions"]), -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def build_session(app_name: str = "farebox", master: str | None = None,
                  conf: dict[str, str] | None = None, input_bytes: int | None = None) -> SparkSession:
    """A session with the settings above; ``conf`` entries win.

    Pass ``input_bytes`` (the size of the tables a job reads) to size the
    shuffle partitions for it; see :func:`sized_conf`.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    sizing = sized_conf(input_bytes) if input_bytes else {}
    for key, value in {**DEFAULT_CONF, **sizing, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or a folder already set on the
    context). In local mode with neither set, a local folder is created and
    set; on a cluster an unset folder is an error, since a machine-local
    folder would not be seen by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="farebox-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/farebox/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``farebox`` importable in executor Python workers, once per application.

    Jobs that run Python in tasks import this package there. The driver zips it
    into a temporary folder of its own and ``addPyFile`` sends the archive to
    every executor, so no folder has to be shared.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="farebox-package-")) / "farebox.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package_dir.rglob("*.py")):
            out.write(source, source.relative_to(package_dir.parent))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)
