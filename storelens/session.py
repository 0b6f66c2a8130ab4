"""Spark session helpers and the shared work folder used for written tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app: str = "storelens") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UTC, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage. When it is unset and
    Spark runs in local mode (tests, laptops) a fresh folder is created and set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running storelens jobs")
    folder = tempfile.mkdtemp(prefix="storelens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for the tables a job writes from one input folder.

    The same job over the same input (and library version) always maps to the
    same folder, so reruns and restarts find their earlier output; a different
    input gets its own folder.
    """
    root = checkpoint_root(spark).rstrip("/")
    base = root.rsplit("/", 1)[0] if _is_rdd_subfolder(root) else root
    # An address with a scheme (s3a://, hdfs://) names the same folder from anywhere.
    place = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    # Saved models, indexes and stream state belong to one library version.
    from storelens import __version__
    return f"{base}/storelens-work/{__version__}/{job}/{tag}"


def _is_rdd_subfolder(path: str) -> bool:
    # setCheckpointDir appends a random UUID subfolder; keep job output beside it.
    last = path.rsplit("/", 1)[-1]
    return len(last) == 36 and last.count("-") == 4
