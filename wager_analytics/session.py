"""Session settings the jobs rely on, and the shared working folder.

All wagering times are UTC, so calendar dates (``bet_date``, weeks, months) must be
derived in UTC whatever zone the cluster defaults to.  Jobs that persist state
(stream checkpoints, quarantine and quality folders, published copies, lineage cuts)
write under the folder in ``spark.checkpoint.dir``, which driver and executors share.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes: UTC session time, adaptive execution, JSON
    objects that may repeat a key (the last value counts), and Python workers that find
    this package where the driver has it."""
    conf = spark.conf
    if conf.get("spark.sql.session.timeZone", None) != "UTC":
        conf.set("spark.sql.session.timeZone", "UTC")
    if conf.get("spark.sql.adaptive.enabled", "true") != "true":
        conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_PARENT)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without that setting it is a new folder under the user's home on Hadoop's default file
    system, which all executors reach.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            files = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration())
            configured = f"{files.getHomeDirectory()}/.wager-analytics/{uuid.uuid4().hex}"
        sc.setCheckpointDir(configured)
    # Spark adds a folder for each application; everything stays in it.
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{purpose}/{uuid.uuid4().hex}"
