"""Session defaults and shared working locations.

Operators never create or stop a session.  Jobs that write intermediate or
result tables put them under a run folder inside the cluster's shared
checkpoint directory (``spark.checkpoint.dir``), so the files survive the loss
of any executor.  A session that names none uses its warehouse folder, which a
cluster must likewise keep on storage that all executors share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job session should carry; applied by ``builder_defaults``.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def builder_defaults(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the package's default settings to a session builder."""
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, or a folder in its warehouse if unset."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/geonest-checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder for one run of one job, in the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/geonest-runs/{label}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, prefix: str) -> str:
    """A new catalog database name, unique to this run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
