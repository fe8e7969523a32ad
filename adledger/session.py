"""Session settings the jobs rely on, and where jobs keep what they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results:
# - all dates and hours in the reports are UTC;
# - a JSON object with a repeated key keeps its last value, as JSON decoders
#   conventionally do, instead of failing the whole payload.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings for scale: adaptive execution re-plans joins from runtime sizes,
# splits skewed partitions and coalesces small ones.  Joins are broadcast
# only on measured shuffle sizes (the adaptive threshold), never on plan-time
# estimates; larger sides fall back to sort-merge joins.
SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need; safe to call repeatedly."""
    for key, value in {**REQUIRED_CONF, **SCALE_CONF}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "adledger", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the required settings.

    Without ``master`` the one given by spark-submit is used (local[*] when
    there is none).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**REQUIRED_CONF, **SCALE_CONF, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the cluster's ``spark.checkpoint.dir``.  Only when it is unset is one
    derived from the warehouse folder (which on a cluster is shared storage)
    and, where the session allows, registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_adledger_checkpoints"
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/adledger/{job}/{uuid.uuid4().hex}"
