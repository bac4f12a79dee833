"""Session-level helpers: where jobs keep their tables and checkpoints.

Jobs never invent a machine-local folder. Durable outputs and lineage cuts go under the shared folder the cluster
names in ``spark.checkpoint.dir`` (or the directory set with ``SparkContext.setCheckpointDir``), unless the caller
passes an explicit location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Raises when none is configured, because a job that silently fell back to a local temporary folder would lose
    its state when an executor or the driver host goes away.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "No shared checkpoint folder is configured: set spark.checkpoint.dir or call "
        "SparkContext.setCheckpointDir before running jobs that write tables or cut lineage."
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point the context at ``spark.checkpoint.dir`` when it has no folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def default_output_root(spark: SparkSession) -> str:
    """Folder under the shared checkpoint root where jobs publish tables when no location is given."""
    return f"{checkpoint_root(spark)}/quarry-tables"


def fresh_location(root: str, label: str) -> str:
    """A new, never-used folder name under ``root`` for one run's scratch output."""
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


# Settings for very large inputs: broadcast a join side only after adaptive execution has measured it, split
# skewed join partitions, and aim for shuffle partitions of a size executors handle comfortably.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
}


def apply_scale_settings(spark: SparkSession, shuffle_partitions: int | None = None) -> dict[str, str | None]:
    """Apply :data:`SCALE_SETTINGS` to this session (opt-in) and return the previous values.

    ``shuffle_partitions`` sets the initial shuffle width; adaptive execution coalesces it downward at run time.
    """
    settings = dict(SCALE_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    return previous
