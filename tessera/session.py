"""Session helpers: recommended settings and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the warehouse jobs: adaptive execution re-plans
# joins from runtime sizes, splits skewed join partitions and coalesces small
# shuffle partitions; the session time zone is pinned so that dates never
# shift between machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Folder for intermediate tables that cut lineage.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used
    as it is.  Only a local-mode session without that setting gets a fresh
    folder of its own, since a machine-local folder would be wrong on a
    cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a shared folder is needed to "
            "store intermediate tables on a cluster")
    root = tempfile.mkdtemp(prefix="tessera-scratch-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path under the scratch root that no other run uses."""
    return f"{scratch_root(spark)}/tessera/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the scratch folder and read it back.

    This cuts the lineage so that later passes see exactly the same rows even
    when the plan has non-deterministic parts (sampled range bounds, shuffle
    order), and a lost executor never forces a recomputation from the
    sources.
    """
    path = new_scratch_path(df.sparkSession, label)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
