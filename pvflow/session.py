"""Session defaults and shared scratch locations.

All hour and day labels are UTC, so every job pins the session time zone.
Jobs that need durable scratch space (streaming checkpoints, snapshots,
lineage cuts) place it under the folder the cluster names in
``spark.checkpoint.dir``; only a local session without that setting gets a
fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "pvflow", master: str | None = None, metastore: str | None = None,
                  **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs expect.

    With ``metastore``, table names outlive the session: they are kept in a
    Hive metastore, either the one at this address (``thrift://...``) or one
    embedded in the session that stores its data in this folder.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if metastore:
        defaults["spark.sql.catalogImplementation"] = "hive"
        if metastore.startswith("thrift://"):
            defaults["spark.hadoop.hive.metastore.uris"] = metastore
        else:
            defaults["spark.hadoop.javax.jdo.option.ConnectionURL"] = f"jdbc:derby:;databaseName={metastore};create=true"
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Hour and day labels are defined in UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return spark.conf.get("spark.master", "").startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``.  A local session without the setting
    gets a new private folder, which is then recorded in the session so later
    jobs reuse it.  A cluster session without it is an error: a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a shared folder for checkpoints")
        root = tempfile.mkdtemp(prefix="pvflow-")
        try:
            spark.conf.set(_CHECKPOINT_KEY, root)
        except Exception:
            pass
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_path(base_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
