"""Session settings and the shared working folder of a run."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings that keep shuffles adaptive and skew-aware, and what a task holds of a large table small; applied by ``configure``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A task that groups by ids keeps nearly every row of its part in memory, many times as large as in the file.
    "spark.sql.files.maxPartitionBytes": "16m",
    # The same holds for a task that takes over grouped rows: small parts are merged up to this size only.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the adaptive-execution settings the jobs are designed for."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints, intermediate tables and fitted stages.

    It must be on storage every executor can reach: the one that
    ``spark.checkpoint.dir`` names or, where that is unset, a folder below
    ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def lasting_folder(spark: SparkSession, data_dir: str) -> str:
    """The folder for what later sessions need again, such as models trained on a data folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    path = os.path.abspath(data_dir)
    return f"{base.rstrip('/')}/riskloom-models/{os.path.basename(path)}-{hashlib.sha256(path.encode()).hexdigest()[:12]}"


_RUN_ID = uuid.uuid4().hex[:12]
_WORKSPACES: dict[tuple[str, str], "Workspace"] = {}


class Workspace:
    """Per-run folder for the tables and models the jobs chain through.

    One workspace exists per Spark application and data folder. Its root is a
    fresh folder below the shared checkpoint folder, so every path it hands out
    was made by this run; ``done`` remembers which steps already wrote output.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        slug = os.path.basename(os.path.normpath(data_dir)) or "data"
        self.root = root or f"{shared_folder(spark)}/riskloom-{_RUN_ID}/{slug}-{uuid.uuid4().hex[:6]}"
        self.done: dict[str, object] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
        ws = _WORKSPACES.get(key)
        if ws is None:
            ws = cls(spark, data_dir)
            _WORKSPACES[key] = ws
        return ws

    @classmethod
    def renew(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """Start over in a new folder, so that every step reads the data as it is now."""
        _WORKSPACES.pop((spark.sparkContext.applicationId, os.path.abspath(data_dir)), None)
        return cls.of(spark, data_dir)

    @classmethod
    def restore(cls, spark: SparkSession, data_dir: str, workspace: "Workspace") -> None:
        """Go on with an earlier workspace of the folder."""
        _WORKSPACES[(spark.sparkContext.applicationId, os.path.abspath(data_dir))] = workspace

    def once(self, step: str, build):
        """Run ``build()`` the first time ``step`` is asked for; reuse its result after."""
        if step not in self.done:
            self.done[step] = build()
        return self.done[step]
