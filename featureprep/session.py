"""Session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the package relies on: UTC wall time for timestamp
# arithmetic, adaptive execution for shuffle sizing and skewed joins, and Arrow
# for the Python kernels.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints cut lineage for row indexes; let Spark delete them once
    # nothing refers to them, so long-running streams do not pile them up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "featureprep",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    context).  Only a local-mode session may fall back to a private temporary
    folder, because there every task runs on the same machine.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share")
        configured = tempfile.mkdtemp(prefix="featureprep-ckpt-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder.

    Jobs that must write intermediate tables, stream checkpoints or demo
    outputs use it so that every executor sees the same files.
    """
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/featureprep-work/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ensure_package(spark: SparkSession) -> None:
    """Make ``featureprep`` importable in Python workers.

    Jobs with Python kernels (Arrow lookups, the record codec, model math)
    need the package on every executor.  It is zipped once per application
    and shipped with ``addPyFile``, so no shared install is required.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out_dir = tempfile.mkdtemp(prefix="featureprep-pkg-")
    archive = os.path.join(out_dir, "featureprep.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def planned_partitions(df) -> int:
    """The number of partitions of ``df``, without running any of it.

    Spark only knows the partitions behind a shuffle after running it, so the
    configured number counts there.
    """
    if df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.rdd.getNumPartitions()


def spread(df, *keys: str):
    """Spread rows over the cluster before heavy per-row work.

    A table stored as a few large files may arrive in fewer partitions than
    the cluster has cores; then rows are hash-partitioned (on ``keys``, or on
    a hash of the whole row) into ``defaultParallelism`` partitions, which is
    deterministic under task retries.  Inputs already split at least that
    wide pass through untouched, so large tables pay no extra shuffle.
    """
    from pyspark.sql import functions as F

    target = df.sparkSession.sparkContext.defaultParallelism
    if planned_partitions(df) >= target:
        return df
    if keys:
        return df.repartition(target, *keys)
    return df.repartition(target, F.xxhash64(*[F.col(c) for c in df.columns]))
