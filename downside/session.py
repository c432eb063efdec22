"""Session helpers: a tuned local session and the shared storage folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "spark.downside.store"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "downside") -> SparkSession:
    """A single-machine session for tests and small runs.

    Adaptive execution is on so shuffle partitions coalesce and skewed joins
    split at run time; the web UI is off.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (the folder itself, not
    the per-application subfolder Spark makes inside it, so that stored
    layers outlive the application).  Only a local session with none set
    gets a fresh folder of its own; a cluster session without one is an
    error, since a machine-local folder would not survive the loss of an
    executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="downside-ckpt-"))
    return sc.getCheckpointDir()


def store_root(spark: SparkSession) -> str:
    """Root folder of the stored layers.

    ``spark.downside.store`` names it; otherwise the layers live in a
    ``layers`` folder beside the checkpoints, which is shared by definition.
    """
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/downside-layers"


_SHIPPED_CONF = "spark.downside.libraryShipped"


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of ``spark``.

    Python UDFs are pickled by reference to their module, so workers must be
    able to import the package.  A deployment that ships it already (for
    instance with ``--py-files``) is left alone; otherwise the package is
    zipped once per application and added with ``addPyFile``, which copies
    it to every executor, present and future.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.getConf().get(_SHIPPED_CONF, None) == "true" or spark.conf.get(_SHIPPED_CONF, None) == "true":
        return
    py_files = sc.getConf().get("spark.submit.pyFiles", "") or ""
    if "downside" in py_files:
        spark.conf.set(_SHIPPED_CONF, "true")
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="downside-lib-")
    archive = os.path.join(out_dir, "downside.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
