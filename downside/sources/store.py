"""Stored layers: replace a table atomically, read the current version back.

A layer ``name`` under ``root`` is a set of Parquet versions
``root/name/v=<version>`` plus a one-line pointer file ``root/name/_CURRENT``
naming the version readers see.  A replacement writes a whole new version and
only then moves the pointer with a file-system rename, so a job stopped
part-way never leaves a half-written layer visible, and readers keep seeing
the previous version until the new one is complete.  A table that grows may
consist of several versions, joined by commas in the pointer: an addition writes
its own rows only and becomes visible as a whole.  Versions are never
deleted here; retention is left to whoever owns the folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTER = "_CURRENT"

COMPRESSION = "zstd"
"""Codec of stored tables: an eighth smaller than Parquet's default for price features, and no slower to write."""

DEFINITIONS = 2
"""Number of the rules that stored tables are computed by.  Raised when one changes, so that results of the old rule are not served."""

# Session setting that names the store whose tables are readable in SQL by name.
VIEWS_CONF = "spark.downside.views"


class LayerStore:
    """Versioned Parquet layers under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- paths -------------------------------------------------------------
    def layer_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version_dir(self, name: str, version: str) -> str:
        return f"{self.layer_dir(name)}/v={version}"

    # -- pointer -----------------------------------------------------------
    def current_version(self, name: str) -> str | None:
        path = self._Path(f"{self.layer_dir(name)}/{POINTER}")
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            line = reader.readLine()
        finally:
            stream.close()
        return line.strip() if line else None

    def _set_pointer(self, name: str, version: str) -> None:
        layer = self.layer_dir(name)
        tmp = self._Path(f"{layer}/.{POINTER}-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(version.encode("utf-8")))
        finally:
            out.close()
        final = self._Path(f"{layer}/{POINTER}")
        # rename does not replace an existing file on every file system; the
        # FileContext API does, atomically, where the file system supports it.
        jvm = self.spark.sparkContext._jvm
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            tmp.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration()
        )
        overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        gateway = self.spark.sparkContext._gateway
        opts = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        opts[0] = overwrite
        fc.rename(tmp, final, opts)

    def is_complete(self, name: str, version: str) -> bool:
        folders = [self.version_dir(name, part) for part in version.split(",")]
        return all(self._fs.exists(self._Path(f"{folder}/_SUCCESS")) for folder in folders)

    # -- write and read ----------------------------------------------------
    def replace(
        self,
        df: DataFrame,
        name: str,
        version: str | None = None,
        partition_by: tuple[str, ...] = (),
        allow_empty: bool = True,
    ) -> str:
        """Write ``df`` as a new version of ``name`` and make it current.

        With ``allow_empty=False`` an empty result leaves the current version
        in place and raises, so a failed upstream load cannot wipe a table.
        Returns the version written.
        """
        version = version or uuid.uuid4().hex
        target = self.version_dir(name, version)
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        if not allow_empty and self.spark.read.schema(df.schema).parquet(target).count() == 0:
            # Counting written Parquet files reads only their footers.  The
            # new version stays unreferenced, so the current one is kept.
            raise ValueError(f"refusing to replace layer {name!r} with an empty result")
        self._set_pointer(name, version)
        if self.spark.conf.get(VIEWS_CONF, "") == self.root:
            self.read(name).createOrReplaceTempView(name)
        return version

    def add(self, df: DataFrame, name: str, version: str) -> None:
        """Add the rows of ``df`` to ``name`` as a version of their own; earlier rows stay where they are."""
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(self.version_dir(name, version))
        current = self.current_version(name)
        self._set_pointer(name, f"{current},{version}" if current else version)

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"layer {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(*[self.version_dir(name, part) for part in version.split(",")])

    def name_tables(self, names: Iterable[str]) -> None:
        """Make tables readable in SQL by their names, in this session.

        From now on each table that this store replaces also moves its name to
        the new version, until another store's tables are named.
        """
        self.spark.conf.set(VIEWS_CONF, self.root)
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def done_for(self, name: str, digest: str) -> bool:
        """Whether the current version of ``name`` was written, completely, for input ``digest``."""
        cur = self.current_version(name)
        return cur is not None and cur.startswith(digest + ".") and self.is_complete(name, cur)

    def replace_once(self, df: DataFrame, name: str, digest: str, **kwargs) -> str:
        """Replace ``name`` unless its current version already came from input ``digest``.

        A write that stopped part-way left only an unreferenced folder, so the
        next call writes a fresh version; a finished one is kept as it is.
        """
        if self.done_for(name, digest):
            return self.current_version(name)
        return self.replace(df, name, version=f"{digest}.{uuid.uuid4().hex[:8]}", **kwargs)

    def keep_once(self, name: str, digest: str, write) -> str:
        """Folder of what ``write(folder)`` stores for input ``digest``, written unless it is there already."""
        version = self.current_version(name)
        if version is None or not version.startswith(digest + "."):
            version = f"{digest}.{uuid.uuid4().hex[:8]}"
            write(self.version_dir(name, version))
            self._set_pointer(name, version)
        return self.version_dir(name, version)

    def replace_and_read(self, df: DataFrame, name: str, **kwargs) -> DataFrame:
        version = self.replace(df, name, **kwargs)
        return self.read(name, version)


def _listed_files(spark: SparkSession, paths: tuple[str, ...]) -> DataFrame:
    """Path, length and change time of every file under ``paths``; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return files.select("path", "length", "modificationTime")


def input_fingerprint(spark: SparkSession, *paths: str, extra: str = "") -> str:
    """A short digest of the files under ``paths``: names, sizes, change times.

    Two runs over unchanged input get the same digest, so a resumed refresh
    can recognise the layers it already finished.  Spark combines the files'
    hashes, so a table of very many files costs the driver one row.
    """
    import hashlib

    file_hash = F.xxhash64("path", "length", "modificationTime")
    found = _listed_files(spark, paths).agg(
        F.count(F.lit(1)), F.bit_xor(file_hash), F.sum(file_hash.cast("decimal(20,0)"))
    ).first()
    return hashlib.sha256("|".join(map(str, [*found, extra, DEFINITIONS])).encode("utf-8")).hexdigest()[:20]


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the files under ``paths``."""
    return _listed_files(spark, paths).agg(F.sum("length")).first()[0] or 0


def folder_slug(folder: str) -> str:
    """A stable folder name for the layers built from one input folder."""
    import hashlib
    import os

    norm = folder.rstrip("/")
    base = os.path.basename(norm) or "root"
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in base)
    return f"{safe}-{hashlib.sha1(norm.encode('utf-8')).hexdigest()[:10]}"
