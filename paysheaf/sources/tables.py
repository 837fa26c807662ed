"""Reading input tables and keeping versioned output tables.

Input tables are parquet files ``<folder>/<name>.parquet`` read with the declared
schemas of :mod:`paysheaf.sources.schemas`.

Parquet has no MERGE, UPDATE or DELETE, so every job output is written as a new
*version* directory ``<root>/<name>/v=<n>``.  Spark's file committer writes
``_SUCCESS`` only when the whole write has committed; a version without it is
ignored by readers, so a job that stops half way leaves the previous version
current and a rerun simply writes a higher version.  Append-only tables (the
error log) keep one committed directory per append and are read as their union.
Versions can also be keyed explicitly (a streaming batch id), which makes a
replayed micro-batch a no-op.

Tables that are updated one partition at a time (settlements, by period) keep a
single live partitioned directory instead: a step commits its partitions as a
staged version and then swaps just those partitions in, so a monthly run writes
one period, not the whole history.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from paysheaf.sources.schemas import SCHEMAS

_VERSION = re.compile(r"^v=(\d+)$")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """The files of a table as a stream: those in its folder, or ``<name>*.parquet`` where each is a file."""
    path = table_path(folder, name)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


class Tables:
    """Lazy access to the input tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]


class TableStore:
    """Versioned parquet tables under ``root``, seeded from an input folder."""

    def __init__(self, spark: SparkSession, root: str, seed_folder: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_folder = seed_folder
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        jpath = self._Path(path)
        return jpath.getFileSystem(self._conf), jpath

    def _exists(self, path: str) -> bool:
        fs, jpath = self._fs(path)
        return bool(fs.exists(jpath))

    def _all_versions(self, name: str) -> list[int]:
        fs, jpath = self._fs(f"{self.root}/{name}")
        if not fs.exists(jpath):
            return []
        found = []
        for status in fs.listStatus(jpath):
            match = _VERSION.match(status.getPath().getName())
            if match and status.isDirectory():
                found.append(int(match.group(1)))
        return sorted(found)

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v={version:08d}"

    def committed(self, name: str) -> list[int]:
        """Versions whose write committed, ascending."""
        return [
            v
            for v in self._all_versions(name)
            if self._exists(f"{self._version_path(name, v)}/_SUCCESS")
        ]

    def has_version(self, name: str, version: int) -> bool:
        return self._exists(f"{self._version_path(name, version)}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        """The latest committed version, else the seed table."""
        versions = self.committed(name)
        schema = SCHEMAS.get(name)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        if versions:
            return reader.parquet(self._version_path(name, versions[-1]))
        if self.seed_folder is None:
            raise FileNotFoundError(f"table {name} has no committed version")
        return reader.parquet(table_path(self.seed_folder, name))

    def read_before(self, name: str, version: int) -> DataFrame:
        """The latest committed version below ``version``, else the seed table.

        A step keyed by ``version`` reads its input this way, so replaying the
        step after a partial write sees the same input as the first attempt.
        """
        earlier = [v for v in self.committed(name) if v < version]
        if earlier:
            return self.read_version(name, earlier[-1])
        if self.seed_folder is None:
            raise FileNotFoundError(f"table {name} has no committed version")
        schema = SCHEMAS.get(name)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(table_path(self.seed_folder, name))

    def read_version(self, name: str, version: int) -> DataFrame:
        """One committed version of a table written by a job."""
        schema = SCHEMAS.get(name)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(self._version_path(name, version))

    def read_log(self, name: str) -> DataFrame:
        """An append-only table: the seed rows plus every committed append."""
        paths = [self._version_path(name, v) for v in self.committed(name)]
        if self.seed_folder is not None:
            paths.insert(0, table_path(self.seed_folder, name))
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths)

    def read_appends(self, name: str, below: int | None = None) -> DataFrame:
        """Only the rows appended to an append-only table, without the seed rows.

        With ``below``, only the appends of versions lower than it.
        """
        return self.read_versions(name, [v for v in self.committed(name) if below is None or v < below])

    def read_versions(self, name: str, versions: list[int]) -> DataFrame:
        """The rows of several committed versions together."""
        paths = [self._version_path(name, v) for v in versions]
        schema = SCHEMAS.get(name)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed version")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def write(
        self,
        name: str,
        df: DataFrame,
        version: int | None = None,
        partition_by: list[str] | None = None,
    ) -> int:
        """Write ``df`` as a new version and return its number.

        With an explicit ``version`` that is already committed nothing is
        written, so replaying the same step is idempotent.
        """
        if version is None:
            existing = self._all_versions(name)
            version = (existing[-1] + 1) if existing else 1
        elif self.has_version(name, version):
            return version
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._version_path(name, version))
        return version

    # Partitioned tables: one live directory whose partitions are replaced one by one.

    def _live_path(self, name: str) -> str:
        return f"{self.root}/{name}/live"

    def is_partitioned(self, name: str) -> bool:
        return self._exists(f"{self._live_path(name)}/_SUCCESS")

    def ensure_partitioned(self, name: str, partition_by: list[str], seed: DataFrame | None = None) -> None:
        """Create the live partitioned copy of ``seed``, by default the seed table, once per store."""
        if self.is_partitioned(name):
            return
        if seed is None:
            seed = self.spark.read.schema(SCHEMAS[name]).parquet(table_path(self.seed_folder, name))
        seed.write.mode("overwrite").partitionBy(*partition_by).parquet(self._live_path(name))

    def read_partitioned(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._live_path(name))

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: list[str], version: int
    ) -> None:
        """Replace the partitions that ``df`` covers, keeping every other partition.

        ``df`` is first committed as a staged version; the partitions are then
        overwritten from that copy (Spark's dynamic partition overwrite).  A
        replay of the same version re-applies the staged copy, so it is
        idempotent and never recomputes from a half-replaced table.
        """
        staged = f"{name}_staged"
        if self.has_version(f"{name}_applied", version):
            return
        self.write(staged, df, version=version)
        self.swap_partitions(name, self.read_version(staged, version), partition_by, version)

    def swap_partitions(self, name: str, committed: DataFrame, partition_by: list[str], version: int) -> None:
        """Replace the partitions that ``committed`` covers, without staging a copy first.

        ``committed`` must come from a committed version of another table, so that a
        replay of the same version reads what the first attempt read.
        """
        applied = f"{name}_applied"
        if self.has_version(applied, version):
            return
        (
            committed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self._live_path(name))
        )
        self.write(applied, self.spark.range(0), version=version)

    def append(self, name: str, df: DataFrame, version: int | None = None) -> int:
        """Append ``df`` to an append-only table (read with :meth:`read_log`)."""
        return self.write(name, df, version=version)
