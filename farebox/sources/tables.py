"""Reading the raw tables and writing derived tables.

A *tables folder* holds one Parquet table per feed, named after it (``raw_subway_hourly.parquet``
and so on; a table may be a single file or a folder of files).  Derived tables are written under a
*workspace*: a shared folder every executor can reach.  The workspace is the session's checkpoint
folder (``spark.checkpoint.dir``), so jobs never fall back to machine-local temporary space.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.schemas import RAW_SCHEMAS

#: Files that a task may have open at once; a task with more folders sorts its remaining rows.
OPEN_FILES = 64


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw feed table with its declared all-text schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read any table of the tables folder with the schema stored in its files."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a location every executor can read and write")
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return "/".join([checkpoint_root(spark), "farebox", *parts, uuid.uuid4().hex])


def has_files(spark: SparkSession, path: str, schema=None) -> bool:
    """True when ``path`` holds at least one Parquet file."""
    try:
        reader = spark.read.option("pathGlobFilter", "*.parquet")
        if schema is not None:
            reader = reader.schema(schema)
        return len(reader.parquet(path).inputFiles()) > 0
    except AnalysisException:
        return False


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                max_records_per_file: int | None = None) -> DataFrame:
    """Replace the table at ``path`` in full and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_folders(df: DataFrame, path: str, columns: list[str], mode: str = "error", max_records_per_file: int = 0) -> None:
    """Write ``df`` with one folder for each value of ``columns``, without shuffling or sorting its rows.

    Each task keeps one file open per folder.  Spark's default is to sort every task's rows by folder first,
    and a sort of wide text rows spills many times what the compressed files take.
    """
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key, None)
    conf.set(key, OPEN_FILES)
    try:
        (df.write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
         .partitionBy(*columns).parquet(path))
    finally:
        if before is None:
            conf.unset(key)
        else:
            conf.set(key, before)


def broadcast_small_by_key(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by its grouping key alone.

    For aggregates keyed by event month, snapshot date or transport mode the row count is bounded
    by the calendar or by a fixed list, whatever the data volume, so no count is needed (counting
    would re-run the aggregate over the large input).
    """
    return F.broadcast(df)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so later stages and retries start there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
