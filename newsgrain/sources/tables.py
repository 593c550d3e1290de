"""Parquet tables: reading inputs, storing outputs, and where outputs live."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Upper bound on rows of a lookup table that may be copied to every executor
# (a word-form dictionary row takes about 160 bytes once broadcast, so this
# keeps a broadcast under about 80 MB).
BROADCAST_MAX_ROWS = 500_000


def table_path(folder: str, name: str) -> str:
    """Location of table `name` in a folder holding one Parquet table per name."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table (the clean table, a mart or an input table)."""
    return spark.read.parquet(path)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table `name` from a folder of Parquet tables."""
    return read_table(spark, table_path(folder, name))


def require_columns(df: DataFrame, expected: Sequence[str], what: str = "input") -> DataFrame:
    """Fail unless the columns are exactly `expected` (any order); return them in that order."""
    have = list(df.columns)
    if sorted(have) != sorted(expected) or len(set(have)) != len(have):
        missing = [c for c in expected if c not in have]
        extra = [c for c in have if c not in expected]
        raise ValueError(
            f"{what} has columns {have}; expected {list(expected)}"
            f" (missing {missing}, unexpected {extra})"
        )
    return df.select(*expected)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Iterable[str] = (),
    mode: str = "overwrite",
) -> None:
    """Store a table as Parquet, replacing what the folder held before."""
    writer = df.write.mode(mode)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str, columns: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Read a stored table back with its columns in their declared order.

    With `schema`, a partitioned table without rows (and so without files) reads as empty.

    Partition columns come last when Spark reads a partitioned folder; this
    restores the table's own order.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).select(*columns)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, on whatever storage it lies."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      bound_by: DataFrame | None = None) -> DataFrame:
    """Mark `df` for a broadcast join only when it provably holds at most `max_rows` rows.

    The check counts at most max_rows + 1 rows of `bound_by` (default `df`),
    which must have at least as many rows as `df`; counting a cheap source
    instead of a derived frame avoids computing the derivation twice. Beyond
    the bound the frame is returned unchanged and the planner picks a shuffle
    join.
    """
    source = df if bound_by is None else bound_by
    if source.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and output tables.

    This is spark.checkpoint.dir when the session names one (it must be on
    storage every executor reaches). A local session without that setting gets
    a fresh temporary folder, which also becomes its checkpoint folder; a
    cluster session without it is an error.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="newsgrain-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, label: str = "run") -> str:
    """A fresh, uniquely named folder under the shared root for one job's outputs."""
    return f"{shared_root(spark)}/newsgrain/{label}-{uuid.uuid4().hex[:12]}"
