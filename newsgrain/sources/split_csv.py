"""Reading one large multi-line CSV file with many tasks at once.

Spark reads a CSV file whose fields hold line breaks in a single task, because nobody can
tell in the middle of such a file whether a line begins a record. Here the file is read as
plain lines, which any number of tasks can share. A line begins a record if the quotes
before it are even in number. Every part of the file counts its own quotes; running sums
over the parts then settle how each part begins, and the lines of a record are put
together again and parsed by Spark's own CSV parser.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgrain.schemas import RAW_COLUMNS
from newsgrain.sources.csv import csv_header
from newsgrain.sources.tables import write_table

_SPLIT = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"
PARSER = {
    "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST", "maxCharsPerColumn": "-1",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


@contextmanager
def _parts_of(spark: SparkSession, size: int | None) -> Iterator[None]:
    """Let files be read in parts of `size` bytes, and put the session's setting back."""
    before = {key: spark.conf.get(key) for key in (_SPLIT, _OPEN_COST)}
    try:
        for key in before if size else ():
            spark.conf.set(key, str(size))
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(part, at, value, odd, even_start, odd_start): the file's lines, each with its place.

    part is where the line's part of the file begins, at its place there. odd tells
    whether the quotes before the line, within its part, are odd in number. even_start is
    the last line up to this one, in this part, with an even number before it, and
    odd_start the last with an odd one; null where there is none.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("at"), "value"
    )
    up_to = Window.partitionBy("part").orderBy("at")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    own = lines.withColumn("quotes", quotes).withColumn("at", F.row_number().over(up_to))
    odd = (F.sum("quotes").over(up_to) - F.col("quotes")) % 2 == 1
    return own.withColumn("odd", odd).select(
        "part", "at", "value", "quotes",
        F.max(F.when(~F.col("odd"), F.col("at"))).over(up_to).alias("even_start"),
        F.max(F.when(F.col("odd"), F.col("at"))).over(up_to).alias("odd_start"),
    )


def _part_openings(lines: DataFrame) -> DataFrame:
    """(part, before, inside, open_since): how each part begins. One row per part.

    before counts the file's lines before the part; inside tells whether it begins
    within quotes; open_since is the line on which the record began that is then open.
    """
    parts = lines.groupBy("part").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quotes").alias("quotes"),
        F.max("even_start").alias("even_start"), F.max("odd_start").alias("odd_start"),
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.select(
        "*", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"),
        (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1).alias("inside"),
    )
    last = F.col("before") + F.when(F.col("inside"), F.col("odd_start")).otherwise(F.col("even_start"))
    return placed.withColumn("last", last).select("part", "before", "inside", F.max("last").over(earlier).alias("open_since"))


def split_csv_records(spark: SparkSession, path: str, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """(*columns, first_line): the records of one headered CSV file, read by many tasks.

    Fields are bound by header name; a missing name fails. An empty field, quoted or not,
    is null; all others are unchanged. first_line is the line of the file on which the
    record starts; a line ends at every line feed, and the header is line 1. A file
    whose records end in \\r\\n is read as well.
    """
    header = csv_header(spark, path)
    missing = [c for c in columns if c not in header]
    if missing:
        raise ValueError(f"CSV header {header} lacks required columns {missing}")
    lines = numbered_lines(spark, path)
    start = F.when(F.col("inside"), F.col("odd_start")).otherwise(F.col("even_start"))
    placed = lines.join(F.broadcast(_part_openings(lines)), "part").select(
        (F.col("before") + F.col("at")).alias("line"), "value",
        F.coalesce(F.col("before") + start, F.col("open_since")).alias("first_line"),
    )
    records = placed.where("first_line > 1").groupBy("first_line").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("line", "value")))["value"], "\n").alias("record")
    )
    ends = spark.read.option("lineSep", "\n").text(path).first()
    if ends and ends["value"].endswith("\r"):
        records = records.withColumn("record", F.regexp_replace("record", r"\r\z", ""))
    schema = ", ".join(f"`{name}` string" for name in header)
    parsed = records.where("record != ''").select("first_line", F.from_csv("record", schema, PARSER).alias("fields"))
    return parsed.select(*(F.nullif(F.col("fields")[c], F.lit("")).alias(c) for c in columns), "first_line")


def land_split_csv(spark: SparkSession, path: str, out: str, part_bytes: int | None = None,
                   columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Store the records of one large CSV file as Parquet and return them.

    part_bytes: how much of the file a task reads (default: the session's setting).
    """
    with _parts_of(spark, part_bytes):
        write_table(split_csv_records(spark, path, columns), out)
    return spark.read.parquet(out)
