"""Numbered releases of the marts: readers find all marts of one complete release.

A release's marts are written to a folder of their own, which never changes afterwards. A
log beside the folders says which release readers find. A line is added to it only once all
marts of a release are stored, as one file, so readers move from one release to the next at
once, and a release that fails midway is never found. Going back to an earlier release adds
a line too. There may be many readers, but only one publisher at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgrain.plans import jobs
from newsgrain.plans.layout import Layout
from newsgrain.schemas import MART_NAMES
from newsgrain.sources.tables import is_stored

LOG_SCHEMA = "line long, release int, folder string"


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/releases_log"


def _lines(spark: SparkSession, root: str) -> list:
    """The log's lines, oldest first: one for each release published or gone back to."""
    path = _log_path(root)
    return spark.read.schema(LOG_SCHEMA).json(path).orderBy("line").collect() if is_stored(spark, path) else []


def _switch(spark: SparkSession, root: str, lines: list, release: int, folder: str) -> None:
    line = lines[-1]["line"] + 1 if lines else 1
    spark.createDataFrame([(line, release, folder)], LOG_SCHEMA).coalesce(1).write.mode("append").json(_log_path(root))


def publish(spark: SparkSession, root: str, store_marts: Callable[[Layout], None]) -> int:
    """Store all marts as the next release, then show it to readers; return its number.

    `store_marts` writes the marts into the layout it is given. If it fails, or leaves a mart
    out, readers keep the release they have, and the next attempt gets the same number and
    another folder.
    """
    lines = _lines(spark, root)
    release = max((row["release"] for row in lines), default=0) + 1
    folder = f"release_{release}_{uuid.uuid4().hex[:12]}"
    layout = Layout(f"{root.rstrip('/')}/{folder}")
    store_marts(layout)
    for name in MART_NAMES:
        jobs.read_mart(spark, layout, name)
    _switch(spark, root, lines, release, folder)
    return release


def go_back(spark: SparkSession, root: str, release: int) -> None:
    """Show readers an earlier release again; later ones are kept."""
    lines = _lines(spark, root)
    folders = {row["release"]: row["folder"] for row in lines}
    if release not in folders:
        raise ValueError(f"release {release} is not among the complete ones: {sorted(folders)}")
    _switch(spark, root, lines, release, folders[release])


def find_release(spark: SparkSession, root: str, release: int | None = None) -> Layout:
    """Where the marts of a release lie: by default those of the release that readers now find.

    Read all marts through one layout, as a later call may find another release.
    """
    lines = _lines(spark, root)
    wanted = [row["folder"] for row in lines if release in (None, row["release"])]
    if not wanted:
        raise ValueError(f"no complete release {'' if release is None else release} in {root}")
    return Layout(f"{root.rstrip('/')}/{wanted[-1]}")


def release_summary(spark: SparkSession, root: str) -> DataFrame:
    """(release, mart, rows, measure_sum, current) of every complete release, read from its marts."""
    lines = _lines(spark, root)
    if not lines:
        raise ValueError(f"no complete release in {root}")
    parts = [
        jobs.mart_summary(spark, find_release(spark, root, release), MART_NAMES).select(
            F.lit(release).alias("release"), "mart", "rows", "measure_sum",
            F.lit(release == lines[-1]["release"]).alias("current"),
        )
        for release in sorted({row["release"] for row in lines})
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
