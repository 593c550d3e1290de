"""Resolving not-modified records of a web archive to the response they stand for.

A crawler that is told "not modified" (status 304) stores headers and no body. The body
is that of the latest earlier full response for the same canonical address, provided
the validators agree. This is an as-of join. It runs as one sorted pass over ranges of
(address, time), and each range takes over what the ranges before it ended with, so an
address with a third of all records is spread over many tasks. Bodies do not take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsgrain.sources.tables import new_run_folder

# Headers that a not-modified answer may renew (the ones it is meant to repeat).
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
# Query parameters that name a visit, not a page.
VISIT_PARAMETERS = r"(utm_[a-z]+|ref|fbclid|gclid|sessionid)"


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Without scheme, www, default port, fragment, visit parameters and a last slash;
    the host in lower case and the other parameters in order.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^(?i:https?)://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.filter(
        F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(f"^{VISIT_PARAMETERS}(=|$)")
    )
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name), F.lit(0))["value"]


def _strong(tag: Column) -> Column:
    """An entity tag without its mark for weakness, which does not matter here."""
    return F.regexp_replace(F.trim(tag), "^W/", "")


def merged_headers(stored: Column, fresh: Column) -> Column:
    """The stored response's headers, the renewable ones taken from the fresh answer if it has them.

    Names come out in lower case; of a name given twice in other case the first counts.
    """

    def lowered(headers: Column) -> Column:
        entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
        return F.coalesce(entries, F.array().cast("array<struct<key: string, value: string>>"))

    renewed = F.filter(lowered(fresh), lambda e: e["key"].isin(*RENEWED_HEADERS))
    every = F.concat(renewed, lowered(stored))
    names = F.array_sort(F.array_distinct(F.transform(every, lambda e: e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.get(F.filter(every, lambda e: e["key"] == n), F.lit(0))["value"]))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """(record_id, page, captured_at, outcome, response_id, headers) for each not-modified record.

    records: (record_id, url, captured_at, status, headers map); other columns, bodies
    included, are ignored. A full response has status 200. outcome is
    - `resolved`: response_id is the latest earlier full response, headers the merged ones;
    - `changed`: that response has another entity tag, or, where either side has no
      tag, another modification date, so its body is not the one meant;
    - `unchecked`: the two share no validator, and the response is given all the same;
    - `missing`: no earlier full response for the page.
    "Earlier" is strict; of full responses at one time the largest record_id counts.
    Rows without url or time resolve to nothing and are `missing`; repeated rows are
    each returned.
    """
    spark = records.sparkSession
    folder = new_run_folder(spark, "revisits")
    full = F.col("status") == 200
    (
        records.where("status IN (200, 304)")
        .select("record_id", canonical_url(F.col("url")).alias("page"), "captured_at", full.alias("full"), "headers")
        # Not-modified records come first at equal times: a response must be earlier.
        .repartitionByRange("page", "captured_at", "full", "record_id")
        .withColumn("range", F.spark_partition_id())
        .write.parquet(f"{folder}/ordered")
    )
    ordered = spark.read.parquet(f"{folder}/ordered")
    response = F.struct("page", "record_id", "headers")
    given = F.when(F.col("full") & F.col("page").isNotNull() & F.col("captured_at").isNotNull(), response)
    so_far = Window.partitionBy("range").orderBy("page", "captured_at", "full", "record_id")
    # One row for each range: the last full response in it, handed on to the ranges after it.
    place = F.struct("page", "captured_at", "record_id")
    ends = ordered.where(given.isNotNull()).groupBy("range").agg(F.max_by(response, place).alias("end"))
    ranges = ordered.select("range").distinct().join(ends, "range", "left")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    handed = ranges.select("range", F.last("end", ignorenulls=True).over(before).alias("handed"))
    latest = F.coalesce(F.last(given, ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)), F.col("handed"))
    asked = ordered.join(F.broadcast(handed), "range").withColumn("latest", latest).where(~F.col("full"))
    found = asked.withColumn("latest", F.when((F.col("latest.page") == F.col("page")) & F.col("captured_at").isNotNull(), F.col("latest")))

    tags = [_strong(_header(F.col(c), "etag")) for c in ("headers", "latest.headers")]
    dates = [F.trim(_header(F.col(c), "last-modified")) for c in ("headers", "latest.headers")]
    same = F.coalesce(tags[0] == tags[1], dates[0] == dates[1])
    outcome = (
        F.when(F.col("latest").isNull(), "missing").when(same.isNull(), "unchecked").when(same, "resolved").otherwise("changed")
    )
    usable = F.col("outcome").isin("resolved", "unchecked")
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "page",
        "captured_at",
        "outcome",
        F.when(usable, F.col("latest.record_id")).alias("response_id"),
        F.when(usable, merged_headers(F.col("latest.headers"), F.col("headers"))).alias("headers"),
    )
