"""Days on which article volume moves to a new level, overall or in one rubric.

A series of daily counts is cut into stretches of one level each. The best cut has the
smallest sum of squared distances from the stretches' means, plus a price for every
stretch that follows the series' own noise, so that chance alone makes no new stretch.
Days are counted in Spark; a series has one value a day and is cut by one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrain.schemas import FIRST_YEAR, LAST_YEAR
from newsgrain.session import ship_package

SHIFT_SCHEMA = "topic string, first_day date, last_day date, articles long, level double"


def best_cut(values: np.ndarray) -> list[int]:
    """Where the stretches of the cheapest cut begin, and the series' length at the end.

    The cheapest cut of the first n days ends with some last stretch; what is before it
    is then cut in the cheapest way too, so all lengths are solved one after the other.
    """
    size = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if size > 1 else 0.0
    price = 3 * math.log(max(size, 1)) * max(1.0, noise)
    sums = np.append(0, np.cumsum(values, dtype=np.float64))
    squares = np.append(0, np.cumsum(values.astype(np.float64) ** 2))
    cheapest, begins = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for end in range(1, size + 1):
        length = end - np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / length
        total = cheapest[:end] + spread + price
        begins[end] = np.argmin(total)
        cheapest[end] = total[begins[end]]
    edges = [size]
    while edges[-1]:
        edges.append(int(begins[edges[-1]]))
    return edges[::-1]


def volume_shifts(clean: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """(topic, first_day, last_day, articles, level): the stretches of every series.

    There is a series for each rubric, by exact spelling, and one of all articles, whose
    topic is null. It has a value for every day of the years, 0 for a day without rows.
    articles is a stretch's sum and level its mean.
    """
    ship_package(clean.sparkSession)
    days = pd.date_range(f"{first_year}-01-01", f"{last_year}-12-31")
    daily = clean.groupBy("topic", "date").agg(F.count(F.lit(1)).alias("n"))
    whole = clean.groupBy("date").agg(F.count(F.lit(1)).alias("n")).withColumn("topic", F.lit(None).cast("string"))
    if clean.isEmpty():
        whole = whole.sparkSession.createDataFrame([(None, days[0].date(), 0)], "topic string, date date, n long")

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(len(days), np.int64)
        values[days.get_indexer(pd.to_datetime(series["date"]))] = series["n"]
        edges = best_cut(values)
        parts = [(edges[i], edges[i + 1]) for i in range(len(edges) - 1)]
        return pd.DataFrame({
            "topic": [series["topic"].iloc[0]] * len(parts),
            "first_day": [days[a].date() for a, _ in parts],
            "last_day": [days[b - 1].date() for _, b in parts],
            "articles": [int(values[a:b].sum()) for a, b in parts],
            "level": [float(values[a:b].mean()) for a, b in parts],
        })

    return daily.unionByName(whole).groupBy("topic").applyInPandas(cut, SHIFT_SCHEMA)
