"""Changes of level: the cheapest cut against all cuts, and planted changes."""

import datetime as dt
import itertools
import math

import numpy as np

from newsgrain.operators.shifts import best_cut, volume_shifts


def cost(values, edges):
    noise = np.mean(np.diff(values) ** 2) / 2
    price = 3 * math.log(len(values)) * max(1.0, noise)
    return sum(np.sum((values[a:b] - np.mean(values[a:b])) ** 2) + price for a, b in itertools.pairwise(edges))


def test_no_cut_is_cheaper():
    pick = np.random.default_rng(8)
    for _ in range(30):
        values = np.concatenate([pick.poisson(level, pick.integers(1, 6)) for level in pick.integers(0, 30, 3)])
        size = len(values)
        every = (cost(values, [0, *cut, size]) for n in range(size) for cut in itertools.combinations(range(1, size), n))
        assert math.isclose(cost(values, best_cut(values)), min(every), rel_tol=1e-9)


def test_planted_changes_are_found(spark):
    first, quiet, back = dt.date(2019, 1, 1), dt.date(2020, 3, 10), dt.date(2020, 5, 2)
    days = [first + dt.timedelta(n) for n in range(1826)]
    pick = np.random.default_rng(9)
    rows = [("Мир", day) for day in days if not quiet <= day < back for _ in range(int(pick.poisson(12)))]
    rows += [("Спорт", days[5])]
    got = volume_shifts(spark.createDataFrame(rows, "topic string, date date")).collect()
    world = sorted((r for r in got if r["topic"] == "Мир"), key=lambda r: r["first_day"])
    assert [r["first_day"] for r in world] == [first, quiet, back]
    assert world[1]["articles"] == 0 and sum(r["articles"] for r in world) == len(rows) - 1
    for topic in ("Мир", "Спорт", None):
        stretches = sorted((r["first_day"], r["last_day"]) for r in got if r["topic"] == topic)
        assert [d for a, b in stretches for d in (a, b + dt.timedelta(1))][::2] == [a for a, _ in stretches]
        assert stretches[0][0] == first and stretches[-1][1] == dt.date(2023, 12, 31)
        assert all(b + dt.timedelta(1) == a for (_, b), (a, _) in itertools.pairwise(stretches))


def test_no_articles(spark):
    got = volume_shifts(spark.createDataFrame([], "topic string, date date")).collect()
    assert [(r["topic"], r["articles"]) for r in got] == [(None, 0)]
