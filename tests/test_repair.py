"""Repairs of the archive on a few made-up rows."""

import datetime as dt

from newsgrain.plans import jobs

ROWS = [
    # Lost day, found in the url; the url's first day counts.
    ("https://n/2021/03/04/a-1/2020/01/01/", "T", "x", "Мир", None, None),
    # The date wins over the url; out of the window, it drops the row.
    ("https://n/2021/03/04/a-2/", "T", None, "Мир", "", "2018-01-01"),
    ("https://n/2021/03/04/a-3/", "T", None, "мир ", "", "2022-05-06"),
    # No real day anywhere.
    ("https://n/2021/02/30/a-4/2021/03/01/", "T", None, "Мир", None, "2021-02-30"),
    ("https://n/a-5/", "T", None, "Мир", None, "yesterday"),
    # Repeats, which become equal only once the topic is respelled.
    ("https://n/a-6/", "T", None, "Мир", None, "2019-01-01"),
    ("https://n/a-6/", "T", None, "МИР", None, "2019-01-01"),
    # Equally frequent spellings: the smaller code point wins.
    ("https://n/a-7/", "T", None, "спорт", None, "2023-12-31"),
    ("https://n/a-8/", "T", None, "Спорт", None, "2023-12-31"),
    (None, None, None, "Мир", None, "2020-01-01"),
    (None, "T", None, None, None, "2020-01-01"),
    (None, "T", None, "", None, "2020-01-01"),
]


def test_repairs(spark, tmp_path):
    raw = spark.createDataFrame(ROWS, "url string, title string, text string, topic string, tags string, date string")
    folder = str(tmp_path / "repaired")
    for _ in range(2):
        jobs.repair_job(raw, folder)
        got = {((r["url"] or "")[-4:-1], r["topic"], r["date"]) for r in jobs.read_repaired(spark, folder).collect()}
        assert jobs.read_repaired(spark, folder).count() == len(got)
        assert got == {
            ("/01", "Мир", dt.date(2021, 3, 4)), ("a-3", "Мир", dt.date(2022, 5, 6)), ("a-6", "Мир", dt.date(2019, 1, 1)),
            ("a-7", "Спорт", dt.date(2023, 12, 31)), ("a-8", "Спорт", dt.date(2023, 12, 31)), ("", "", dt.date(2020, 1, 1)),
        }
        counts = dict(map(tuple, spark.read.parquet(f"{folder}/repairs").collect()))
        assert counts == {"day_from_url": 1, "topic_respelled": 3, "repeat_removed": 1}
    jobs.repair_job(raw.where("false"), folder)
    assert jobs.read_repaired(spark, folder).count() == 0
