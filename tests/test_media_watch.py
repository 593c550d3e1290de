"""Alerts from made-up deliveries: one per watch and url, whatever the batches."""

import datetime as dt

from compare import rows_of
from newsgrain.schemas import FEED_SCHEMA
from newsgrain.streaming.media_watch import read_alerts, start_media_watch

WATCHES = {"market": ("рынок", "цена"), "sport": ("матч",), "stop": ("этот",), "nothing": ()}
FORMS = [("цены", "цена"), ("рынке", "рынок"), ("матча", "матч")]


def delivery(seq, url, title, text=None, topic="Мир"):
    return (seq, dt.datetime(2022, 1, 1) + dt.timedelta(hours=seq), url, title, text, topic, None, "2022-01-01")


DELIVERIES = [
    delivery(1, "a", "Цены"),
    delivery(2, "a", "Цены", "на рынке"),
    delivery(2, "a", "Цены", "на рынке"),
    delivery(3, "b", "МАТЧ", "рынок"),
    delivery(4, "c", "Матча не было", topic=None),
    delivery(5, "a", "Рынок: цена матча"),
    delivery(6, "b", "Матч, этот рынок и цены"),
    delivery(7, "c", "Перематч и матчи"),
]
EXPECTED = [("market", "a", 2), ("sport", "b", 3), ("sport", "a", 5), ("market", "b", 6)]


def test_batches_restarts_and_repeats_change_nothing(spark, tmp_path):
    lexicon = spark.createDataFrame(FORMS, "word string, lemma string")
    for size in (1, 3, len(DELIVERIES)):
        source, out, checkpoint = (str(tmp_path / f"{name}{size}") for name in ("feed", "alerts", "check"))
        for start in range(0, len(DELIVERIES), size):
            rows = spark.createDataFrame(DELIVERIES[start:start + size], FEED_SCHEMA)
            rows.coalesce(1).write.mode("append").parquet(source)
            start_media_watch(spark, source, lexicon, out, checkpoint, WATCHES).awaitTermination()
        alerts = read_alerts(spark, out).collect()
        assert rows_of(r[:3] for r in alerts) == rows_of(EXPECTED)
        assert {r["title"] for r in alerts if r["watch"] == "sport"} == {"МАТЧ", "Рынок: цена матча"}
