"""Golden results on a small hand-made export whose rows each pin down one rule.

All rows below are made up for the test.
"""

import pytest

from newsgrain.operators import clean, keywords, volume

EXPORT = (
    "url,title,text,topic,tags,date\n"
    "u00,Breaking 2019,т,Мир,,2019-01-01\n"
    'u01,Цены на нефть,"Строка, с запятой\nи ""кавычками""",Экономика,Рынки,2019-12-31\n'
    "u02,Глава региона назвал цены,т,Россия,,2020-01-01\n"
    "u03,Санкт-Петербург: ЁЛКИ и COVID-19,т,Россия,,2020-01-15\n"
    "u04,Чемпион мира,т,Спорт,,2021-01-10\n"
    'u05,"Нефть, нефти, нефтью",т,Экономика,,2021-01-11\n'
    "u06,Ёлка года,т,Культура,,2021-01-12\n"
    'u07,"Мир, США и ООН",,Мир,,2022-05-01\n'
    "u08,цены2022нефти,т,Бывший СССР,,2022-05-02\n"
    "u08,цены2022нефти,т,Бывший СССР,,2022-05-02\n"
    'u09," ",т,Мир,,2023-12-31\n'
    "u10,,т,Мир,,2020-03-01\n"
    'u11,Без рубрики,т,,,2020-03-01\n'
    "u12,Слишком рано,т,Мир,,2018-12-31\n"
    "u13,Слишком поздно,т,Мир,,2024-01-01\n"
    "u14,Плохая дата,т,Мир,,2020-02-30\n"
    "u15,Другой формат,т,Мир,,2020/03/01\n"
)

LEXICON = [
    ("цены", "цена"), ("ценами", "цена"), ("нефти", "нефть"), ("нефтью", "нефть"),
    ("региона", "регион"), ("назвал", "назвать"), ("ёлки", "ёлка"), ("мира", "мир"), ("года", "год"),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, lemma string")


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_keyword_bursts_rule(spark):
    # Made-up monthly frequencies: a steady lemma that spikes, a new lemma, a small one.
    rows = [(2021, 1, "нефть", 1), (2021, 2, "нефть", 1), (2021, 3, "нефть", 1), (2021, 4, "нефть", 12),
            (2021, 12, "вакцина", 5), (2022, 1, "вакцина", 4), (2021, 6, "мало", 4)]
    months = spark.createDataFrame(rows, "year int, month int, lemma string, freq bigint")
    got = rows_of_df(keywords.keyword_bursts(months))
    assert got == [(2021, 4, "нефть", 12, 1.0), (2021, 12, "вакцина", 5, 0.0)]


def rows_of_df(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: (t[0], t[1], t[2]))


def test_tags_count_once_per_record(spark):
    # Made-up tag strings: a repeated tag, no tags, and a record exported twice.
    rows = [(2021, 1, "Наука, Футбол"), (2021, 1, "Наука, Наука"), (2021, 1, None), (2021, 1, "Наука, Футбол")]
    clean = spark.createDataFrame(rows, "year int, month int, tags string")
    got = sorted(tuple(r) for r in volume.tag_monthly(clean).collect())
    assert got == [(2021, 1, "Наука", 3), (2021, 1, "Футбол", 2)]
