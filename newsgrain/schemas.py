"""Table schemas, mart keys and the fixed vocabularies of the news archive."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The six fields of an archive export, in export order.
RAW_COLUMNS = ("url", "title", "text", "topic", "tags", "date")

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

ARTICLES_SCHEMA = StructType(
    [
        StructField("url", StringType()),
        StructField("title", StringType()),
        StructField("text", StringType()),
        StructField("topic", StringType()),
        StructField("tags", StringType()),
        StructField("date", DateType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)
ARTICLE_COLUMNS = tuple(f.name for f in ARTICLES_SCHEMA.fields)

FEED_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("fetched_at", TimestampNTZType()),
    ]
    + [StructField(c, StringType()) for c in RAW_COLUMNS]
)

# The four stored marts: schema and the key they are presented in.
MART_SCHEMAS = {
    "monthly_total": StructType(
        [
            StructField("year", IntegerType()),
            StructField("month", IntegerType()),
            StructField("articles", LongType()),
        ]
    ),
    "topic_monthly": StructType(
        [
            StructField("year", IntegerType()),
            StructField("month", IntegerType()),
            StructField("topic", StringType()),
            StructField("articles", LongType()),
        ]
    ),
    "seasonality": StructType(
        [
            StructField("month", IntegerType()),
            StructField("avg_articles", DoubleType()),
        ]
    ),
    "keywords_year": StructType(
        [
            StructField("year", IntegerType()),
            StructField("lemma", StringType()),
            StructField("freq", LongType()),
        ]
    ),
}
MART_NAMES = ("monthly_total", "topic_monthly", "seasonality", "keywords_year")
MART_KEYS = {
    "monthly_total": ("year", "month"),
    "topic_monthly": ("year", "month", "topic"),
    "seasonality": ("month",),
    "keywords_year": ("year", "lemma"),
}
MART_MEASURES = {
    "monthly_total": "articles",
    "topic_monthly": "articles",
    "seasonality": "avg_articles",
    "keywords_year": "freq",
}

# Relational copies of the marts: the counts narrow to INT and strings get widths.
JDBC_COLUMN_TYPES = {
    "monthly_total": (("year", "INT"), ("month", "INT"), ("articles", "INT")),
    "topic_monthly": (
        ("year", "INT"),
        ("month", "INT"),
        ("topic", "VARCHAR(100)"),
        ("articles", "INT"),
    ),
    "seasonality": (("month", "INT"), ("avg_articles", "DOUBLE")),
    "keywords_year": (("year", "INT"), ("lemma", "VARCHAR(150)"), ("freq", "INT")),
}

LEXICON_SCHEMA = StructType(
    [StructField("word", StringType(), False), StructField("lemma", StringType(), False)]
)
VOCABULARY_SCHEMA = StructType(
    [
        StructField("word", StringType()),
        StructField("lemma", StringType()),
        StructField("listed", BooleanType()),
        StructField("occurrences", LongType()),
    ]
)

# Publication window kept by the cleaning job, inclusive.
FIRST_YEAR = 2019
LAST_YEAR = 2023
DATE_FORMAT = "yyyy-MM-dd"

# The five rubrics the topic mart tracks, matched exactly as stored.
TRACKED_TOPICS = ("Россия", "Мир", "Экономика", "Спорт", "Бывший СССР")

# Headline tokens: maximal runs of lower-case Russian letters, ё included.
TOKEN_PATTERN = "[а-яё]{4,}"
MIN_WORD_LENGTH = 4

# Built-in stop list, matched against lemmas: Russian function words followed by
# frequent news-wire verbs and nouns ("назвать" is listed twice).
STOP_WORDS_TEXT = """
и в во не что он на я с со как а то все она
так его но да ты к у же вы за бы по только ее
мне было вот от меня еще нет о из ему теперь когда
даже ну вдруг ли если уже или ни быть был него до
вас нибудь опять уж вам ведь там потом себя ничего ей
может они тут где есть надо ней для мы тебя их чем
была сам чтоб без будто чего раз тоже себе под будет
тогда кто этот того потому этого какой совсем ним здесь
этом один почти мой тем чтобы нее сейчас были куда зачем
всех никогда можно при наконец два об другой хоть после
над больше тот через эти нас про всего них какая много
разве три эту моя впрочем свою этой перед лучше чуть том
нельзя такой им более всегда конечно всю между стать наш
который это стало этих свой весь год года году время
мочь новый первый назвать рассказать заявить сообщить назвал
назвали рассказал рассказали заявил заявили сообщил стали дать раскрыть оценить объяснить способ известно попасть самый видео
предложить призвать глава число страна регион область назвать
"""
STOP_WORDS = frozenset(STOP_WORDS_TEXT.split())
