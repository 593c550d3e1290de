"""Column expressions over headlines and rubric names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsgrain.schemas import TOKEN_PATTERN

# One run of Unicode white space: ASCII spacing, next line, no-break spaces,
# the typographic spaces U+2000..U+200A, line and paragraph separators.
WHITESPACE_RUN = (
    r"[\t\n\x0B\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_tokens(c: str | Column = "title", pattern: str = TOKEN_PATTERN) -> Column:
    """Words of a headline, in order, repeats kept.

    The headline is lower-cased and every maximal run of the letters а to я
    and ё of four or more characters is a word; Latin letters, digits,
    hyphens, punctuation and white space separate words. A null headline
    gives an empty array.
    """
    return F.coalesce(
        F.regexp_extract_all(F.lower(_col(c)), F.lit(pattern), 0),
        F.array().cast("array<string>"),
    )


def fold_topic(c: str | Column = "topic") -> Column:
    """A rubric name with case and white space folded away.

    Lower-cased, every run of white space (tabs and no-break spaces included)
    made one space, then trimmed.
    """
    spaced = F.regexp_replace(F.lower(_col(c)), WHITESPACE_RUN, " ")
    return F.trim(spaced)


def url_number(c: str | Column = "url") -> Column:
    """The integer after the last hyphen of a url's final path segment, or null."""
    return F.regexp_extract(_col(c), r"-([0-9]+)/?$", 1).try_cast("bigint")


def pairs_of(arr: Column) -> Column:
    """All unordered pairs (a, b) of an array's elements with a before b.

    The array is expected to be sorted and free of repeats, so each pair comes
    out once with a < b.
    """
    return F.flatten(
        F.transform(
            arr,
            lambda x, i: F.transform(
                F.slice(arr, i + 2, F.greatest(F.size(arr) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )
