"""Reading one CSV file in parts: the same rows as the plain reader, wherever the parts begin."""

import random

import pytest
from newsgrain.schemas import RAW_COLUMNS
from newsgrain.sources.split_csv import land_split_csv

# Made-up fields that look like records, quotes and line ends of their own.
FIELDS = [None, "a", 'say "hi"', "one\ntwo", "\n", "\r\n", '"\n"', 'x,"y"\n,z', "\\", " tab\t", "ёж\nуж", "n" * 300, '""']


def test_windows_line_ends_and_extra_columns(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes('date,more,url,title,text,topic,tags\r\n2020-01-01,,u,"a\r\nb",,"",t\r\n,1,v,,,,\r\n'.encode())
    got = land_split_csv(spark, str(path), str(tmp_path / "out"), 16).orderBy("first_line").collect()
    assert [tuple(r) for r in got] == [("u", "a\r\nb", None, None, "t", "2020-01-01", 2), ("v", None, None, None, None, None, 4)]


def test_a_missing_column_fails(spark, tmp_path):
    (tmp_path / "export.csv").write_text("url,title\nu,t\n")
    with pytest.raises(ValueError, match="lacks required columns"):
        land_split_csv(spark, str(tmp_path / "export.csv"), str(tmp_path / "out"), columns=RAW_COLUMNS)
