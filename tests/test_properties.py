"""Spark expressions agree with plain-Python statements of the same rules on generated input."""

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from periodmart.functions.periods import file_period_parts, period_date
from periodmart.functions.text import snake_name, snake_name_col, whole_number

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

HEADER_CHARS = st.sampled_from(list("AaEe&-+ 12_()/.") + ["\ufeff", "é"])
CELL = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("0123456789- +*.a\t")), max_size=6),
                 st.integers(-10**12, 10**12).map(str))
MONTHS = list(calendar.month_name)[1:]


def case_variant(draw_case, word):
    return "".join(c.upper() if u else c.lower() for c, u in zip(word, draw_case))


@st.composite
def period_tokens(draw):
    month = draw(st.sampled_from(MONTHS + ["Sept", "Jun", "MAYY"]))
    flips = draw(st.lists(st.booleans(), min_size=len(month), max_size=len(month)))
    year = draw(st.sampled_from(["2024", "1999", "224", "20245", "20x4", ""]))
    sep = draw(st.sampled_from(["-", "", " -"]))
    tail = draw(st.sampled_from(["", "-X"]))
    return f"EDMS-{case_variant(flips, month)}{sep}{year}{tail}"


def expected_period(token):
    parts = token.split("-")
    month, year = (parts + ["", "", ""])[1:3]
    names = {m.lower(): i for i, m in enumerate(MONTHS, start=1)}
    if month.lower() in names and re.fullmatch(r"[0-9]{4}", year):
        return dt.date(int(year), names[month.lower()], 1)
    return None


def expected_whole(text):
    if text is None:
        return None
    t = text.strip(" ")
    if re.fullmatch(r"-?[0-9]+", t) and -2**63 <= int(t) < 2**63:
        return int(t)
    return None


@SETTINGS
@given(st.lists(st.text(alphabet=HEADER_CHARS, max_size=12), min_size=1, max_size=20))
def test_header_names_match_python(spark, headers):
    df = spark.createDataFrame([(h,) for h in headers], "h string")
    got = [r[0] for r in df.select(snake_name_col(F.col("h"))).collect()]
    assert got == [snake_name(h) for h in headers]


@SETTINGS
@given(st.lists(CELL, min_size=1, max_size=30))
def test_whole_numbers_match_python(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(whole_number(F.col("c"))).collect()]
    assert got == [expected_whole(c) for c in cells]


@SETTINGS
@given(st.lists(period_tokens(), min_size=1, max_size=30))
def test_period_dates_match_python(spark, tokens):
    df = spark.createDataFrame([(t,) for t in tokens], "p string")
    got = [r[0] for r in df.select(period_date(F.col("p"))).collect()]
    assert got == [expected_period(t) for t in tokens]


@SETTINGS
@given(st.lists(period_tokens(), min_size=1, max_size=30))
def test_file_periods_match_python(spark, tokens):
    df = spark.createDataFrame([(t,) for t in tokens], "p string")
    month, year = file_period_parts(F.col("p"))
    got = [tuple(r) for r in df.select(month, year).collect()]

    def expected(token):
        parts = token.split("-")
        if len(parts) != 3:
            return (None, None)
        try:
            y = int(parts[2])
        except ValueError:
            return (None, None)
        return (parts[1].capitalize(), y)

    assert got == [expected(t) for t in tokens]
