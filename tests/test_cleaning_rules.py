"""Edge cases of the cleaning rules, on small rows built here (values are made up)."""

from __future__ import annotations

import datetime as dt
import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions import calendar, parsing, text
from blotter.operators import cleaning


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")


def _apply(spark, values, expr):
    rows = _one_col(spark, values).select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_parse_date_accepts_iso_and_us_forms(spark):
    got = _apply(spark, ["2006-01-02T00:00:00.000", "1/2/2006", "12/31/2019", "2006-02-30", "junk",
                         "", None, "2019-13-01", "00/00/0000", "2019-07-04"], parsing.parse_date)
    d = dt.date
    assert got == [d(2006, 1, 2), d(2006, 1, 2), d(2019, 12, 31), None, None, None, None, None, None,
                   d(2019, 7, 4)]


def test_parse_time_needs_hour_minute_second(spark):
    got = _apply(spark, ["2:05:09", "24:00:00", "02:05", "23:59:59", "25:61:00", "", None, "7:3:1"],
                 parsing.parse_time)
    assert got == ["02:05", None, None, "23:59", None, None, None, "07:03"]


def test_title_case_examples(spark):
    got = _apply(spark, ["GROCERY/BODEGA", "o'neil", "1st ave", "\ta ", "CAFÉ/BAKERY", "(null)", "",
                         None, "12345", "MULTI DWELL - APT BUILD"], text.normalize_text)
    assert got == ["Grocery/Bodega", "O'Neil", "1St Ave", "A", "Café/Bakery", "(Null)", "", None, "12345",
                   "Multi Dwell - Apt Build"]


ascii_text = st.text(alphabet=string.ascii_letters + string.digits + " /-'().,\t", max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(ascii_text, min_size=1, max_size=20))
def test_title_case_agrees_with_python_on_ascii(spark, values):
    got = _apply(spark, values, text.normalize_text)
    assert got == [v.strip().title() for v in values]


def test_title_case_is_idempotent_and_case_blind(spark):
    values = ["grocery/BODEGA", "GROCERY/bodega", "o'NEIL", "ÉCOLE straße"]
    once = _apply(spark, values, text.normalize_text)
    twice = _apply(spark, once, text.normalize_text)
    assert once == twice
    assert once[0] == once[1]


def test_sentinels_after_case_normalisation(spark):
    values = ["(null)", "UNKNOWN", "u", "", "  ", "NONE", "NA", "n/a", "nan", "NULL", "Unknown Street"]
    got = _apply(spark, values, lambda c: text.null_if_sentinel(text.normalize_text(c)))
    assert got == [None] * 8 + ["Nan", "Null", "Unknown Street"]


def test_plain_numbers_only(spark):
    got = _apply(spark, ["-73.9", "1E2", "1D", "Nan", "Inf", "Infinity", " 0 ", ".5", "5.", "bad", None],
                 parsing.plain_number)
    assert got == [-73.9, 100.0, None, None, None, None, 0.0, 0.5, 5.0, None, None]


def test_whole_int(spark):
    got = _apply(spark, ["75", "75.0", "x", "75.5", "1e2", "", "N/A", "99999999999", "-3"], parsing.whole_int)
    assert got == [75, 75, None, None, 100, None, None, None, -3]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1000.5,), (-1000.5,), (2.4,), (None,)], "x double")
    assert [r[0] for r in df.select(parsing.round_to_int("x")).collect()] == [1001, -1001, 2, None]


def test_borough_lookup_passes_other_values(spark):
    df = spark.createDataFrame([("Fens",), ("The Fens",), ("Harbor Unit",), (None,), ("Calder",)], "boro string")
    got = [r[0] for r in cleaning.canonicalize_borough(df).collect()]
    assert got == ["The Fens", "The Fens", "Harbor Unit", None, "Calder"]


def test_steps_skip_absent_columns(spark):
    df = spark.createDataFrame([("a",)], "other string")
    for step in (cleaning.cast_coordinates, cleaning.cast_precinct, cleaning.canonicalize_borough):
        assert step(df).collect() == df.collect()


def test_time_features_independent_of_date(spark):
    df = spark.createDataFrame([(None, "13:45"), (dt.date(2019, 7, 4), None)], "occur_date date, occur_time string")
    rows = cleaning.derive_time_features(df).collect()
    assert (rows[0]["year"], rows[0]["month_name"], rows[0]["hour"]) == (None, None, 13)
    assert (rows[1]["year"], rows[1]["month"], rows[1]["month_name"], rows[1]["day_of_week"], rows[1]["hour"]) \
        == (2019, 7, "Jul", "Thursday", None)


def test_month_and_weekday_ordinals(spark):
    df = spark.createDataFrame([("Jan", "Monday"), ("Dec", "Sunday"), ("x", None)], "m string, d string")
    rows = df.select(calendar.month_ordinal("m"), calendar.weekday_ordinal("d")).collect()
    assert [tuple(r) for r in rows] == [(1, 1), (12, 7), (None, None)]


def _raw(spark, rows):
    cols = ["src_order", "incident_key", "occur_date", "occur_time", "boro", "precinct"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'src_order' else 'string'}" for c in cols))


def test_dedup_keeps_first_arrival_and_one_null_key(spark):
    raw = _raw(spark, [
        (5, "100 ", "2019-01-02T00:00:00.000", "01:00:00", "CALDER", "1"),
        (9, "100", "2018-01-01T00:00:00.000", "02:00:00", "ASHFORD", "999"),
        (3, None, None, None, None, None),
        (4, None, "2019-01-01T00:00:00.000", None, None, None),
    ])
    rows = {r["incident_key"]: r for r in cleaning.clean_records(raw).collect()}
    assert set(rows) == {"100", None}
    assert rows["100"]["src_order"] == 5 and rows["100"]["precinct"] == 1
    assert rows[None]["src_order"] == 3


def test_clean_records_keeps_extra_columns_and_sorts_null_dates_last(spark):
    raw = _raw(spark, [
        (1, "a", None, "01:00:00", "FENS", "2"),
        (2, "b", "2019-01-02T00:00:00.000", "01:00:00", "fens", "2.0"),
        (3, "c", "2019-01-02T00:00:00.000", "01:00:00", "x", "1"),
        (4, "d", "1/1/2019", "01:00:00", "Calder", "1e2"),
    ]).withColumn("geo_cell", F.lit("C-1"))
    out = cleaning.clean_records(raw).collect()
    assert [r["incident_key"] for r in out] == ["D", "B", "C", "A"]
    assert out[0]["precinct"] == 100 and out[1]["boro"] == "The Fens"
    assert "geo_cell" in out[0].asDict()


def test_normalize_column_names_twice_is_stable(spark):
    df = spark.createDataFrame([(1, "x", "1", "2")], "src_order long, x_coord_cd string, latitude string, longitude string")
    once = cleaning.normalize_column_names(df)
    assert once.columns == ["SRC_ORDER", "X_COORD_CD", "Latitude", "Longitude"]
    assert cleaning.normalize_column_names(once).columns == once.columns


def _word_rule(s: str) -> str:
    """The title-case rule written out: a letter after a non-letter (or first) is upper-cased."""
    out, after_letter = [], False
    for ch in s:
        out.append((ch.lower() if after_letter else ch.upper()) if ch.isalpha() else ch)
        after_letter = ch.isalpha()
    return "".join(out)


# Made-up strings mixing letters, separators and the private-use characters
# U+E000 and U+E001 that title-casing uses internally.
tricky_text = st.text(alphabet="abXY\u00e9\u00c412 /-'\t\ue000\ue001", max_size=25)


@settings(max_examples=80, deadline=None)
@given(st.lists(tricky_text, min_size=1, max_size=20))
def test_title_case_follows_the_word_rule_with_private_use_characters(spark, values):
    got = _apply(spark, values, text.title_case)
    assert got == [_word_rule(v) for v in values]
