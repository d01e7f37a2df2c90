"""Calendar labels: week end, weekday, previous Sunday and the text keys."""

import datetime as dt

import pytest

from subweek.functions import dates

D = dt.date

# day -> (last_sunday, week_end, iso_weekday, previous_month_key, lagged_day_key)
GOLDEN = {
    D(2024, 3, 23): (D(2024, 3, 17), D(2024, 3, 24), 6, "202402", "20240321"),
    D(2024, 3, 24): (D(2024, 3, 17), D(2024, 3, 24), 7, "202402", "20240322"),
    D(2024, 3, 25): (D(2024, 3, 24), D(2024, 3, 31), 1, "202402", "20240323"),
    D(2024, 3, 31): (D(2024, 3, 24), D(2024, 3, 31), 7, "202402", "20240329"),
    D(2024, 1, 1): (D(2023, 12, 31), D(2024, 1, 7), 1, "202312", "20231230"),
}


def test_date_labels(spark):
    df = spark.createDataFrame([(d,) for d in GOLDEN], "day date")
    out = df.select(
        "day",
        dates.last_sunday("day").alias("ls"),
        dates.week_end("day").alias("we"),
        dates.iso_weekday("day").alias("wd"),
        dates.previous_month_key("day").alias("pm"),
        dates.lagged_day_key("day").alias("lag"),
        dates.day_key("day").alias("dk"),
        dates.month_key("day").alias("mk"),
    ).collect()
    for r in out:
        assert (r.ls, r.we, r.wd, r.pm, r.lag) == GOLDEN[r.day]
        assert r.dk == r.day.strftime("%Y%m%d") and r.mk == r.day.strftime("%Y%m")


def test_parse_day_key_rejects_bad_keys(spark):
    keys = ["20240331", " 20240331 ", "2024-03-31", "20240231", "2024033", None, "abcdefgh"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(dates.parse_day_key("k")).collect()]
    assert got == [D(2024, 3, 31), D(2024, 3, 31), None, None, None, None, None]


def test_python_helpers():
    assert dates.last_sunday_before(D(2024, 5, 28)) == D(2024, 5, 26)
    assert dates.last_sunday_before(D(2024, 5, 26)) == D(2024, 5, 19)
    assert dates.sundays("2024-05-05", "2024-05-26") == [D(2024, 5, 5), D(2024, 5, 12), D(2024, 5, 19), D(2024, 5, 26)]
    with pytest.raises(ValueError):
        dates.require_sunday("2024-05-25")
    assert dates.as_date("20240526") == D(2024, 5, 26)


def test_week_end_matches_python_over_a_year(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(366)]
    df = spark.createDataFrame([(d,) for d in days], "day date")
    got = {r[0]: (r[1], r[2]) for r in df.select("day", dates.week_end("day"), dates.iso_weekday("day")).collect()}
    for d in days:
        assert got[d] == (d + dt.timedelta(days=7 - d.isoweekday()), d.isoweekday())
