"""Run ledger: calendar rows, latest monthly token and ledger checks."""

import datetime as dt

from subweek.operators import control

D = dt.date
W = D(2024, 3, 24)


def _tokens(spark, rows):
    return spark.createDataFrame(rows, "token string, process_key string")


BASE = [("ABTMEN", "20240131"), ("ABTMEN", "20240229"), ("ABTSEM", "20240317")]


def test_week_calendar_golden(spark):
    row = control.week_calendar(_tokens(spark, BASE), W).collect()
    assert [tuple(r) for r in row] == [(D(2024, 3, 18), W, D(2024, 2, 29), "VA")]
    later = _tokens(spark, BASE + [("ABTMEN", "20240331")])
    assert control.week_calendar(later, W).first().last_monthly_date == D(2024, 3, 31)
    assert control.week_calendar(later, W, as_of=True).first().last_monthly_date == D(2024, 2, 29)
    none = _tokens(spark, [("ABTSEM", "20240317")])
    rows = control.week_calendar(none, W).collect()
    assert len(rows) == 1 and rows[0].last_monthly_date is None and rows[0].status == "VA"


def test_dirty_keys_are_ignored(spark):
    dirty = _tokens(spark, [("ABTMEN", "2024-04-30"), ("ABTMEN", "20240230"), ("ABTMEN", " 20240131 "), ("abtmen", "20240331")])
    assert control.week_calendar(dirty, W).first().last_monthly_date == D(2024, 1, 31)


def test_ledger_check_states(spark):
    rows = [("ABTSEM", "20240303"), ("ABTSEM", "20240317"), ("ABTSEM", "20240317"), ("ABTSEM", "20240320"), ("ABTSEM", "20240331")]
    got = {r.week_end: (r.tokens, r.state) for r in control.ledger_check(_tokens(spark, rows)).collect()}
    assert got == {
        D(2024, 3, 3): (1, "OK"),
        D(2024, 3, 10): (0, "MISSING"),
        D(2024, 3, 17): (2, "REPEATED"),
        D(2024, 3, 20): (1, "NOT_SUNDAY"),
        D(2024, 3, 24): (0, "MISSING"),
        D(2024, 3, 31): (1, "OK"),
    }


def test_calendar_rows_as_of_each_week(spark):
    weeks = control.week_frame(spark, D(2024, 2, 25), D(2024, 3, 10))
    got = {r.week_end: r.last_monthly_date for r in control.calendar_rows(_tokens(spark, BASE), weeks).collect()}
    assert got == {D(2024, 2, 25): D(2024, 1, 31), D(2024, 3, 3): D(2024, 2, 29), D(2024, 3, 10): D(2024, 2, 29)}
