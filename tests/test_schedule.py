"""Test the report comparing the load log with the monthly schedule, using hand-computed results."""

from datetime import datetime

from officine.reports.schedule import missed_refreshes
from officine.schemas import FEEDS
from tests.helpers import make_catalogue, rows


def test_reports_outcome_for_each_month_from_first_to_last_attempt(spark):
    just_before_due = datetime(2025, 1, 1, 6, 59, 59, 999999)
    end_of_due_day = datetime(2025, 1, 1, 23, 59)
    attempts = [
        ("smr", "ok", datetime(2025, 3, 1, 7)),
        ("smr", None, datetime(2025, 3, 1, 7)),
        ("smr", "OK", datetime(2025, 1, 20)),
        ("smr", "OK", end_of_due_day),
        ("smr", "ERROR", datetime(2025, 1, 1, 7)),
        ("smr", "OK", just_before_due),
        ("SMR", "OK", datetime(2020, 1, 1)),
        (None, "OK", datetime(2030, 1, 1)),
    ]
    log = [
        dict(zip(("table_name", "status", "executed_at"), attempt))
        for attempt in attempts
    ]
    result_df = missed_refreshes(make_catalogue(spark, scrape_log=log))
    assert sorted(rows(result_df.filter("table_name = 'smr'").drop("table_name"))) == [
        (datetime(2024, 12, 1, 7), 1, just_before_due, "late"),
        (datetime(2025, 1, 1, 7), 3, end_of_due_day, "on_time"),
        (datetime(2025, 2, 1, 7), 0, None, "missed"),
        (datetime(2025, 3, 1, 7), 2, None, "failed"),
    ]
    assert rows(result_df.filter("table_name != 'smr'").groupBy("outcome").count()) == [
        ("missed", 4 * (len(FEEDS) - 1))
    ]
