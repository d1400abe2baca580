"""Visitor reports and customer scores against plain SQL, also on a log where one visitor has most rows."""

import random

import pandas as pd
import pytest

from tests.helpers import assert_matches_sql
from weft.plans import amounts, amounts_sql, visits, visits_sql

JOBS = [
    (visits.visit_sessions_job, visits_sql.VISIT_SESSIONS),
    (visits.next_steps_job, visits_sql.PAGE_NEXT_STEPS),
    (visits.visitor_retention_job, visits_sql.VISITOR_RETENTION),
    (visits.conversion_funnel_job, visits_sql.CONVERSION_FUNNEL),
    (amounts.customer_value_scores_job, amounts_sql.CUSTOMER_VALUE_SCORES),
]


@pytest.fixture(scope="module")
def busy(tmp_path_factory):
    """Made-up tables in which one user has two thirds of all rows."""
    rng, folder = random.Random(2), tmp_path_factory.mktemp("busy")
    start, hour = 1_793_500_000_000, 3_600_000
    rows = []
    for _ in range(6000):
        user = rng.choice([1, 1, 1, 1, 2, 3, 4, None])
        time = rng.choice([start + rng.randrange(60 * hour), start + rng.randrange(90) * hour // 2, None if rng.random() < 0.1 else -rng.randrange(hour)])
        rows.append((f"2026-11-{rng.randint(1, 4)}", time, user, rng.randint(1, 9), rng.choice(["java", "Java", None]),
                     rng.choice(["View", "View", "View", "Register", "view", None])))
    logs = pd.DataFrame(rows, columns=["log_date", "ts_millis", "user_id", "page_id", "channel", "action"])
    logs.astype({"ts_millis": "Int64", "user_id": "Int64"}).to_parquet(f"{folder}/page_logs.parquet", index=False)
    lines = [f"2026-11-{rng.randint(1, 9)},{rng.choice([7, 7, 7, rng.randint(10, 60)])},u,{rng.choice([5, 5, -3, rng.randint(0, 99)])}" for _ in range(900)]
    pd.DataFrame({"line": [*lines, "x", "2026-11-1,,u,5"]}).to_parquet(f"{folder}/amount_log.parquet", index=False)
    return str(folder)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
@pytest.mark.parametrize("which", ["sf0.01", "odd", "busy"])
def test_report_matches_sql(spark, data_root, busy, job, sql, which):
    folder = busy if which == "busy" else f"{data_root}/{which}"
    assert_matches_sql(job(spark, folder), folder, sql)


def test_one_day_of_the_funnel(spark, busy):
    whole = visits.conversion_funnel_job(spark, busy).where("day = '2026-11-02'").collect()
    assert sorted(visits.conversion_funnel_job(spark, busy, "2026-11-02").collect(), key=str) == sorted(whole, key=str)


def test_extreme_times_and_empty_tables(spark, busy):
    logs = spark.createDataFrame([("2026-11-1", t, 1, 5, "c", "View") for t in (-2**63, 2**63 - 1, 2**63 - 1)],
                                 "log_date string, ts_millis bigint, user_id bigint, page_id bigint, channel string, action string")
    assert sorted(r.views for r in visits.visit_sessions(logs).collect()) == [1, 2]
    for report in (visits.visit_sessions, visits.next_steps, visits.visitor_retention, visits.conversion_funnel):
        assert report(logs.limit(0)).count() == 0
    nobody = spark.createDataFrame([], "day date, user_id string, amount bigint")
    assert amounts.customer_value_scores(nobody).count() == 0
