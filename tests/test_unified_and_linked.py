"""The unified log against plain SQL, and linked accounts against a search through the graph."""

import random
from collections import defaultdict
from datetime import datetime

import pytest

from tests.helpers import assert_matches_sql, duck
from weft.plans import clicks, unified_log, unified_log_sql

AD_CLICKS = "user_id string, ip string, arrival_ts timestamp"


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_unified_log_matches_sql(spark, data_root, which, tmp_path):
    folder = f"{data_root}/{which}"
    table = unified_log.unified_weblog_job(spark, folder, str(tmp_path))
    assert_matches_sql(table, folder, unified_log_sql.UNIFIED_WEBLOG)
    rejected = spark.read.parquet(f"{tmp_path}/rejected_messages").count()
    valid = unified_log.checked_messages(spark.read.parquet(f"{folder}/log_messages.parquet")).where("valid").count()
    assert rejected + valid == duck(folder, "SELECT COUNT(*) FROM log_messages WHERE topic = 'userlogs'")[0][0]
    assert_matches_sql(unified_log.unified_weblog_job(spark, folder, str(tmp_path)), folder, unified_log_sql.UNIFIED_WEBLOG)


def groups_by_search(rows, cap=100):
    """Groups of accounts, found from address to address."""
    loads, users, addresses = defaultdict(int), defaultdict(set), defaultdict(set)
    for user, ip, at in rows:
        loads[ip, at.date()] += 1
    busy = {ip for (ip, _), n in loads.items() if n > cap}
    for user, ip, _ in rows:
        if ip is not None and ip not in busy and user not in (None, "null"):
            users[ip].add(user)
            addresses[user].add(ip)
    found = {}
    for user in sorted(addresses, key=str.encode):
        group, new = {user}, [user]
        while new and user not in found:
            more = {u for x in new for ip in addresses[x] for u in users[ip]} - group
            group |= more
            new = list(more)
        if user not in found and len(group) > 1:
            found |= {u: (user, len(group)) for u in group}
    return {(u, *rest) for u, rest in found.items()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_linked_accounts(spark, data_root, which):
    folder = f"{data_root}/{which}"
    rows = duck(folder, "SELECT user_id, ip, CAST(arrival_ts AS TIMESTAMP) FROM ad_click_log")
    assert {tuple(r) for r in clicks.linked_accounts_job(spark, folder).collect()} == groups_by_search(rows)


def test_a_chain_and_a_shared_address(spark):
    rng, day = random.Random(1), datetime(2026, 11, 3, 12)  # the clicks are made up
    rows = [(f"c{k + j:03}", f"chain{k}", day) for k in range(60) for j in (0, 1)]
    rows += [(f"s{rng.randrange(900)}", "shared", datetime(2026, 11, 1 + k % 25, 12)) for k in range(1500)]
    rows += [(f"b{k}", "bot", day) for k in range(101)] + [("alone", "own", day), ("null", "own", day), (None, "own", day), ("x", None, day)]
    got = {tuple(r) for r in clicks.linked_accounts(spark.createDataFrame(rows, AD_CLICKS)).collect()}
    assert got == groups_by_search(rows) and ("c060", "c000", 61) in got
    assert clicks.linked_accounts(spark.createDataFrame([], AD_CLICKS)).count() == 0
