"""Related URLs, changes of demand, active users, pauses and error bars."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans.activity import active_users, read_day_states, renew_day_states
from quarry.plans.related import _shared, related_urls
from quarry.plans.sessions import time_between_searches, valid_times
from quarry.plans.trends import success_rate_error_bars, word_demand_changes
from quarry.sources.tables import load_search_log


@pytest.mark.parametrize("busy", [2, 6, 1000])
def test_related_urls_do_not_depend_on_who_is_busy(spark, busy):
    rng = random.Random(4)
    rows = [(rng.randint(1, 40), f"u{int(rng.paretovariate(0.8)) % 60}") for _ in range(300)]
    rows += [(user, f"u{i}") for user in (50, 51, 52) for i in range(0, 90, user - 49)] + [(None, "u1"), (None, "u2"), (1, None), (1, "")]
    users = defaultdict(set)
    for user, url in rows:
        if user and url:
            users[url].add(user)
    wanted = {}
    for a in users:
        near = []
        for b in users:
            n = len(users[a] & users[b])
            if a != b and n > 1:
                near.append((-Fraction(n * n, len(users[b])), b, n))
        for rank, (_, b, n) in enumerate(sorted(near)[:4], 1):
            wanted[a, rank] = (b, n)
    got = related_urls(spark.createDataFrame(rows, "user_id long, click_url string"), k=4, busy=busy)
    assert {(r.click_url, r.rank): (r.related_url, r.n_users) for r in got.collect()} == wanted


def test_pairs_of_urls_are_counted_without_being_moved(spark):
    clicks = spark.createDataFrame([(user, url) for user in range(3) for url in range(5 + user)], "user_id long, url int")
    pairs = _shared(clicks, 4)
    assert {(r.a, r.b): r.n for r in pairs.collect()} == {(a, b): 3 if b < 5 else 2 for b in range(6) for a in range(b)}
    plan = pairs._jdf.queryExecution().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and all("hashpartitioning(part" in line or "hashpartitioning(user_id" in line for line in dealt)
    assert not any("hashpartitioning(part" in line and ", a#" in line for line in dealt)


def test_a_change_of_demand_is_dated(spark):
    # Made-up log: 'new' starts on the 11th day, 'same' is used every day.
    rows = [(u, "same other", f"2006-01-{d:02} 10:00:00") for d in range(1, 21) for u in range(30)]
    rows += [(u, "new", f"2006-01-{d:02} 10:00:00") for d in range(11, 21) for u in range(30)]
    found = {r.word: r for r in word_demand_changes(spark.createDataFrame(rows, "user_id long, query string, query_time string")).collect()}
    assert str(found["new"].change_day) == "2006-01-11" and found["new"].pct_before == 0
    assert abs(found["new"].pct_after - 100 / 3) < 1e-9 and found["new"].score > 100
    one_day = spark.createDataFrame(rows[:5], "user_id long, query string, query_time string")
    assert word_demand_changes(one_day).count() == 0


def test_changes_of_demand_come_from_uses_counted_once(spark):
    schema = "user_id long, query string, query_time string"
    # Made-up log: 'red' is used on three days and 'Car' from the second on.
    rows = [(u, q, f"2006-01-0{d} 10:00:00") for u in range(9) for d, q in ((1, "red"), (2, "red Car"), (3, "car  red"))]
    found = word_demand_changes(spark.createDataFrame(rows, schema))
    assert "Exchange" not in found._jdf.queryExecution().toString()
    # Repeated searches, and rows without a user, words or a real day, change nothing.
    odd = [(None, "car", "2006-01-01 10:00:00"), (1, None, "2006-01-01 10:00:00"), (1, " ", "2006-01-04 10:00:00")]
    odd += [(1, "car", None), (1, "car", "2006-02-30 10:00:00"), (1, "car", "")]
    again = word_demand_changes(spark.createDataFrame(rows + rows[:12] + odd, schema))
    assert sorted(again.collect()) == sorted(found.collect()) and {r.word: r.n for r in found.collect()} == {"red": 27, "car": 18}
    assert word_demand_changes(spark.createDataFrame(odd, schema)).count() == 0


def test_active_users_grow_by_batches(spark, sf0001, tmp_path):
    log = load_search_log(spark, sf0001)
    path = str(tmp_path / "states")
    late = F.col("query_time") >= "2006-02-10"
    renew_day_states(spark, path, log.where(~late))
    old = {f: os.path.getmtime(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("day=")}
    for _ in range(2):
        renew_day_states(spark, path, log.where(late))
    assert all(os.path.getmtime(os.path.join(path, f)) == t for f, t in old.items() if f < "day=2006-02-10")

    users = defaultdict(set)
    for r in valid_times(log).select("user_id", F.to_date("ts").alias("day")).distinct().collect():
        users[r.day.toordinal()].add(r.user_id)
    got = {r.day.toordinal(): r for r in active_users(read_day_states(spark, path)).collect()}
    assert got.keys() >= users.keys()
    for day, r in got.items():
        for n, length in ((r.n_users_7, 7), (r.n_users_28, 28)):
            exact = len(set().union(*[users[d] for d in range(day - length + 1, day + 1) if d in users]))
            assert abs(n - exact) <= max(1, 0.05 * exact)


def test_pauses_by_hour(spark, sf0001):
    log = load_search_log(spark, sf0001)
    times = defaultdict(set)
    for r in valid_times(log).collect():
        times[r.user_id].add(r.ts)
    pauses = defaultdict(list)
    for one in times.values():
        ordered = sorted(one)
        for a, b in zip(ordered, ordered[1:]):
            pauses[a.hour].append((b - a).total_seconds())
    got = {r.hour: r for r in time_between_searches(log).collect()}
    assert got.keys() == pauses.keys()
    for hour, values in pauses.items():
        row, values = got[hour], np.array(values)
        assert row.n_pauses == len(values)
        for q, limit in ((50, row.p50), (90, row.p90), (99, row.p99)):
            assert 100 * (values < limit).mean() <= q + 1 and 100 * (values <= limit).mean() >= q - 1


def test_error_bars_hold_the_middle_of_all_draws(spark):
    rng = np.random.default_rng(6)
    # Made-up log: 80 users with 1 to 9 rows each, a day with one user, and days without a label.
    rows = [(int(u), "2006-01-01 x", "http://a.test" if rng.random() < 0.3 else None) for u in range(80) for _ in range(rng.integers(1, 10))]
    rows += [(7, "2006-01-02 x", url) for url in ("http://a.test", "", None)] + [(None, None, None), (1, None, "http://a.test")]
    log = spark.createDataFrame(rows, "user_id long, query_time string, click_url string")
    found = {r.day: r for r in success_rate_error_bars(log).collect()}
    assert found == {r.day: r for r in success_rate_error_bars(log).collect()}
    assert found["2006-01-02"][1:] == (3, 100 / 3, 100 / 3, 100 / 3)
    assert (found[None].n_rows, found[None].low, found[None].high) == (2, 0, 100)
    day = found["2006-01-01"]
    n = Counter(u for u, d, _ in rows if d == "2006-01-01 x")
    clicks = Counter(u for u, d, url in rows if d == "2006-01-01 x" and url)
    weights = rng.poisson(1, (200_000, 80))
    shares = 100 * weights @ np.array([clicks[u] for u in range(80)]) / (weights @ np.array([n[u] for u in range(80)]))
    assert 0.01 <= (shares <= day.low).mean() and (shares < day.low).mean() <= 0.05
    assert 0.01 <= (shares >= day.high).mean() and (shares > day.high).mean() <= 0.05
