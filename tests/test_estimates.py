"""Approximate analyses stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry import jobs
from quarry.plans import estimates, volume, words
from quarry.sources.tables import load_search_log


def test_distinct_users_per_url_within_bounds(spark, sf001):
    est = {r.click_url: r.n_users_est for r in jobs.approx_distinct_users_per_url(spark, sf001).collect()}
    exact = {r.click_url: r.n_users for r in volume.url_reach(load_search_log(spark, sf001)).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[u] - exact[u]) / exact[u] for u in exact if exact[u] > 0]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_distinct_users_per_day_within_bounds(spark, sf001):
    got = {r.day: (r.n_rows, r.n_users_est) for r in jobs.approx_distinct_users_per_day(spark, sf001).collect()}
    exact = {r.day: (r.n_rows, r.n_users) for r in jobs.distinct_users_per_day(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for day, (rows, users) in exact.items():
        assert got[day][0] == rows
        assert abs(got[day][1] - users) <= 0.05 * users


def test_heavy_words_against_exact_counts(spark, sf001):
    log = load_search_log(spark, sf001)
    exact = {r.word: r.n for r in words.word_counts(words.word_occurrences(log)).collect()}
    total = sum(exact.values())
    got = {r.word: r.n_est for r in jobs.approx_heavy_words(spark, sf001).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    for w, n in got.items():
        assert abs(n - exact[w]) <= 0.0001 * total


def test_heavy_words_among_more_words_than_the_sketch_holds(spark):
    # Made-up words: two hot ones among 150,000 rare ones.
    rare = spark.range(150_000).select(F.concat(F.lit("w"), "id").alias("query"))
    hot = spark.range(3_000).select(F.lit("hot warm").alias("query"))
    log = rare.union(hot).select(
        F.lit(1).cast("long").alias("user_id"), "query", F.lit("2006-01-01 00:00:00").alias("query_time"),
        F.lit(None).cast("int").alias("item_rank"), F.lit(None).cast("string").alias("click_url"), F.lit("f").alias("src_file"),
    )
    got = {r.word: r.n_est for r in estimates.approx_heavy_words(log).collect()}
    assert set(got) == {"hot", "warm"} and all(abs(n - 3_000) <= 20 for n in got.values())
