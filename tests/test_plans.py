"""Physical-plan properties that keep the analyses scalable."""

from __future__ import annotations

import pytest

from quarry import jobs


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


ROW_WISE = [
    "queries_per_day",
    "queries_per_week",
    "success_rate",
    "popular_urls",
    "popular_words",
    "title_coverage_any",
    "initial_histogram",
    "sampled_histogram_50",
    "lexicon",
    "strip_query_stopwords",
    "search_sessions",
    "top_words_per_day",
]


@pytest.mark.parametrize("name", ROW_WISE)
def test_no_python_in_the_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_header_filter_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(jobs.success_rate(spark, sf0001))
    assert "DataFilters: [NOT (query_time" in plan
    assert "ReadSchema: struct<query_time:string,click_url:string>" in plan


def test_per_group_limits_trim_before_the_shuffle(spark, sf0001):
    for name in ("top_words_per_day", "sampled_histogram_1000"):
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_ranks_are_dense_with_extra_columns(spark):
    from quarry.operators.ranking import global_rank

    rows = spark.range(20_000).selectExpr("id % 5000 as k", "id", "uuid() as other").repartition(7)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = global_rank(rows, ["k", "id"]).orderBy("rank").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert [r["rank"] for r in got] == list(range(1, 20_001))
    assert [(r.k, r.id) for r in got] == sorted((r.k, r.id) for r in got)


def test_distinct_counts_are_combined_map_side(spark, sf0001):
    plan = _plan(jobs.popular_urls(spark, sf0001))
    assert "partial_count" in plan or "merge_count" in plan



@pytest.mark.parametrize(
    "name",
    ["user_activity", "distinct_users_per_day", "distinct_queries_per_day", "url_click_counts", "title_duplicates"],
)
def test_rows_and_distinct_counts_do_not_expand_rows(spark, sf0001, name):
    assert "Expand" not in _plan(getattr(jobs, name)(spark, sf0001))


@pytest.mark.parametrize("name", ["popular_words", "lexicon", "lexicon_with_duplicates", "title_word_frequency"])
def test_only_partition_counts_meet_in_one_task(spark, sf0001, name):
    lines = _plan(getattr(jobs, name)(spark, sf0001)).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        assert "output=[_part" in lines[i + 1]


def test_words_are_not_moved_to_a_small_vocabulary(spark, sf0001):
    found = jobs.found_query_words(spark, sf0001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_log_rows_are_dealt_out_before_they_are_counted(spark, sf0001):
    plan = jobs.duplicate_log_rows(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan.split("Exchange")[1]


def test_first_days_of_words_are_found_without_sorting_their_occurrences(spark, sf0001):
    assert "SortAggregate" not in _plan(jobs.new_words_per_day(spark, sf0001))
