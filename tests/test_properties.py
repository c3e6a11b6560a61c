"""Laws that hold for any log: generated logs with dirty values."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.plans import coverage, titles, volume, words

SCHEMA = "user_id long, query string, query_time string, item_rank int, click_url string, src_file string"

# Made-up values, including malformed times, blank queries and header rows.
TIMES = st.sampled_from(
    ["2005-12-31 23:00:00", "2006-01-01 00:10:00", "2006-02-30 10:00:00", "2006-1-5 01:00:00",
     "12/31/2005 00:00:00", "2006", "", None, "QueryTime", "2006-12-31 12:00:00"]
)
QUERIES = st.sampled_from(["the spark", "Spark  zzz", "", " ", None, "new york", "é ß", '"q', "of of of"])
URLS = st.sampled_from([None, "", "http://a.example/", "http://A.example/", "http://b.test"])
ROWS = st.lists(
    st.tuples(st.sampled_from([None, 1, 2, 3]), QUERIES, TIMES, st.sampled_from([None, 1, 2]), URLS),
    min_size=0,
    max_size=25,
)
TITLES = st.lists(st.sampled_from(["The_Spark", "New_York", "zzz", "_", "Éclair", "a\tb_c", "of"]), max_size=8)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _log(spark, rows):
    df = spark.createDataFrame([r + ("f",) for r in rows], SCHEMA)
    return df.where(~F.col("query_time").eqNullSafe("QueryTime"))


def _titles(spark, ts):
    return spark.createDataFrame([("t", i, t) for i, t in enumerate(ts)], "src_file string, line_no long, title string")


@SETTINGS
@given(rows=ROWS)
def test_day_and_week_counts_sum_to_rows(spark, rows):
    log = _log(spark, rows)
    n = log.count()
    for counts in (volume.queries_per_day(log), volume.queries_per_week(log), volume.queries_per_week(log, True)):
        assert (counts.agg(F.sum("n")).first()[0] or 0) == n


@SETTINGS
@given(rows=ROWS, ts=TITLES)
def test_found_and_missing_partition_the_occurrences(spark, rows, ts):
    log, t = _log(spark, rows), _titles(spark, ts)
    total = words.word_occurrences(log).count()
    found = coverage.found_query_words(log, t).count()
    missing = coverage.missing_query_words(log, t).count()
    assert found + missing == total
    any_ = coverage.title_coverage(log, t, "any").first()
    all_ = coverage.title_coverage(log, t, "all").first()
    assert all_.n_found <= any_.n_found <= any_.n_searches


@SETTINGS
@given(rows=ROWS)
def test_cleaning_twice_changes_nothing(spark, rows):
    log = _log(spark, rows)
    stops = ["the", "of", "", "The"]
    once = words.strip_query_stopwords(log, stops)
    twice = words.strip_query_stopwords(once, stops)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


@SETTINGS
@given(ts=TITLES)
def test_histogram_shares_and_large_samples(spark, ts):
    t = _titles(spark, ts)
    hist = titles.initial_histogram(t)
    pct = hist.agg(F.sum("pct")).first()[0]
    assert pct is None or abs(pct - 100.0) < 1e-9
    sample = titles.sampled_histogram(t, 1000)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, hist.collect()))


@SETTINGS
@given(rows=ROWS)
def test_results_survive_repartitioning(spark, rows):
    log = _log(spark, rows)
    spread = log.repartition(5)
    a = words.popular_words(log).collect()
    b = words.popular_words(spread).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(r["rank"] for r in a) == list(range(1, len(a) + 1))
