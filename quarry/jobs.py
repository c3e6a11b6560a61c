"""Runnable analyses over a folder of Parquet tables.

Each function takes a session and a data folder holding ``query_log``,
``log_lines``, ``title_lines`` and ``stop_words`` (one ``<name>.parquet``
each) and returns the analysis as a DataFrame. Jobs that must write
(exactly-once appends, text round trips, streams) put their files in a new folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import (
    activity,
    clickgraph,
    coverage,
    demand,
    estimates,
    exports,
    ingest,
    modeling,
    phrases,
    related,
    sessions,
    spelling,
    titles,
    trends,
    volume,
    words,
)
from quarry.session import scratch_dir
from quarry.streaming import analyses
from quarry.sources.tables import (
    load_log_lines,
    load_raw_log,
    load_search_log,
    load_stop_words,
    load_title_lines,
    stop_word_list,
    stop_word_set as _stop_word_set,
)

# --- search volume ---------------------------------------------------------


def queries_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.queries_per_day(load_search_log(spark, data_dir))


def queries_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.queries_per_week(load_search_log(spark, data_dir))


def queries_per_week_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.queries_per_week(load_search_log(spark, data_dir), week_year=True)


def week_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.week_labels(load_search_log(spark, data_dir))


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.success_rate(load_search_log(spark, data_dir))


def success_rate_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.success_rate_per_day(load_search_log(spark, data_dir))


def success_rate_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.success_rate_per_week(load_search_log(spark, data_dir))


def distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.distinct_users_per_day(load_search_log(spark, data_dir))


def distinct_users_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.distinct_users_per_week(load_search_log(spark, data_dir))


def popular_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.popular_urls(load_search_log(spark, data_dir))


def popular_urls_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.popular_urls_per_week(load_search_log(spark, data_dir))


def url_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.url_click_counts(load_search_log(spark, data_dir))


def top_urls_by_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.top_urls_by_users(load_search_log(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.user_activity(load_search_log(spark, data_dir))


def click_rank_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.click_rank_distribution(load_search_log(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.hourly_profile(load_search_log(spark, data_dir))


def query_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.query_length_distribution(load_search_log(spark, data_dir))


def distinct_queries_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.distinct_queries_per_day(load_search_log(spark, data_dir))


def query_url_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.query_url_clicks(load_search_log(spark, data_dir))


def abandonment_rate_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.abandonment_rate_per_day(load_search_log(spark, data_dir))


def click_position_by_query_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume.click_position_by_query_length(load_search_log(spark, data_dir))


# --- query words -------------------------------------------------------------


def _stops(spark: SparkSession, data_dir: str) -> list[str]:
    return stop_word_list(load_stop_words(spark, data_dir))


def popular_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.popular_words(load_search_log(spark, data_dir))


def popular_words_no_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.popular_words_no_stopwords(load_search_log(spark, data_dir), _stops(spark, data_dir))


def stopword_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.stopword_share(load_search_log(spark, data_dir), _stops(spark, data_dir))


def top_words_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.top_words_per_day(load_search_log(spark, data_dir))


def query_initial_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.query_initial_histogram(load_search_log(spark, data_dir))


def query_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.query_lexicon(load_search_log(spark, data_dir))


def new_words_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.new_words_per_day(load_search_log(spark, data_dir))


def strip_query_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.strip_query_stopwords(load_search_log(spark, data_dir), _stops(spark, data_dir))


def stop_word_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stop_word_set(load_stop_words(spark, data_dir))


# --- title coverage ------------------------------------------------------------


def title_coverage_any(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.title_coverage(load_search_log(spark, data_dir), load_title_lines(spark, data_dir), "any")


def title_coverage_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.title_coverage(load_search_log(spark, data_dir), load_title_lines(spark, data_dir), "all")


def mark_query_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.mark_query_words(load_search_log(spark, data_dir), load_title_lines(spark, data_dir))


def found_query_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.found_query_words(load_search_log(spark, data_dir), load_title_lines(spark, data_dir))


def missing_query_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.missing_query_words(load_search_log(spark, data_dir), load_title_lines(spark, data_dir))


def search_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.search_verdicts(load_search_log(spark, data_dir), load_title_lines(spark, data_dir))


def coverage_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.coverage_per_day(load_search_log(spark, data_dir), load_title_lines(spark, data_dir))


def top_missing_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.top_missing_words(load_search_log(spark, data_dir), load_title_lines(spark, data_dir))


def title_coverage_no_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.title_coverage_no_stopwords(
        load_search_log(spark, data_dir), load_title_lines(spark, data_dir), _stops(spark, data_dir)
    )


# --- titles --------------------------------------------------------------------


def initial_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.initial_histogram(load_title_lines(spark, data_dir))


def initial_histogram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.initial_histogram_report(load_title_lines(spark, data_dir))


def sampled_histogram_50(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.sampled_histogram(load_title_lines(spark, data_dir), 50)


def sampled_histogram_1000(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.sampled_histogram(load_title_lines(spark, data_dir), 1000)


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.lexicon(load_title_lines(spark, data_dir))


def lexicon_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.lexicon_with_duplicates(load_title_lines(spark, data_dir))


def strip_title_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.strip_title_stopwords(load_title_lines(spark, data_dir), _stops(spark, data_dir))


def lexicon_without_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.lexicon_without_stopwords(load_title_lines(spark, data_dir), _stops(spark, data_dir))


def initial_histogram_no_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.initial_histogram_no_stopwords(load_title_lines(spark, data_dir), _stops(spark, data_dir))


def title_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_word_frequency(load_title_lines(spark, data_dir))


def title_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_duplicates(load_title_lines(spark, data_dir))


def title_prefix_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_prefix_index(load_title_lines(spark, data_dir))


# --- demand --------------------------------------------------------------------


def article_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.article_demand(load_search_log(spark, data_dir), load_title_lines(spark, data_dir))


def rising_words_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.rising_words_per_week(load_search_log(spark, data_dir))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.hourly_volume_forecast(load_search_log(spark, data_dir))


# --- exports -------------------------------------------------------------------


def search_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.search_table(load_search_log(spark, data_dir), scratch_dir(spark, "search_table"))


def shareable_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.shareable_log(load_search_log(spark, data_dir), scratch_dir(spark, "shareable_log"))


# --- raw batches -----------------------------------------------------------------


def ingest_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_log_lines(load_log_lines(spark, data_dir))


def validate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validate_log_lines(load_log_lines(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.validation_summary(load_log_lines(spark, data_dir))


def duplicate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.duplicate_log_lines(load_log_lines(spark, data_dir))


def duplicate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.duplicate_log_rows(load_raw_log(spark, data_dir))


def append_log_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored log with the raw batch, running the append twice.

    The stored log is the table's read-only base (it is not copied); the
    second append must add nothing. The table's rows are returned.
    """
    table = scratch_dir(spark, "append_log_batch")
    lines = load_log_lines(spark, data_dir)
    ingest.append_log_batch(spark, table, lines)
    ingest.append_log_batch(spark, table, lines)
    return ingest.read_log_table(spark, table, base=load_raw_log(spark, data_dir))


def nightly_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw batch into the stored log and report on all days."""
    folder = scratch_dir(spark, "nightly_log_load")
    return ingest.nightly_log_load(spark, folder, load_log_lines(spark, data_dir), load_raw_log(spark, data_dir))


def original_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.original_count_check(load_log_lines(spark, data_dir))


def incremental_queries_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored log's day counts, then merge the raw batch into them twice."""
    state = scratch_dir(spark, "incremental_queries_per_day")
    ingest.save_day_counts(spark, state, load_raw_log(spark, data_dir))
    lines = load_log_lines(spark, data_dir)
    ingest.merge_day_counts(spark, state, lines)
    ingest.merge_day_counts(spark, state, lines)
    return ingest.read_day_counts(spark, state)


def day_counts_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(scratch_dir(spark, "day_counts_text_roundtrip"), "day_counts")
    return ingest.day_counts_text_roundtrip(spark, load_search_log(spark, data_dir), path)


# --- sessions --------------------------------------------------------------------


def search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.search_sessions(load_search_log(spark, data_dir))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_length_distribution(load_search_log(spark, data_dir))


def query_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.query_reformulations(load_search_log(spark, data_dir))


def time_between_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.time_between_searches(load_search_log(spark, data_dir))


# --- words that belong together, related URLs and trends ---------------------------


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spelling.spelling_suggestions(load_search_log(spark, data_dir), load_title_lines(spark, data_dir))


def query_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrases.query_segmentation(load_search_log(spark, data_dir), load_title_lines(spark, data_dir))


def query_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrases.query_phrases(load_search_log(spark, data_dir))


def words_searched_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrases.words_searched_together(load_search_log(spark, data_dir))


def related_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return related.related_urls(load_search_log(spark, data_dir))


def word_demand_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.word_demand_changes(load_search_log(spark, data_dir))


def success_rate_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.success_rate_error_bars(load_search_log(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a state for every day of the log, and report on the last 7 and 28 days from the states."""
    states = os.path.join(scratch_dir(spark, "active_users"), "states")
    activity.renew_day_states(spark, states, load_search_log(spark, data_dir))
    return activity.active_users(activity.read_day_states(spark, states))


# --- estimates -------------------------------------------------------------------


def approx_distinct_users_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_users_per_url(load_search_log(spark, data_dir))


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_users_per_day(load_search_log(spark, data_dir))


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_heavy_words(load_search_log(spark, data_dir))


# --- streams -----------------------------------------------------------------------
# The stored tables are read as a stream of arriving files. A table is one file
# or a folder of part files; a path pattern covers both.

FILES_PER_BATCH = 1_000


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.log_stream(spark, f"{data_dir}/query_log*.parquet", files_per_batch=FILES_PER_BATCH)


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_dir(spark, name)
    return os.path.join(base, "result"), os.path.join(base, "checkpoint")


def stream_queries_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    result, checkpoint = _stream_dirs(spark, "stream_queries_per_day")
    return analyses.running_day_counts(_log_stream(spark, data_dir), result, checkpoint)


def stream_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    result, checkpoint = _stream_dirs(spark, "stream_success_rate")
    return analyses.running_success_rate(_log_stream(spark, data_dir), result, checkpoint)


def stream_popular_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    result, checkpoint = _stream_dirs(spark, "stream_popular_urls")
    return analyses.running_url_reach(_log_stream(spark, data_dir), result, checkpoint)


def stream_popular_words(spark: SparkSession, data_dir: str) -> DataFrame:
    result, checkpoint = _stream_dirs(spark, "stream_popular_words")
    return analyses.running_word_counts(_log_stream(spark, data_dir), result, checkpoint)


def stream_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    result, checkpoint = _stream_dirs(spark, "stream_distinct_users_per_day")
    return analyses.running_users_per_day(_log_stream(spark, data_dir), result, checkpoint)


def stream_title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    result, checkpoint = _stream_dirs(spark, "stream_title_coverage")
    stream = _log_stream(spark, data_dir)
    return analyses.running_title_coverage(stream, load_title_lines(spark, data_dir), result, checkpoint)


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    result, checkpoint = _stream_dirs(spark, "stream_search_sessions")
    return analyses.running_sessions(_log_stream(spark, data_dir), result, checkpoint)


def stream_ingest_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    result, checkpoint = _stream_dirs(spark, "stream_ingest_log_lines")
    return analyses.ingest_lines_stream(analyses.lines_stream(spark, f"{data_dir}/log_lines*.parquet", files_per_batch=FILES_PER_BATCH), result, checkpoint)


def stream_hourly_counts_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    result, checkpoint = _stream_dirs(spark, "stream_hourly_counts_watermark")
    stream = _log_stream(spark, data_dir)
    return analyses.hourly_counts_with_watermark(stream, result, checkpoint)


# --- click graph ---------------------------------------------------------------------


def click_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickgraph.click_graph_components(load_search_log(spark, data_dir))


def click_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return clickgraph.click_graph_rank(load_search_log(spark, data_dir))


# --- models ------------------------------------------------------------------------


def click_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored log, score the searches of the raw batch."""
    batch = ingest.ingest_log_lines(load_log_lines(spark, data_dir))
    return modeling.click_prediction(load_search_log(spark, data_dir), batch)


def query_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.query_topic_clusters(load_search_log(spark, data_dir))
