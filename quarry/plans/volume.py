"""Search volume, click success and URL reach over the search log.

Every function takes the log without its header rows (see
:func:`quarry.sources.tables.search_log`) and counts log *rows*: a search
with two clicked results counts twice, repeated rows each count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.classify import has_click, percent
from quarry.functions.text import normalised_query, word_count
from quarry.functions.time import day_label, strict_timestamp, week_label, week_year_label
from quarry.operators.ranking import top_k
from quarry.operators.relational import count_by, having_more_than, ratio_row, share_of_total
from quarry.plans.sql_parts import (
    CLICK,
    DAY,
    LOG_CTE,
    normalised_query as _nq,
    percent as _pct,
    strict_timestamp as _ts,
    week_label as _week,
    week_year_label as _week_year,
)

# Users a URL must exceed to count as popular.
POPULAR_MORE_THAN = 15


def queries_per_day(log: DataFrame) -> DataFrame:
    """Rows per day label (text before the first space, unvalidated)."""
    return count_by(log, day_label("query_time").alias("day"))


def _daily(log: DataFrame, *keys) -> DataFrame:
    """Rows and click rows per day (and extra keys), before week labelling.

    A week label depends only on the day, so weekly results first aggregate
    to days (combined map-side) and parse the few distinct days afterwards,
    instead of parsing the date of every row.
    """
    return log.groupBy(day_label("query_time").alias("day"), *keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(has_click()).alias("n_success")
    )


def queries_per_week(log: DataFrame, week_year: bool = False) -> DataFrame:
    """Rows per US week label; unparseable days count under 'problem'.

    With ``week_year`` the label uses the year of the week's Saturday, so the
    last days of December are not merged into week 1 of the same year.
    """
    label = week_year_label if week_year else week_label
    days = log.groupBy(day_label("query_time").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return days.groupBy(label("day").alias("week")).agg(F.sum("n").cast("long").alias("n"))


def week_labels(log: DataFrame) -> DataFrame:
    """Day, week and week-year label of every distinct time value.

    Labels depend only on the day, so they are computed once per distinct
    day and joined back (null-safe) to the distinct times.
    """
    times = log.select("query_time").distinct().withColumn("day", day_label("query_time"))
    days = times.select("day").distinct().select(
        F.col("day").alias("d"),
        week_label("day").alias("week"),
        week_year_label("day").alias("week_year"),
    )
    return times.join(days, times["day"].eqNullSafe(days["d"]), "left").select(
        "query_time", "day", "week", "week_year"
    )


def success_rate(log: DataFrame) -> DataFrame:
    """One row: rows, rows with a click, and their percentage."""
    return ratio_row(log, has_click(), "n_rows", "n_success")


def _success_by(log: DataFrame, key) -> DataFrame:
    return log.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(has_click()).alias("n_success")
    ).withColumn("pct", percent("n_success", "n_rows"))


def success_rate_per_day(log: DataFrame) -> DataFrame:
    return _success_by(log, day_label("query_time").alias("day"))


def success_rate_per_week(log: DataFrame) -> DataFrame:
    weeks = _daily(log).groupBy(week_label("day").alias("week")).agg(
        F.sum("n_rows").cast("long").alias("n_rows"), F.sum("n_success").cast("long").alias("n_success")
    )
    return weeks.withColumn("pct", percent("n_success", "n_rows"))


def _rows_and_distinct(df: DataFrame, keys: list, value, n_rows: str, n_distinct: str) -> DataFrame:
    """Rows and distinct non-null ``value`` per key, in two aggregation levels.

    Mixing ``count(*)`` with ``count(DISTINCT ...)`` makes Spark expand every
    input row before the shuffle. Counting rows per (key, value) first, which
    is combined map-side, and then per key on that smaller table gives the
    same numbers with less data moved.
    """
    pairs = df.groupBy(*keys, value.alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(*pairs.columns[: len(keys)]).agg(
        F.sum("_n").cast("long").alias(n_rows), F.count("_value").alias(n_distinct)
    )


def _users_by(log: DataFrame, key) -> DataFrame:
    return _rows_and_distinct(log, [key], F.col("user_id"), "n_rows", "n_users")


def distinct_users_per_day(log: DataFrame) -> DataFrame:
    """Rows and distinct non-null users per day."""
    return _users_by(log, day_label("query_time").alias("day"))


def distinct_users_per_week(log: DataFrame) -> DataFrame:
    """Rows and distinct non-null users per US week label."""
    per_day = log.groupBy(day_label("query_time").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    per_week = per_day.groupBy(week_label("day").alias("week"), "user_id").agg(F.sum("n").alias("n"))
    return per_week.groupBy("week").agg(F.sum("n").cast("long").alias("n_rows"), F.count("user_id").alias("n_users"))


def clicks(log: DataFrame) -> DataFrame:
    """Click rows only; the filter reaches the Parquet scan."""
    return log.where(has_click())


def url_reach(log: DataFrame, *keys) -> DataFrame:
    """Distinct clicking users per URL (and optional extra keys).

    Spark plans the distinct count as an aggregate on (URL, user) followed by
    a count per URL, both combined map-side, so a very popular URL or a
    crawler never lands in one task as raw rows.
    """
    return clicks(log).groupBy(*keys, "click_url").agg(F.count_distinct("user_id").alias("n_users"))


def popular_urls(log: DataFrame, more_than: int = POPULAR_MORE_THAN) -> DataFrame:
    """URLs clicked by more than ``more_than`` distinct users."""
    return having_more_than(url_reach(log), "n_users", more_than)


def popular_urls_per_week(log: DataFrame, more_than: int = POPULAR_MORE_THAN) -> DataFrame:
    """Per US week, URLs clicked by more than ``more_than`` distinct users."""
    pairs = clicks(log).select(day_label("query_time").alias("day"), "click_url", "user_id").distinct()
    reach = pairs.groupBy(week_label("day").alias("week"), "click_url").agg(
        F.count_distinct("user_id").alias("n_users")
    )
    return having_more_than(reach, "n_users", more_than).select("week", "click_url", "n_users")


def url_click_counts(log: DataFrame) -> DataFrame:
    """Clicks and distinct clicking users per URL."""
    return _rows_and_distinct(clicks(log), ["click_url"], F.col("user_id"), "n_clicks", "n_users")


def top_urls_by_users(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` URLs reached by the most users, ties by URL."""
    best = top_k(url_reach(log), k, [F.desc("n_users"), F.asc("click_url")])
    return best.select("click_url", "n_users", "rank")


def user_activity(log: DataFrame) -> DataFrame:
    """Per user: rows, distinct times (searches), clicks, distinct days."""
    users = log.where(F.col("user_id").isNotNull())
    # Three aggregation levels, each combined map-side and each smaller than
    # the last: per search (a null time is one search), per day, per user.
    searches = users.groupBy("user_id", "query_time").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(has_click()).alias("c")
    )
    days = searches.groupBy("user_id", day_label("query_time").alias("day")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("s"), F.sum("c").alias("c")
    )
    return days.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum("s").cast("long").alias("n_searches"),
        F.sum("c").cast("long").alias("n_clicks"),
        F.count("day").alias("n_days"),
    )


def click_rank_distribution(log: DataFrame) -> DataFrame:
    """Clicks per result rank and their share of all clicks."""
    per_rank = clicks(log).groupBy("item_rank").agg(F.count(F.lit(1)).alias("n_clicks"))
    return share_of_total(per_rank, "n_clicks")


def hourly_profile(log: DataFrame) -> DataFrame:
    """Rows per hour of day over rows with a well-formed time."""
    ts = strict_timestamp("query_time")
    per_hour = (
        log.select(ts.alias("ts"))
        .where(F.col("ts").isNotNull())
        .groupBy(F.hour("ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return share_of_total(per_hour, "n_rows")


def query_length_distribution(log: DataFrame) -> DataFrame:
    """Rows per number of query words (0 for null or blank queries)."""
    return count_by(log, word_count("query").alias("n_words"), name="n_rows")


def distinct_queries_per_day(log: DataFrame) -> DataFrame:
    """Rows and distinct normalised queries per day."""
    return _rows_and_distinct(
        log, [day_label("query_time").alias("day")], normalised_query("query"), "n_rows", "n_queries"
    )


def query_url_clicks(log: DataFrame) -> DataFrame:
    """Click-graph edges: clicks and users per normalised query and URL."""
    edges = clicks(log).select("user_id", "click_url", normalised_query("query").alias("query"))
    return _rows_and_distinct(
        edges.where(F.col("query").isNotNull()), ["query", "click_url"], F.col("user_id"), "n_clicks", "n_users"
    )


def abandonment_rate_per_day(log: DataFrame) -> DataFrame:
    """Per day: searches, searches without any clicked result, and their share.

    A search is the set of rows sharing ``(user_id, query_time)``; it is
    abandoned when none of its rows carries a click. Output: ``day,
    n_searches, n_abandoned, pct``.
    """
    searches = log.groupBy("user_id", "query_time").agg(F.bool_or(has_click()).alias("clicked"))
    return (
        searches.groupBy(day_label("query_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_searches"), F.count_if(~F.col("clicked")).alias("n_abandoned"))
        .withColumn("pct", percent("n_abandoned", "n_searches"))
    )


def click_position_by_query_length(log: DataFrame) -> DataFrame:
    """Clicks per result rank for each query length, and the rank's share.

    Output: ``n_words, item_rank, n_clicks, pct`` where ``pct`` is the share
    of the clicks of queries with that many words.
    """
    per = clicks(log).groupBy(word_count("query").alias("n_words"), "item_rank").agg(
        F.count(F.lit(1)).alias("n_clicks")
    )
    per_length = per.groupBy("n_words").agg(F.sum("n_clicks").alias("_length_clicks"))
    return per.join(per_length, "n_words").select(
        "n_words", "item_rank", "n_clicks", percent("n_clicks", "_length_clicks").alias("pct")
    )


# ----------------------------------------------------------------------------
# The same analyses stated in plain SQL over the stored tables.

QUERIES_PER_DAY_SQL = f"WITH {LOG_CTE} SELECT {DAY} AS day, count(*) AS n FROM log GROUP BY 1"

QUERIES_PER_WEEK_SQL = f"WITH {LOG_CTE} SELECT {_week()} AS week, count(*) AS n FROM log GROUP BY 1"

QUERIES_PER_WEEK_YEAR_SQL = (
    f"WITH {LOG_CTE} SELECT {_week_year()} AS week, count(*) AS n FROM log GROUP BY 1"
)

WEEK_LABELS_SQL = f"""
WITH {LOG_CTE}, t AS (SELECT DISTINCT query_time FROM log)
SELECT query_time, {DAY} AS day, {_week()} AS week, {_week_year()} AS week_year FROM t
"""

SUCCESS_RATE_SQL = f"""
WITH {LOG_CTE}, c AS (SELECT count(*) AS n_rows, count(*) FILTER (WHERE {CLICK}) AS n_success FROM log)
SELECT n_rows, n_success, {_pct('n_success', 'n_rows')} AS pct FROM c
"""

SUCCESS_RATE_PER_DAY_SQL = f"""
WITH {LOG_CTE}, c AS (
  SELECT {DAY} AS day, count(*) AS n_rows, count(*) FILTER (WHERE {CLICK}) AS n_success
  FROM log GROUP BY 1)
SELECT day, n_rows, n_success, {_pct('n_success', 'n_rows')} AS pct FROM c
"""

SUCCESS_RATE_PER_WEEK_SQL = f"""
WITH {LOG_CTE}, c AS (
  SELECT {_week()} AS week, count(*) AS n_rows, count(*) FILTER (WHERE {CLICK}) AS n_success
  FROM log GROUP BY 1)
SELECT week, n_rows, n_success, {_pct('n_success', 'n_rows')} AS pct FROM c
"""

DISTINCT_USERS_PER_DAY_SQL = f"""
WITH {LOG_CTE}
SELECT {DAY} AS day, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM log GROUP BY 1
"""

DISTINCT_USERS_PER_WEEK_SQL = f"""
WITH {LOG_CTE}
SELECT {_week()} AS week, count(*) AS n_rows, count(DISTINCT user_id) AS n_users FROM log GROUP BY 1
"""

POPULAR_URLS_SQL = f"""
WITH {LOG_CTE}
SELECT click_url, count(DISTINCT user_id) AS n_users FROM log WHERE {CLICK}
GROUP BY 1 HAVING count(DISTINCT user_id) > 15
"""

POPULAR_URLS_PER_WEEK_SQL = f"""
WITH {LOG_CTE}, r AS (
  SELECT {_week()} AS week, click_url, count(DISTINCT user_id) AS n_users
  FROM log WHERE {CLICK} GROUP BY 1, 2)
SELECT week, click_url, n_users FROM r WHERE n_users > 15
"""

URL_CLICK_COUNTS_SQL = f"""
WITH {LOG_CTE}
SELECT click_url, count(*) AS n_clicks, count(DISTINCT user_id) AS n_users
FROM log WHERE {CLICK} GROUP BY 1
"""

TOP_URLS_BY_USERS_SQL = f"""
WITH {LOG_CTE}, r AS (
  SELECT click_url, count(DISTINCT user_id) AS n_users FROM log WHERE {CLICK} GROUP BY 1),
ranked AS (SELECT click_url, n_users, row_number() OVER (ORDER BY n_users DESC, click_url) AS rank FROM r)
SELECT click_url, n_users, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 100
"""

USER_ACTIVITY_SQL = f"""
WITH {LOG_CTE}
SELECT user_id, count(*) AS n_rows,
  count(DISTINCT query_time) + CAST(bool_or(query_time IS NULL) AS BIGINT) AS n_searches,
  count(*) FILTER (WHERE {CLICK}) AS n_clicks,
  count(DISTINCT {DAY}) AS n_days
FROM log WHERE user_id IS NOT NULL GROUP BY 1
"""

CLICK_RANK_DISTRIBUTION_SQL = f"""
WITH {LOG_CTE}, c AS (SELECT item_rank, count(*) AS n_clicks FROM log WHERE {CLICK} GROUP BY 1),
t AS (SELECT item_rank, n_clicks, CAST(sum(n_clicks) OVER () AS BIGINT) AS total FROM c)
SELECT item_rank, n_clicks, {_pct('n_clicks', 'total')} AS pct FROM t
"""

HOURLY_PROFILE_SQL = f"""
WITH {LOG_CTE}, h AS (
  SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_rows
  FROM (SELECT {_ts()} AS ts FROM log) WHERE ts IS NOT NULL GROUP BY 1),
t AS (SELECT hour, n_rows, CAST(sum(n_rows) OVER () AS BIGINT) AS total FROM h)
SELECT hour, n_rows, {_pct('n_rows', 'total')} AS pct FROM t
"""

QUERY_LENGTH_DISTRIBUTION_SQL = f"""
WITH {LOG_CTE}
SELECT CAST(coalesce(len(list_filter(string_split(query, ' '), lambda x: x <> '')), 0) AS INTEGER) AS n_words,
  count(*) AS n_rows
FROM log GROUP BY 1
"""

DISTINCT_QUERIES_PER_DAY_SQL = f"""
WITH {LOG_CTE}
SELECT {DAY} AS day, count(*) AS n_rows, count(DISTINCT {_nq()}) AS n_queries FROM log GROUP BY 1
"""

QUERY_URL_CLICKS_SQL = f"""
WITH {LOG_CTE}, e AS (SELECT user_id, click_url, {_nq()} AS query FROM log WHERE {CLICK})
SELECT query, click_url, count(*) AS n_clicks, count(DISTINCT user_id) AS n_users
FROM e WHERE query IS NOT NULL GROUP BY 1, 2
"""

ABANDONMENT_RATE_PER_DAY_SQL = f"""
WITH {LOG_CTE},
s AS (SELECT user_id, query_time, bool_or({CLICK}) AS clicked FROM log GROUP BY 1, 2),
d AS (SELECT {DAY} AS day, count(*) AS n_searches, count(*) FILTER (WHERE NOT clicked) AS n_abandoned
      FROM s GROUP BY 1)
SELECT day, n_searches, n_abandoned, {_pct('n_abandoned', 'n_searches')} AS pct FROM d
"""

CLICK_POSITION_BY_QUERY_LENGTH_SQL = f"""
WITH {LOG_CTE},
c AS (
  SELECT CAST(coalesce(len(list_filter(string_split(query, ' '), lambda x: x <> '')), 0) AS INTEGER) AS n_words,
         item_rank, count(*) AS n_clicks
  FROM log WHERE {CLICK} GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(n_clicks) OVER (PARTITION BY n_words) AS BIGINT) AS total FROM c)
SELECT n_words, item_rank, n_clicks, {_pct('n_clicks', 'total')} AS pct FROM t
"""
