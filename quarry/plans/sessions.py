"""Search sessions: a user's activity split at gaps of more than 30 minutes.

A per-user window would put all of one user's rows into one task, and a
crawler can hold a large share of the log. Instead:

1. rows are reduced to distinct ``(user, second)`` times with their row
   counts (an aggregate combined map-side);
2. gaps are found with one window over ``(user, day)``, which holds at most
   86,400 rows whatever the data size, and the result is written once to the
   shared checkpoint folder;
3. a per-``(user, day)`` summary (one row per active day) decides whether a
   day's first time opens a session or continues one carried over midnight;
   only this small table is windowed over a user's days;
4. sessions are aggregated on ``(user, session_start)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import normalised_query
from quarry.functions.time import strict_timestamp
from quarry.operators.relational import share_of_total
from quarry.plans.sql_parts import LOG_CTE, normalised_query as _nq, percent as _pct, strict_timestamp as _ts
from quarry.session import checkpoint_root

SESSION_GAP_SECONDS = 30 * 60
USER_DAY = ["user_id", "day"]


def valid_times(log: DataFrame) -> DataFrame:
    """``user_id, ts`` of every log row with a user and a valid time."""
    rows = log.select("user_id", strict_timestamp("query_time").alias("ts"))
    return rows.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())


def distinct_times(log: DataFrame) -> DataFrame:
    """``user_id, ts, day, n``: each user's distinct valid times with row counts."""
    times = valid_times(log).groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    return times.withColumn("day", F.to_date("ts"))


def _gap_seconds(later, earlier):
    return F.timestamp_diff("SECOND", earlier, later)


def search_sessions(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: ``user_id, session_start, session_end, n_rows, n_searches``."""
    return sessions_of_times(distinct_times(log), gap_seconds)


def sessions_of_times(times: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions from each user's distinct times and their row counts: ``user_id, ts, n``."""
    checkpoint_root(times.sparkSession)
    in_day = Window.partitionBy(*USER_DAY).orderBy("ts")
    over_days = Window.partitionBy("user_id").orderBy("day")

    # Within each (user, day): gaps after an earlier time of the same day, and
    # the latest such start up to each time. Written once to the checkpoint
    # folder, which keeps its (user, day) partitioning for the join below.
    prev = F.lag("ts").over(in_day)
    gap_start = F.when(prev.isNotNull() & (_gap_seconds(F.col("ts"), prev) > gap_seconds), F.col("ts"))
    times = (
        times.withColumn("day", F.to_date("ts"))
        .withColumn("gap_start", gap_start)
        .withColumn("open_start", F.max("gap_start").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .checkpoint()
    )

    # One row per active (user, day): does the day's first time open a new
    # session (gap from the previous active day), and which session is still
    # open when the day begins (carried across midnight)?
    days = times.groupBy(*USER_DAY).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.max("gap_start").alias("last_gap_start")
    )
    prev_last = F.lag("last_ts").over(over_days)
    first_starts = prev_last.isNull() | (_gap_seconds(F.col("first_ts"), prev_last) > gap_seconds)
    days = days.withColumn("day_start", F.when(first_starts, F.col("first_ts")))
    days = days.withColumn("last_start", F.coalesce("last_gap_start", "day_start"))
    carried = F.last("last_start", ignorenulls=True).over(over_days.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(*USER_DAY, F.coalesce("day_start", carried).alias("entry_start"))

    sessions = times.join(days, USER_DAY).withColumn(
        "session_start", F.coalesce("open_start", "entry_start")
    )
    return sessions.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_searches"),
    )


def time_between_searches(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long users pause before their next search, by the hour they pause in.

    Output: ``hour, n_pauses`` and the seconds ``p50, p90, p99`` that so many percent
    of the hour's pauses do not exceed, from mergeable sketches whose ranks are right
    to one in ``accuracy``. Pauses within a day come from one window per (user, day),
    those over night from the first and last time of a user's active days.
    """
    checkpoint_root(log.sparkSession)
    following = F.lead("ts").over(Window.partitionBy(*USER_DAY).orderBy("ts"))
    times = distinct_times(log).select(*USER_DAY, "ts", following.alias("next")).checkpoint()
    days = times.groupBy(*USER_DAY).agg(F.min("ts").alias("first"), F.max("ts").alias("ts"))
    next_day = F.lead("first").over(Window.partitionBy("user_id").orderBy("day"))
    pauses = times.select("ts", "next").union(days.select("ts", next_day)).where("next is not null")
    seconds = _gap_seconds(F.col("next"), F.col("ts"))
    limits = F.percentile_approx(seconds, [0.5, 0.9, 0.99], accuracy)
    found = pauses.groupBy(F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("n_pauses"), limits.alias("limits"))
    return found.select(
        "hour", "n_pauses", *[F.get("limits", F.lit(i)).cast("double").alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def _searches_band(n):
    return (
        F.when(n == 1, "1").when(n == 2, "2").when(n <= 5, "3-5").when(n <= 10, "6-10").otherwise("11+")
    )


def _duration_band(seconds):
    return (
        F.when(seconds == 0, "0s")
        .when(seconds < 60, "<1m")
        .when(seconds < 600, "1-10m")
        .when(seconds < 3600, "10-60m")
        .otherwise("1h+")
    )


def session_length_distribution(log: DataFrame) -> DataFrame:
    """Sessions by number of searches and by duration band, with their share.

    Output: ``searches, duration, n_sessions, pct`` where ``searches`` is one
    of 1, 2, 3-5, 6-10, 11+ and ``duration`` (last minus first time) one of
    0s, <1m, 1-10m, 10-60m, 1h+. At most 25 rows.
    """
    sessions = search_sessions(log)
    seconds = F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end"))
    bands = sessions.groupBy(
        _searches_band(F.col("n_searches")).alias("searches"), _duration_band(seconds).alias("duration")
    ).agg(F.count(F.lit(1)).alias("n_sessions"))
    return share_of_total(bands, "n_sessions")


def query_reformulations(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """How users rephrase: consecutive searches that change but keep a word.

    A search here is a user's valid time with a normalised query (the
    smallest one if its rows differ). Each search is paired with the same
    user's previous such search when it came at most ``gap_seconds`` earlier;
    the pair is a reformulation when the two queries differ but share a word.
    Output: ``from_query, to_query, n`` (pairs) and ``n_users``.

    The previous search is found as in :func:`search_sessions`: a lag within
    (user, day), and for a day's first search the last search of the user's
    previous active day, from a one-row-per-day summary.
    """
    checkpoint_root(log.sparkSession)
    rows = log.select(
        "user_id", strict_timestamp("query_time").alias("ts"), normalised_query("query").alias("q")
    ).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("q").isNotNull())
    searches = rows.groupBy("user_id", "ts").agg(F.min("q").alias("q")).withColumn("day", F.to_date("ts"))
    in_day = Window.partitionBy(*USER_DAY).orderBy("ts")
    over_days = Window.partitionBy("user_id").orderBy("day")
    searches = (
        searches.withColumn("prev_ts", F.lag("ts").over(in_day))
        .withColumn("prev_q", F.lag("q").over(in_day))
        .checkpoint()
    )
    days = searches.groupBy(*USER_DAY).agg(F.max_by(F.struct("ts", "q"), "ts").alias("last"))
    days = days.select(*USER_DAY, F.lag("last").over(over_days).alias("before"))
    linked = searches.join(days, USER_DAY).select(
        "user_id",
        "ts",
        "q",
        F.when(F.col("prev_ts").isNotNull(), F.col("prev_ts")).otherwise(F.col("before.ts")).alias("p_ts"),
        F.when(F.col("prev_ts").isNotNull(), F.col("prev_q")).otherwise(F.col("before.q")).alias("p_q"),
    )
    pairs = linked.where(
        F.col("p_ts").isNotNull()
        & (_gap_seconds(F.col("ts"), F.col("p_ts")) <= gap_seconds)
        & (F.col("p_q") != F.col("q"))
        & F.arrays_overlap(F.split("p_q", " "), F.split("q", " "))
    )
    per_user = pairs.groupBy(F.col("p_q").alias("from_query"), F.col("q").alias("to_query"), "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_user.groupBy("from_query", "to_query").agg(
        F.sum("n").cast("long").alias("n"), F.count(F.lit(1)).alias("n_users")
    )


# ----------------------------------------------------------------------------
# The same analysis stated in plain SQL over the stored tables (a direct
# per-user window, fine for a single-machine check).

SEARCH_SESSIONS_SQL = f"""
WITH {LOG_CTE},
t AS (SELECT user_id, ts FROM (SELECT user_id, {_ts()} AS ts FROM log)
      WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM t),
m AS (SELECT user_id, ts,
        CASE WHEN prev IS NULL OR date_diff('second', prev, ts) > {SESSION_GAP_SECONDS} THEN 1 ELSE 0 END
          AS is_start FROM g),
s AS (SELECT user_id, ts,
        sum(is_start) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS sid FROM m)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
       count(*) AS n_rows, count(DISTINCT ts) AS n_searches
FROM s GROUP BY user_id, sid
"""

SESSION_LENGTH_DISTRIBUTION_SQL = f"""
WITH s AS ({SEARCH_SESSIONS_SQL}),
b AS (
  SELECT CASE WHEN n_searches = 1 THEN '1' WHEN n_searches = 2 THEN '2' WHEN n_searches <= 5 THEN '3-5'
              WHEN n_searches <= 10 THEN '6-10' ELSE '11+' END AS searches,
         CASE WHEN d = 0 THEN '0s' WHEN d < 60 THEN '<1m' WHEN d < 600 THEN '1-10m'
              WHEN d < 3600 THEN '10-60m' ELSE '1h+' END AS duration
  FROM (SELECT n_searches, date_diff('second', session_start, session_end) AS d FROM s)),
c AS (SELECT searches, duration, count(*) AS n_sessions FROM b GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(n_sessions) OVER () AS BIGINT) AS total FROM c)
SELECT searches, duration, n_sessions, {_pct('n_sessions', 'total')} AS pct FROM t
"""

QUERY_REFORMULATIONS_SQL = f"""
WITH {LOG_CTE},
r AS (SELECT user_id, {_ts()} AS ts, {_nq()} AS q FROM log),
s AS (SELECT user_id, ts, min(q) AS q FROM r
      WHERE user_id IS NOT NULL AND ts IS NOT NULL AND q IS NOT NULL GROUP BY 1, 2),
l AS (SELECT user_id, ts, q,
        lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS p_ts,
        lag(q) OVER (PARTITION BY user_id ORDER BY ts) AS p_q FROM s),
p AS (SELECT user_id, p_q AS from_query, q AS to_query FROM l
      WHERE p_ts IS NOT NULL AND date_diff('second', p_ts, ts) <= {SESSION_GAP_SECONDS} AND p_q <> q
        AND len(list_intersect(string_split(p_q, ' '), string_split(q, ' '))) > 0)
SELECT from_query, to_query, count(*) AS n, count(DISTINCT user_id) AS n_users FROM p GROUP BY 1, 2
"""
