"""Word-level analyses of the search log.

A query word is a piece of the query split on the space character, empty
pieces dropped, lower-cased by Unicode default rules; punctuation stays part
of the word and repeats within a query count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.classify import initial_bucket, percent
from quarry.functions.text import query_words, strip_query
from quarry.functions.time import day_label, strict_day
from quarry.operators.ranking import global_rank, top_k_per_group
from quarry.operators.relational import count_by, share_of_total
from quarry.plans.sql_parts import (
    DAY,
    LOG_CTE,
    WHITESPACE_RUN,
    initial_bucket as _bucket,
    percent as _pct,
    query_words as _qw,
    strict_day as _strict_day,
    unicode_lower as _lower,
)



def by_count() -> list:
    """Sort order of frequency lists: count descending, then word bytes."""
    return [F.desc("n"), F.asc("word")]


def word_occurrences(log: DataFrame, *keep: str) -> DataFrame:
    """One row per query word occurrence, with the ``keep`` columns."""
    return log.select(*keep, F.explode(query_words("query")).alias("word"))


def word_counts(words: DataFrame) -> DataFrame:
    return count_by(words, "word")


def ranked_by_count(counts: DataFrame) -> DataFrame:
    """``word, n, rank`` with rank by count descending, then word bytes."""
    return global_rank(counts, by_count()).select("word", "n", "rank")


def popular_words(log: DataFrame) -> DataFrame:
    """Every query word with its occurrences, most frequent first."""
    return ranked_by_count(word_counts(word_occurrences(log)))


def is_stop_word(word, stop_words: list[str]):
    """Exact membership in the stop set (entries are not case folded)."""
    return word.isin(sorted(set(stop_words))) if stop_words else F.lit(False)


def popular_words_no_stopwords(log: DataFrame, stop_words: list[str]) -> DataFrame:
    """Query word frequencies without stop words, most frequent first."""
    words = word_occurrences(log).where(~is_stop_word(F.col("word"), stop_words))
    return ranked_by_count(word_counts(words))


def stopword_share(log: DataFrame, stop_words: list[str]) -> DataFrame:
    """One row: word occurrences, stop-word occurrences and their share."""
    agg = word_occurrences(log).agg(
        F.count(F.lit(1)).alias("n_words"),
        F.count_if(is_stop_word(F.col("word"), stop_words)).alias("n_stop"),
    )
    return agg.select(
        F.col("n_words").cast("long"),
        F.col("n_stop").cast("long"),
        percent("n_stop", "n_words").alias("pct"),
    )


def top_words_per_day(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every day, ties by word."""
    per_day = count_by(word_occurrences(log.withColumn("day", day_label("query_time")), "day"), "day", "word")
    best = top_k_per_group(per_day, ["day"], k, by_count())
    return best.select("day", "rank", "word", "n")


def query_initial_histogram(log: DataFrame) -> DataFrame:
    """Query word occurrences by initial: letter, 'number' or 'symbol'."""
    buckets = count_by(word_occurrences(log), initial_bucket("word").alias("bucket"))
    return share_of_total(buckets)


def query_lexicon(log: DataFrame) -> DataFrame:
    """Distinct query words with their position in byte order."""
    words = word_occurrences(log).select("word").distinct()
    return global_rank(words, ["word"], name="ord").select("word", "ord")


def new_words_per_day(log: DataFrame) -> DataFrame:
    """Per valid calendar day: distinct words, and words seen first that day.

    The first day of a word is a min-aggregate over (word, day) pairs, so no
    window has to hold a word's whole history. Days are dates until the end:
    the smallest text of a group is found by sorting all rows, the smallest date is not.
    """
    dated = log.select("query", strict_day(day_label("query_time")).alias("day")).where("day is not null")
    pairs = word_occurrences(dated, "day").distinct()
    first = pairs.groupBy("word").agg(F.min("day").alias("first_day"))
    # A day whose queries hold no word has zeros.
    counted = pairs.groupBy("day").agg(F.count(F.lit(1)).alias("n_words"))
    used = dated.select("day").distinct().join(counted, "day", "left").select("day", F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"))
    new = first.groupBy(F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("n_new"))
    return (
        used.join(new, "day", "left")
        .select(F.col("day").cast("string").alias("day"), "n_words", F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"))
    )


def strip_query_stopwords(log: DataFrame, stop_words: list[str]) -> DataFrame:
    """The log in its own layout with stop words removed from every query."""
    return log.select(
        "user_id",
        strip_query("query", stop_words).alias("query"),
        "query_time",
        "item_rank",
        "click_url",
    )


# ----------------------------------------------------------------------------
# The same analyses stated in plain SQL over the stored tables.

_WORDS = f"{LOG_CTE}, w AS (SELECT unnest({_qw()}) AS word FROM log)"

POPULAR_WORDS_SQL = f"""
WITH {_WORDS}, c AS (SELECT word, count(*) AS n FROM w GROUP BY 1)
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM c
"""

POPULAR_WORDS_NO_STOPWORDS_SQL = f"""
WITH {_WORDS}, c AS (
  SELECT word, count(*) AS n FROM w WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY 1)
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank FROM c
"""

STOPWORD_SHARE_SQL = f"""
WITH {_WORDS}, c AS (
  SELECT count(*) AS n_words,
         count(*) FILTER (WHERE word IN (SELECT word FROM stop_words)) AS n_stop FROM w)
SELECT n_words, n_stop, {_pct('n_stop', 'n_words')} AS pct FROM c
"""

TOP_WORDS_PER_DAY_SQL = f"""
WITH {LOG_CTE}, w AS (SELECT {DAY} AS day, unnest({_qw()}) AS word FROM log),
c AS (SELECT day, word, count(*) AS n FROM w GROUP BY 1, 2),
r AS (SELECT day, row_number() OVER (PARTITION BY day ORDER BY n DESC, word) AS rank, word, n FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, word, n FROM r WHERE rank <= 10
"""

QUERY_INITIAL_HISTOGRAM_SQL = f"""
WITH {_WORDS}, b AS (SELECT {_bucket()} AS bucket, count(*) AS n FROM w GROUP BY 1),
t AS (SELECT bucket, n, CAST(sum(n) OVER () AS BIGINT) AS total FROM b)
SELECT bucket, n, {_pct('n', 'total')} AS pct FROM t
"""

QUERY_LEXICON_SQL = f"""
WITH {_WORDS}, d AS (SELECT DISTINCT word FROM w)
SELECT word, row_number() OVER (ORDER BY word) AS ord FROM d
"""

NEW_WORDS_PER_DAY_SQL = f"""
WITH {LOG_CTE}, dated AS (SELECT {DAY} AS day, query FROM log),
occ AS (SELECT day, unnest({_qw()}) AS word FROM dated WHERE {_strict_day('day')} IS NOT NULL),
w AS (SELECT DISTINCT day, word FROM occ),
first AS (SELECT word, min(day) AS first_day FROM w GROUP BY 1),
days AS (SELECT DISTINCT day FROM dated WHERE {_strict_day('day')} IS NOT NULL),
used AS (SELECT d.day, count(w.word) AS n_words FROM days d LEFT JOIN w ON d.day = w.day GROUP BY 1),
new AS (SELECT first_day AS day, count(*) AS n_new FROM first GROUP BY 1)
SELECT u.day, u.n_words, coalesce(n.n_new, 0) AS n_new FROM used u LEFT JOIN new n ON u.day = n.day
"""

STRIP_QUERY_STOPWORDS_SQL = f"""
WITH {LOG_CTE}, s AS (SELECT list(word) AS stops FROM stop_words)
SELECT user_id,
  CASE WHEN query IS NOT NULL THEN array_to_string(list_filter(
    list_filter(regexp_split_to_array(query, {WHITESPACE_RUN}), lambda x: x <> ''),
    lambda x: NOT list_contains(s.stops, {_lower('x')})), ' ') END AS query,
  query_time, item_rank, click_url
FROM log, s
"""
