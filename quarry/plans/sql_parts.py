"""Building blocks for the plain-SQL statements of the analyses.

Each analysis module keeps, next to its DataFrame code, an independent SQL
statement of what it computes (constants ending in ``_SQL``). They are
written for DuckDB over the same tables, registered as views under their
names, and serve as a second, independently written definition that the
tests compare the Spark results against.
"""

from __future__ import annotations


def unicode_lower(expr: str) -> str:
    """SQL lower-casing by Unicode default rules.

    DuckDB's ``lower`` maps dotted capital I to a plain ``i`` and never uses
    the final form of sigma; Unicode default casing (as Spark, Java and Python
    apply it) gives ``i`` plus a combining dot, and ``ς`` for a capital sigma
    that ends a word. The two rewrites below restore that.
    """
    ignorable = r"\p{Mn}''.:"
    return (
        f"lower(regexp_replace(replace({expr}, 'İ', 'i' || chr(775)), "
        f"'(\\pL[{ignorable}]*)Σ([{ignorable}]*)($|[^\\pL{ignorable}])', '\\1ς\\2\\3', 'g'))"
    )


# Log rows: every stored row except header rows.
LOG_CTE = "log AS (SELECT * FROM query_log WHERE query_time IS DISTINCT FROM 'QueryTime')"

# A click row has a URL that is present and not empty.
CLICK = "(click_url IS NOT NULL AND click_url <> '')"

# Day label: text before the first space.
DAY = "split_part(query_time, ' ', 1)"


def query_words(query: str = "query") -> str:
    """List of lower-cased query words: split on ' ', empty pieces dropped."""
    return f"list_filter(string_split({unicode_lower(query)}, ' '), lambda x: x <> '')"


def vocab_words(title: str = "title") -> str:
    """List of lower-cased title words split on tab and '_'."""
    return f"list_filter(regexp_split_to_array({unicode_lower(title)}, '[\\t_]'), lambda x: x <> '')"


def title_words(title: str = "title") -> str:
    """List of title words split on '_', case kept."""
    return f"list_filter(string_split({title}, '_'), lambda x: x <> '')"


def normalised_query(query: str = "query") -> str:
    words = query_words(query)
    return f"CASE WHEN len({words}) > 0 THEN array_to_string({words}, ' ') END"


def initial_bucket(word: str = "word") -> str:
    c = f"substr({word}, 1, 1)"
    return (
        f"CASE WHEN {c} BETWEEN '0' AND '9' THEN 'number' "
        f"WHEN {c} BETWEEN 'A' AND 'Z' THEN {c} "
        f"WHEN {c} BETWEEN 'a' AND 'z' THEN upper({c}) ELSE 'symbol' END"
    )


def percent(part: str, total: str) -> str:
    return f"CASE WHEN {total} > 0 THEN 100 * ({part})::DOUBLE / ({total}) END"


_LENIENT = "'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})'"


def lenient_date(day: str) -> str:
    y = f"regexp_extract({day}, {_LENIENT}, 1)::INT"
    m = f"regexp_extract({day}, {_LENIENT}, 2)::INT"
    d = f"regexp_extract({day}, {_LENIENT}, 3)::INT"
    return (
        f"CASE WHEN regexp_matches({day}, {_LENIENT}) THEN "
        f"CAST(make_date({y}, 1, 1) + to_months({m} - 1) + to_days({d} - 1) AS DATE) END"
    )


def saturday(date: str) -> str:
    return f"CAST({date} + to_days(6 - dayofweek({date})) AS DATE)"


def week_number(date: str) -> str:
    return f"((dayofyear({saturday(date)}) + 6) // 7)"


def week_label(time: str = "query_time") -> str:
    day = f"split_part({time}, ' ', 1)"
    date = lenient_date(day)
    return (
        f"CASE WHEN {date} IS NULL THEN 'problem' "
        f"ELSE substr({day}, 1, 4) || '_' || CAST({week_number(date)} AS VARCHAR) END"
    )


def week_year_label(time: str = "query_time") -> str:
    day = f"split_part({time}, ' ', 1)"
    date = lenient_date(day)
    return (
        f"CASE WHEN {date} IS NULL THEN 'problem' "
        f"ELSE lpad(CAST(year({saturday(date)}) AS VARCHAR), 4, '0') || '_' "
        f"|| CAST({week_number(date)} AS VARCHAR) END"
    )


def strict_timestamp(time: str = "query_time") -> str:
    return (
        f"CASE WHEN regexp_full_match({time}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({time}, '%Y-%m-%d %H:%M:%S') END"
    )


def strict_day(day: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({day}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({day}, '%Y-%m-%d') END"
    )


# Whitespace as Python's str.split() sees it.
WHITESPACE_RUN = (
    "'[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+'"
)
