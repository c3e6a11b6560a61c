"""Column expressions: tokenisers, time labels, classifiers."""

from quarry.functions.classify import ascii_digits, has_click, initial_bucket, percent
from quarry.functions.text import (
    fold_case,
    normalised_query,
    query_words,
    remove_stopwords,
    strip_query,
    strip_title,
    title_segments,
    title_words,
    vocab_words,
    whitespace_tokens,
    word_count,
)
from quarry.functions.time import (
    day_label,
    lenient_date,
    strict_day,
    strict_timestamp,
    us_week_number,
    week_label,
    week_year_label,
)

__all__ = [
    "ascii_digits",
    "day_label",
    "fold_case",
    "has_click",
    "initial_bucket",
    "lenient_date",
    "normalised_query",
    "percent",
    "query_words",
    "remove_stopwords",
    "strict_day",
    "strict_timestamp",
    "strip_query",
    "strip_title",
    "title_segments",
    "title_words",
    "us_week_number",
    "vocab_words",
    "week_label",
    "week_year_label",
    "whitespace_tokens",
    "word_count",
]
