"""Parsing and validating raw tab-separated search-log lines.

A raw line is ``AnonID, Query, QueryTime, ItemRank, ClickURL`` separated by
tabs, with no quoting or escaping. Lines without a click have three fields
(or five with the last two empty). Real files are dirty: blank lines, short
rows, ids that are not numbers, extra fields, headers repeated inside files
and Windows line ends. Parsing keeps every non-header line and turns what
does not fit into nulls; validation names the first defect of each line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.classify import ascii_digits
from quarry.functions.time import strict_timestamp
from quarry.sources.tables import HEADER_ID

# Validation statuses, in the order they are tested.
HEADER = "header"
BLANK = "blank"
SHORT = "short"
BAD_ID = "bad_id"
BAD_TIME = "bad_time"
BAD_CLICK = "bad_click"
OK = "ok"
STATUSES = [HEADER, BLANK, SHORT, BAD_ID, BAD_TIME, BAD_CLICK, OK]

# Widest user id and rank that are accepted as numbers.
MAX_ID_DIGITS = 18
MAX_RANK_DIGITS = 9


def line_text(line: Column | str = "line") -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def line_fields(text: Column) -> Column:
    """Fields of a line: split at every tab, empty fields kept."""
    return F.split(text, "\t", -1)


def field_at(fields: Column, i: int) -> Column:
    """The ``i``-th field (from 0), or null when the line is shorter."""
    return F.get(fields, i)


def is_header(fields: Column) -> Column:
    return field_at(fields, 0) == HEADER_ID


def parsed_columns(fields: Column) -> list[Column]:
    """The five typed search-log columns of a split line.

    user_id and item_rank are numbers only when they are plain ASCII digits
    of bounded width; click_url is kept only when present, non-empty and not
    followed by a non-empty extra field.
    """
    f1, f2, f3, f4, f5 = (field_at(fields, i) for i in range(5))
    extra = F.size(F.filter(fields, lambda x, i: (i >= 5) & (x != ""))) > 0
    return [
        F.when(ascii_digits(f1, MAX_ID_DIGITS), f1.cast("long")).alias("user_id"),
        f2.alias("query"),
        f3.alias("query_time"),
        F.when(ascii_digits(f4, MAX_RANK_DIGITS), f4.cast("int")).alias("item_rank"),
        F.when(f5.isNotNull() & (f5 != "") & ~extra, f5).alias("click_url"),
    ]


def parse_log_lines(
    lines: DataFrame, keep: list[str] | None = None, keep_header: bool = False, collapse_empty: bool = False
) -> DataFrame:
    """Typed log rows of every non-header raw line.

    ``lines`` has a ``line`` column; the columns named in ``keep`` (such as
    ``src_file`` and ``line_no``) are carried through in front.

    Two options reproduce how a token-at-a-time reader sees the same lines:
    ``keep_header`` parses header lines as ordinary rows, and
    ``collapse_empty`` drops empty fields so later fields shift left (an
    unclicked row with two trailing tabs then has three fields, and a row
    with an empty query loses its click).
    """
    keep = list(keep or [])
    fields = line_fields(line_text("line"))
    if collapse_empty:
        fields = F.array_remove(fields, "")
    rows = lines.select(*keep, fields.alias("_fields"))
    if not keep_header:
        rows = rows.where(~F.coalesce(is_header(F.col("_fields")), F.lit(False)))
    return rows.select(*keep, *parsed_columns(F.col("_fields")))


def line_status(line: Column | str = "line") -> Column:
    """Validation status of a raw line: the first defect that applies."""
    text = line_text(line)
    fields = line_fields(text)
    n = F.size(fields)
    f1, f3, f4, f5 = (field_at(fields, i) for i in (0, 2, 3, 4))
    click_ok = (
        (n == 3)
        | ((n == 5) & (f4 == "") & (f5 == ""))
        | ((n == 5) & ascii_digits(f4, MAX_RANK_DIGITS) & (f5 != ""))
    )
    return (
        F.when(f1 == HEADER_ID, F.lit(HEADER))
        .when(text == "", F.lit(BLANK))
        .when(n < 3, F.lit(SHORT))
        .when(~ascii_digits(f1, MAX_ID_DIGITS), F.lit(BAD_ID))
        .when(strict_timestamp(f3).isNull(), F.lit(BAD_TIME))
        .when(~click_ok, F.lit(BAD_CLICK))
        .otherwise(F.lit(OK))
    )
