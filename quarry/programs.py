"""Text-in, text-out batch programs over raw log and title files.

Each program reads plain text (tab-separated search-log files, title files
with one title per line, a stop list with one entry per line), runs one
analysis and writes plain text to a new output folder, failing if it exists.
Run one with ``python -m quarry.programs <program> ...``, or on a cluster
with ``spark-submit --py-files quarry.zip quarry/programs.py <program> ...``;
``--help`` lists them.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import with_total
from quarry.plans import coverage, ingest, titles, volume, words
from quarry.session import build_session
from quarry.sources import text
from quarry.sources.tables import stop_word_list

# Labels of the two coverage lines. Existing coverage reports carry exactly
# these labels, spelling included, so report parsers keep working.
FOUND_LABEL = "Qexist"
NOT_FOUND_LABEL = "Qnot_exit"


def _titles(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Title lines with their file and a reproducible position in it."""
    return text.read_titles(spark, paths)


def _stops(spark: SparkSession, path: str) -> list[str]:
    return stop_word_list(text.read_stop_words(spark, path))


def daily_volume(spark: SparkSession, logs: list[str], out: str) -> None:
    """``day<TAB>rows`` lines in byte order of day."""
    counts = volume.queries_per_day(text.read_search_log(spark, logs))
    text.write_key_values(counts, "day", "n", out)


def weekly_volume(spark: SparkSession, logs: list[str], out: str, week_year: bool = False) -> None:
    """``week<TAB>rows`` lines in byte order of the week label."""
    counts = volume.queries_per_week(text.read_search_log(spark, logs), week_year=week_year)
    text.write_key_values(counts, "week", "n", out)


def success_share(spark: SparkSession, logs: list[str], out: str) -> None:
    """One line: the percentage of rows with a click."""
    rate = volume.success_rate(text.read_search_log(spark, logs))
    rate.select(F.coalesce(F.col("pct").cast("string"), F.lit("")).alias("value")).write.mode(
        "errorifexists"
    ).text(out)


def popular_urls(spark: SparkSession, logs: list[str], out: str, more_than: int = 15) -> None:
    """``url<TAB>users`` lines for URLs with more than ``more_than`` users."""
    urls = volume.popular_urls(text.read_search_log(spark, logs), more_than)
    text.write_key_values(urls, "click_url", "n_users", out)


def popular_words(spark: SparkSession, logs: list[str], out: str) -> None:
    """``word<TAB>count`` lines, most frequent first, ties by word.

    Written as range-partitioned part files that are in order when read in
    file-name order.
    """
    ranked = words.popular_words(text.read_search_log(spark, logs))
    # The ranking is already range-partitioned and sorted on (count desc,
    # word), which is rank order; this sort keeps that guarantee explicit and
    # costs nothing, since Spark drops a sort the data already satisfies.
    ordered = ranked.sortWithinPartitions(*words.by_count())
    text.key_value_lines(ordered, "word", "n").write.mode("errorifexists").text(out)


def title_coverage(spark: SparkSession, title_paths: list[str], logs: list[str], out: str, match: str = "any") -> None:
    """Two labelled lines: the percentages of searches found and not found."""
    shares = coverage.title_coverage(text.read_search_log(spark, logs), _titles(spark, title_paths), match)
    lines = shares.select(
        F.explode(
            F.array(
                F.concat_ws("\t", F.lit(FOUND_LABEL), F.coalesce(F.col("pct_found").cast("string"), F.lit(""))),
                F.concat_ws("\t", F.lit(NOT_FOUND_LABEL), F.coalesce(F.col("pct_not_found").cast("string"), F.lit(""))),
            )
        ).alias("value")
    )
    lines.coalesce(1).write.mode("errorifexists").text(out)


def initial_histogram(spark: SparkSession, title_paths: list[str], out: str) -> None:
    """``bucket<TAB>count`` lines in ``out/counts`` and the report in ``out/report``."""
    hist = titles.initial_histogram(_titles(spark, title_paths))
    text.write_key_values(hist, "bucket", "n", f"{out}/counts")
    text.write_report(with_total(hist), f"{out}/report")


def sampled_histogram(
    spark: SparkSession, title_paths: list[str], out: str, lines: int, per_split: bool = False
) -> None:
    """The histogram over the first ``lines`` lines of every title file.

    With ``per_split`` the sample is the first lines of every input split
    (block) of a file instead, as a split-at-a-time reader would take it.
    """
    by = ("src_file", "block_start") if per_split else ("src_file",)
    hist = titles.sampled_histogram(_titles(spark, title_paths), lines, by=by, order=("block_start", "row_id"))
    text.write_key_values(hist, "bucket", "n", f"{out}/counts")
    text.write_report(with_total(hist), f"{out}/report")


def lexicon(spark: SparkSession, title_paths: list[str], out: str, distinct: bool = True, files: int = 10) -> None:
    """Title words in byte order in ``files`` range-partitioned part files."""
    words_ = titles.title_word_rows(_titles(spark, title_paths)).select("word")
    text.write_sorted(words_.distinct() if distinct else words_, "word", out, files)


def query_lexicon(spark: SparkSession, logs: list[str], out: str, files: int = 10) -> None:
    """Distinct query words in byte order in ``files`` range-partitioned part files."""
    text.write_sorted(words.word_occurrences(text.read_search_log(spark, logs)).select("word").distinct(), "word", out, files)


def ingest_logs(spark: SparkSession, logs: list[str], table: str) -> int:
    """Append raw log files to the search-log table at ``table``, exactly once.

    Lines are identified by file name and line number; lines already in the
    table's ledger are skipped, so re-running over the same files adds
    nothing. Returns the number of rows added.
    """
    return ingest.append_log_batch(spark, table, text.read_numbered_lines(spark, logs))


def validate_logs(spark: SparkSession, logs: list[str], quarantine: str) -> DataFrame:
    """Write defective raw lines, with file and line number, to ``quarantine``.

    Returns the number of lines per status (ok, header and each defect).
    """
    return ingest.write_quarantine(text.read_numbered_lines(spark, logs), quarantine)


def strip_query_stopwords(spark: SparkSession, logs: list[str], stop_path: str, out: str) -> None:
    """The log with stop words removed from queries, five fields per line."""
    log = text.read_search_log(spark, logs)
    text.write_search_log(words.strip_query_stopwords(log, _stops(spark, stop_path)), out)


def strip_title_stopwords(spark: SparkSession, title_paths: list[str], stop_path: str, out: str) -> None:
    """Titles with stop words removed, one per line; emptied titles dropped."""
    cleaned = titles.clean_titles(_titles(spark, title_paths), _stops(spark, stop_path))
    text.write_titles(cleaned, out)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quarry.programs", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="program", required=True)
    for name in ("daily_volume", "weekly_volume", "success_share", "popular_urls", "popular_words"):
        s = sub.add_parser(name)
        s.add_argument("logs", nargs="+")
        s.add_argument("--out", required=True)
        if name == "weekly_volume":
            s.add_argument("--week-year", action="store_true")
        if name == "popular_urls":
            s.add_argument("--more-than", type=int, default=15)
    s = sub.add_parser("title_coverage")
    s.add_argument("--titles", nargs="+", required=True)
    s.add_argument("--logs", nargs="+", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--match", choices=["any", "all"], default="any")
    for name in ("initial_histogram", "sampled_histogram", "lexicon"):
        s = sub.add_parser(name)
        s.add_argument("titles", nargs="+")
        s.add_argument("--out", required=True)
        if name == "sampled_histogram":
            s.add_argument("--lines", type=int, required=True)
            s.add_argument("--per-split", action="store_true")
        if name == "lexicon":
            s.add_argument("--with-duplicates", action="store_true")
            s.add_argument("--files", type=int, default=10)
    s = sub.add_parser("query_lexicon")
    s.add_argument("logs", nargs="+")
    s.add_argument("--out", required=True)
    s.add_argument("--files", type=int, default=10)
    s = sub.add_parser("validate_logs")
    s.add_argument("logs", nargs="+")
    s.add_argument("--quarantine", required=True)
    s = sub.add_parser("ingest_logs")
    s.add_argument("logs", nargs="+")
    s.add_argument("--table", required=True)
    for name in ("strip_query_stopwords", "strip_title_stopwords"):
        s = sub.add_parser(name)
        s.add_argument("inputs", nargs="+")
        s.add_argument("--stop", required=True)
        s.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    a = _parser().parse_args(argv)
    spark = build_session(f"quarry-{a.program}")
    if a.program == "daily_volume":
        daily_volume(spark, a.logs, a.out)
    elif a.program == "weekly_volume":
        weekly_volume(spark, a.logs, a.out, a.week_year)
    elif a.program == "success_share":
        success_share(spark, a.logs, a.out)
    elif a.program == "popular_urls":
        popular_urls(spark, a.logs, a.out, a.more_than)
    elif a.program == "popular_words":
        popular_words(spark, a.logs, a.out)
    elif a.program == "title_coverage":
        title_coverage(spark, a.titles, a.logs, a.out, a.match)
    elif a.program == "initial_histogram":
        initial_histogram(spark, a.titles, a.out)
    elif a.program == "sampled_histogram":
        sampled_histogram(spark, a.titles, a.out, a.lines, a.per_split)
    elif a.program == "lexicon":
        lexicon(spark, a.titles, a.out, distinct=not a.with_duplicates, files=a.files)
    elif a.program == "query_lexicon":
        query_lexicon(spark, a.logs, a.out, a.files)
    elif a.program == "validate_logs":
        validate_logs(spark, a.logs, a.quarantine).orderBy("status").show(truncate=False)
    elif a.program == "ingest_logs":
        print(ingest_logs(spark, a.logs, a.table))
    elif a.program == "strip_query_stopwords":
        strip_query_stopwords(spark, a.inputs, a.stop, a.out)
    elif a.program == "strip_title_stopwords":
        strip_title_stopwords(spark, a.inputs, a.stop, a.out)


if __name__ == "__main__":
    main(sys.argv[1:])
