"""Searches, the log for release, the nightly load and the forecast on small made-up logs."""

from __future__ import annotations

import datetime as dt
import os

from quarry.plans import exports, ingest
from quarry.session import scratch_dir
from quarry.sources.tables import LOG_SCHEMA


def log_of(spark, rows):
    return spark.createDataFrame([(*r, "made-up.txt") for r in rows], LOG_SCHEMA)


def test_search_table(spark):
    t = "2006-01-05 10:00:00"
    rows = [(1, "b", t, 2, "u2"), (1, "a", t, None, "u9"), (1, "b", t, 2, "u1"), (1, "b", t, 2, "u1"), (None, None, None, 3, ""), (None, "", None, None, None), (2, "q", "", None, None)]
    got = exports.search_table(log_of(spark, rows), scratch_dir(spark, "test")).collect()
    found = {(r.user_id, r.query_time): (r.day, r.n_rows, r.queries, [tuple(c) for c in r.clicks]) for r in got}
    assert found == {
        (1, t): ("2006-01-05", 4, ["a", "b"], [(2, "u1"), (2, "u1"), (2, "u2"), (None, "u9")]),
        (None, None): (None, 2, [""], []),
        (2, ""): ("", 1, ["q"], []),
    }


def test_shareable_log(spark):
    t = "2006-01-05 10:00:00"
    rows = [(u, "New  york", t, 1, "shared" if u < 4 else "rare") for u in (1, 2, 3, 4)]
    rows += [(1, "my name", t, 1, "shared"), (None, "new york", None, None, ""), (1, None, t, None, None), (1, "NEW york ", t, 2, None)]
    got = exports.shareable_log(log_of(spark, rows), scratch_dir(spark, "test"), users=2).collect()
    assert sorted((r.query, r.day or "", r.item_rank or 0, r.click_url or "") for r in got) == [
        ("new york", "", 0, ""),
        ("new york", "2006-01-05", 1, ""),
        *[("new york", "2006-01-05", 1, "shared")] * 3,
        ("new york", "2006-01-05", 2, ""),
    ]
    keys = [r.user_key for r in got]
    assert len({k for k in keys if k}) == 4 and keys.count(None) == 1


def test_repeated_load_changes_nothing(spark):
    # Made-up raw lines: two good ones, a header, and two defects.
    texts = ["7\tq\t2006-01-05 10:00:00", "8\tq\t2006-01-05 10:00:00\t1\thttp://a.test\r", "AnonID\tQuery\tQueryTime", "", "x\tq\t2006"]
    lines = spark.createDataFrame([("f", i, text) for i, text in enumerate(texts)], "src_file string, line_no long, line string")
    base = log_of(spark, [(7, "q", "2006-01-05 11:00:00", None, None)])
    folder = scratch_dir(spark, "test")
    for _ in range(2):
        report = ingest.nightly_log_load(spark, folder, lines, base).collect()
        assert [(r.day, r.n_rows, r.n_users, r.n_success) for r in report] == [("2006-01-05", 3, 2, 1)]
        refused = spark.read.parquet(os.path.join(folder, "quarantine")).collect()
        assert sorted((r.line_no, r.status) for r in refused) == [(3, "blank"), (4, "bad_id")]
