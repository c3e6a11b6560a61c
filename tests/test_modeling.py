"""Click prediction and topic clusters, checked on held-out data."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import modeling


def _made_up_log(spark, n_users=400):
    # Made-up log: navigational queries ("www ...") are always clicked, on one
    # shared portal URL, other queries never, so a useful model must separate
    # them on held-out users.
    rows = []
    for u in range(n_users):
        for k in range(6):
            nav = (u + k) % 2 == 0
            query = f"www site{k} example" if nav else f"cheap thing{k} review"
            time = f"2006-01-{1 + k:02d} 1{k}:00:00"
            rows.append((u, query, time, 1 if nav else None, "http://portal.example/" if nav else None, "f"))
    return spark.createDataFrame(
        rows, "user_id long, query string, query_time string, item_rank int, click_url string, src_file string"
    )


def test_click_model_learns_held_out_signal(spark):
    log = _made_up_log(spark)
    model, auc = modeling.evaluate_click_model(log)
    assert auc > 0.9
    scored = modeling.score_searches(model, log.where(modeling.held_out("user_id")))
    assert scored.where((F.col("p_click") < 0) | (F.col("p_click") > 1)).count() == 0
    accuracy = scored.agg(F.avg((F.col("predicted_click") == F.col("clicked")).cast("double"))).first()[0]
    assert accuracy > 0.9


def test_scores_one_row_per_search_with_words(spark):
    log = _made_up_log(spark, n_users=50)
    model = modeling.fit_click_model(log)
    scored = modeling.score_searches(model, log)
    assert scored.count() == log.select("user_id", "query_time").distinct().count()


def test_queries_sharing_urls_and_words_cluster_together(spark):
    log = _made_up_log(spark, n_users=30)
    topics = modeling.query_topic_clusters(log, k=2, seed=1)
    got = {r.query: r.topic for r in topics.collect()}
    assert set(got) == {f"www site{k} example" for k in range(6)} | {f"cheap thing{k} review" for k in range(6)}
    nav = {got[f"www site{k} example"] for k in range(6)}
    other = {got[f"cheap thing{k} review"] for k in range(6)}
    assert len(nav) == 1 and len(other) == 1 and nav != other


def test_topic_clusters_read_the_log_once(spark, tmp_path):
    # Made-up log with repeated and blank queries.
    rows = [(1, " Red  car", "u1"), (2, "red car", None), (3, "red car", ""), (4, "blue sky", "u2"), (5, " ", "u2"), (6, None, "u3"), (7, "red car", "u2")]
    spark.createDataFrame(rows, "user_id long, query string, click_url string").write.parquet(str(tmp_path / "log"))
    topics = modeling.query_topic_clusters(spark.read.parquet(str(tmp_path / "log")), k=2, seed=1)
    assert {(r.query, r.n_rows, r.n_clicks) for r in topics.collect()} == {("red car", 4, 2), ("blue sky", 1, 1)}
    plan = topics._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and str(tmp_path) not in plan
