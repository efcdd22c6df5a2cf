import datetime as dt

from counterpane.operators import documents, reports
from counterpane.plans.forecasting import crossfit_runs
from counterpane.settings import StudyDates

D = dt.date


def test_reports_are_labelled_and_ordered(spark, tmp_path):
    effects = "counterfactual_total double, observed_total double, prevented double, reduction double"
    summary = spark.createDataFrame(
        [(1, p, D(2021, 1, 6), D(2021, 1, 11), 9.0, 5.0, 4.0, 0.4) for p in ("rollout_and_post", "rollout", "fully_treated")],
        f"panel_id long, period string, start_date date, end_date date, {effects}",
    )
    scores = spark.createDataFrame(
        [(1, f, h, 0.2, 0.1, None) for f in ("mean", "2", "1") for h in ("full", "first60")],
        "panel_id long, fold string, horizon string, wape double, bias_share double, wave_corr double",
    )
    parts = spark.createDataFrame(
        [(1, "level", "ha", 9.0, 5.0, 4.0, 0.4, 0.8), (1, "level", "ma", 3.0, 2.0, 1.0, 0.3, 0.2),
         (1, "level", "la", None, None, None, None, None), (1, "grouping", "A", 9.0, 5.0, 4.0, 0.4, 1.0)],
        f"panel_id long, dimension string, member string, {effects}, share double",
    )
    folds = {1: (D(2020, 9, 8), D(2021, 1, 5)), 2: (D(2020, 11, 7), D(2021, 1, 5))}
    found = reports.write_reports(
        {"headline": reports.headline(summary), "validation": reports.validation(scores, folds),
         "decomposition": reports.decomposition(parts)},
        str(tmp_path / "reports"),
    )
    rows = {(r["section"], r["position"]): r for r in found.collect()}
    assert len(rows) == found.count() == 10
    assert [rows["headline", k]["name"] for k in (1, 2, 3)] == ["rollout", "fully_treated", "rollout_and_post"]
    assert [(rows["validation", k]["name"], rows["validation", k]["horizon_days"]) for k in (1, 2, 3)] == [("1", 120), ("2", 60), ("mean", 90)]
    assert rows["validation", 3]["start_date"] is None and rows["validation", 1]["prevented"] is None
    assert [rows["level", k]["label"] for k in (1, 2, 3)] == ["Medium activity", "High activity", "Low activity"]
    assert rows["grouping", 1]["label"] == "A"
    assert "wape" not in spark.read.parquet(str(tmp_path / "reports" / "headline")).columns


def test_outlets_are_counted_once_a_day(spark):
    day = D(2020, 5, 1)
    docs = spark.createDataFrame(
        [(day, "a", True), (day, "a", False), (day, "b", False), (day, "A", False), (D(2020, 5, 2), "a", False)],
        "date date, source string, is_election boolean",
    )
    dates = StudyDates(feed_start=day, feed_end=D(2020, 5, 3))
    rows = documents.document_source_reach(docs, spark, dates).orderBy("date").collect()
    assert [tuple(r)[1:] for r in rows] == [(3, 1), (1, 0), (0, None)]


def test_crossfit_runs_hold_equally_many_dates():
    # no target falls in the long gap, which must not count
    days = [D(2020, 1, 1) + dt.timedelta(days=k) for k in (*range(96), 300)]
    assert crossfit_runs(days) == [(days[90], days[93]), (days[94], days[96])]
    assert crossfit_runs(days[:91]) == [(days[90], days[90])]
    assert crossfit_runs(days[:90]) == []
