import dataclasses
import datetime as dt

from counterpane.plans import study
from counterpane.settings import ForecastSettings, StudyDates


def test_effect_report_stores_no_draws(spark, tmp_path, monkeypatch):
    dates = StudyDates()
    kinds = [("D_low", "D", "low", False), ("suspended_low", "suspended", "low", True)]
    cells = spark.createDataFrame(
        [(1, *k, dates.treated_start + dt.timedelta(days=i), 5.0, 3.0) for k in kinds for i in range(3)],
        "panel_id long, series string, grouping string, level string, treated boolean, date date, c double, o double",
    )
    first = dt.date(2020, 11, 1)
    residuals = spark.createDataFrame(
        [(1, 1, k[0], first + dt.timedelta(days=i), 0.1 * i, True) for k in kinds for i in range(14)],
        "panel_id long, fold int, series string, date date, residual double, complete_day boolean",
    )
    periods = spark.createDataFrame([("fully_treated", dates.treated_start, dates.panel_end)], "period string, start_date date, end_date date")
    stored, store = [], study.materialize
    monkeypatch.setattr(study, "materialize", lambda df: stored.append(df.columns) or store(df))
    out = str(tmp_path / "effects")
    study.effect_report_job(spark, cells, residuals, periods, out, dates, dataclasses.replace(ForecastSettings(), draws=3))
    assert stored and not [c for c in stored if "draw" in c]
    assert spark.read.parquet(f"{out}/daily_bands").count() == 3
