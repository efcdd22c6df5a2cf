"""Design rows look the same in training and in forecasts of any length."""

import datetime as dt

import pytest

from counterpane.operators import groups

DAY = dt.date(2020, 3, 1)


def test_residual_averages_use_mean_of_repeats_and_skip_absent_cells(spark):
    """Users: B 10, A 4, D 1; averages: B 2 (from rows of 1 and 3), A 3, D 2 or absent."""
    users = {"B_ha": 10.0, "A_ha": 4.0, "D_ha": 1.0}
    rows = []
    for day, averages in ((0, [("B_ha", 1.0), ("B_ha", 3.0), ("A_ha", 3.0), ("D_ha", 2.0)]), (1, [("B_ha", 2.0), ("A_ha", 3.0)])):
        date = DAY + dt.timedelta(days=day)
        rows += [(1, date, g, "total", *[n if m == "nusers" else 0.0 for m in groups.MEASURES]) for g, n in users.items()]
        rows += [(1, date, g, "avg", *[a] * len(groups.MEASURES)) for g, a in averages]
    clean = spark.createDataFrame(rows, "panel_id long, date date, `group` string, stat string, " + ", ".join(f"{m} double" for m in groups.MEASURES))
    complete = groups.complete_levels(groups.aggregate_cells(clean))
    got = groups.residual_averages(complete, groups.average_cells(clean)).where("part = 'residual' and level = 'ha' and measure = 'n'")
    found = {r.date: r.average for r in got.collect()}
    assert found[DAY] == pytest.approx((2 * 10 - 3 * 4 - 2 * 1) / 5)
    assert found[DAY + dt.timedelta(days=1)] is None
