import datetime as dt

import pytest
from pyspark.sql import functions as F

from counterpane.operators import groups as G
from counterpane.settings import MEASURES
from counterpane.sources.tables import GROUP_AGGREGATES_SCHEMA


def agg_row(panel, date, group, stat, value, **kw):
    vals = {m: float(value) for m in MEASURES}
    vals.update(kw)
    return (panel, date, group, stat, *[vals[m] for m in MEASURES])


def overlapping(parts, date="2020-05-01", panel=1):
    """Overlapping rows from known exclusive parts of one level (made up for the test)."""
    a, d, b_only, f, nfns, susp = parts
    b = a + d + b_only
    total = b + f + nfns + susp
    rows = []
    for lv in ("ha", "ma", "la"):
        rows += [
            agg_row(panel, date, lv, "total", total),
            agg_row(panel, date, f"A_{lv}", "total", a),
            agg_row(panel, date, f"D_{lv}", "total", d),
            agg_row(panel, date, f"B_{lv}", "total", b),
            agg_row(panel, date, f"F_{lv}", "total", f),
            agg_row(panel, date, f"nfns_{lv}", "Total", nfns),
        ]
    return rows


def test_round_trip_recovers_exclusive_parts(spark):
    raw = spark.createDataFrame(overlapping((10, 25, 15, 15, 20, 15)), GROUP_AGGREGATES_SCHEMA)
    clean, quarantine = G.ingest_aggregates(raw)
    assert quarantine.count() == 0
    complete = G.complete_levels(G.aggregate_cells(clean))
    series = {r.series: r.n for r in G.exclusive_series(complete).collect()}
    assert series["A_ha"] == 10 and series["D_la"] == 25 and series["F_ma"] == 15 and series["nfns_ha"] == 20
    assert series["suspended_ha"] == 15
    res = {(r.level, r.measure): r.residual for r in G.subtract_subsets(complete).collect()}
    assert res[("ha", "n")] == 15
    # Emitted series sum to the level total less the B residual: 100 - 15.
    assert sum(v for k, v in series.items() if k.endswith("_ha")) == 85


def test_repeats_sum_and_absent_cells_fill(spark):
    rows = [
        agg_row(1, "2020-05-01", "A_ha", "total", 3),
        agg_row(1, "2020-05-01", "A_ha", "total", 4, n=None),
        agg_row(1, "2020-05-01", "ha", "total", 10),
        agg_row(1, "2020/05/02", "ha", "total", 10),
        agg_row(1, "2020-13-01", "ha", "total", 10),
        agg_row(1, "2020-05-01", "ha", "median", 10),
    ]
    raw = spark.createDataFrame(rows, GROUP_AGGREGATES_SCHEMA)
    clean, quarantine = G.ingest_aggregates(raw)
    assert sorted(r.reason for r in quarantine.collect()) == ["bad_date", "bad_date", "bad_stat"]
    cells = {r.series: r for r in G.aggregate_cells(clean).collect()}
    assert cells["A_ha"].n == 3.0 and cells["A_ha"].nusers == 7.0
    complete = G.complete_levels(G.aggregate_cells(clean)).collect()
    assert len(complete) == 18
    added = [r for r in complete if r.added]
    assert len(added) == 16 and all(r.n == 0 for r in added)


def test_suspended_stops_at_treated_start(spark):
    rows = overlapping((1, 1, 1, 1, 1, 1), date="2021-01-11") + overlapping((1, 1, 1, 1, 1, 0), date="2021-01-12")
    clean, _ = G.ingest_aggregates(spark.createDataFrame(rows, GROUP_AGGREGATES_SCHEMA))
    out = G.exclusive_series(G.complete_levels(G.aggregate_cells(clean))).collect()
    susp = sorted(str(r.date) for r in out if r.grouping == "suspended")
    assert susp == ["2021-01-11"] * 3


def test_key_check_reports_repeats_and_unknown(spark):
    rows = overlapping((1, 1, 1, 1, 1, 1)) + [agg_row(1, "2020-05-01", "A_ha", "total", 1), agg_row(1, "2020-05-01", "Z_ha", "avg", 1)]
    clean, _ = G.ingest_aggregates(spark.createDataFrame(rows, GROUP_AGGREGATES_SCHEMA))
    got = G.aggregate_key_check(clean).where(F.col("date") == F.lit("2020-05-01").cast("date")).collect()
    kinds = {(r.group, r.stat, r.issue): r.rows for r in got}
    assert kinds[("A_ha", "total", "repeated")] == 2
    assert kinds[("Z_ha", "avg", "unknown_group")] == 1
    assert kinds[("A_ha", "avg", "absent")] == 0


def test_cohorts(spark):
    series = spark.createDataFrame(
        [(f"{g}_{lv}", g, lv) for g in ("A", "D", "F", "nfns", "suspended") for lv in ("ha", "ma", "la")],
        "series string, grouping string, level string",
    )
    c = G.series_cohorts(series).collect()
    by = {}
    for r in c:
        by.setdefault(r.cohort, set()).add(r.series)
    assert len(by["all"]) == 15 and len(by["treated"]) == 3 and len(by["untreated"]) == 12
    assert by["level=ha"] == {"A_ha", "D_ha", "F_ha", "nfns_ha", "suspended_ha"}
