import datetime as dt

import numpy as np
import pandas as pd

from counterpane.operators import documents, placebo, screening

DAY = dt.date(2020, 1, 1)


def test_theme_screening_equals_dense_version(spark):
    rng = np.random.default_rng(3)
    days = [DAY + dt.timedelta(k) for k in range(30)]
    docs = []
    for k, day in enumerate(days):
        for _ in range(0 if k in (4, 5) else int(rng.integers(1, 6))):  # two days without documents
            docs.append((day, ";" + ";".join(["EVERY", *rng.choice(["A", "B", " B", "C"], rng.integers(0, 4))]) + ";;"))
    docs += [(days[9], ";RARE;EVERY;"), (days[-1], ";LAST;EVERY;"), (DAY + dt.timedelta(40), ";LATER;"), (days[3], None)]
    y = {(p, d): None if rng.random() < 0.2 else (7.0 if p == 3 else float(rng.normal(100, 9))) for p in (1, 2, 3) for d in days}
    y |= {(4, d): None for d in days}
    got = screening.theme_screening(
        spark.createDataFrame(docs, "date date, themes string"),
        spark.createDataFrame([(*k, v) for k, v in y.items()], "panel_id long, date date, y double"),
        spark.createDataFrame([(d,) for d in days], "date date"),
    ).collect()

    bags = [(d, set((t or "").split(";")) - {""}) for d, t in docs if d in days]
    total = pd.Series([d for d, _ in bags]).value_counts()
    expected = {}
    for theme in set().union(*(b for _, b in bags)):
        on = [d for d, b in bags if theme in b]
        for panel in (1, 2, 3, 4):
            pairs = [(on.count(a) / total[a], y[panel, b]) for a, b in zip(days, days[1:]) if a in total and y[panel, b] is not None]
            x, z = (np.array(v) for v in zip(*pairs)) if pairs else (np.zeros(0), np.zeros(0))
            flat = len(x) < 2 or np.ptp(x) == 0 or np.ptp(z) == 0
            expected[panel, theme] = (len(on), len(set(on)), len(x), None if flat else np.corrcoef(x, z)[0, 1])
    assert {(r.panel_id, r.theme) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        *counts, corr = expected[r.panel_id, r.theme]
        assert [r.documents, r.days, r.pairs] == counts
        assert (r.lead_corr is None) == (corr is None) and (corr is None or abs(r.lead_corr - corr) < 1e-9)


def test_first_loaded_breaks_ties_by_column_order(spark):
    rows = [("a", 5, "2020-01-02", "x"), ("a", 9, "2020-01-01", "y"), ("a", 9, "2020-01-01", None), ("b", None, "2020-01-01", "z")]
    got = documents.first_loaded(spark.createDataFrame(rows, "gkg_record_id string, date_added int, partition_date string, v2_themes string"))
    assert {(r.gkg_record_id, r.date_added, r.v2_themes) for r in got.collect()} == {("a", 9, None), ("b", None, "z")}


def test_placebo_effects_equal_separate_runs(spark):
    rng = np.random.default_rng(4)
    rows = [
        (p, s, DAY + dt.timedelta(k), None if rng.random() < 0.1 or p == 3 else int(rng.integers(50, 90)) // (1 + (k >= 60)))
        for p in (1, 2, 3) for s in ("u", "v") for k in range(80)
    ]
    real = DAY + dt.timedelta(60)
    starts = placebo.placebo_starts(DAY, real, 15, history=10, step=7)
    assert starts[0] == DAY + dt.timedelta(10) and starts[-1] == DAY + dt.timedelta(45) and len(starts) == 6
    panel = spark.createDataFrame(rows, "panel_id long, series string, date date, fake_merged long")
    got = {(r.panel_id, r.start_date): r for r in placebo.placebo_effects(panel, real, starts, 15).collect()}
    assert len(got) == 3 * 7
    frame = pd.DataFrame(rows, columns=["p", "s", "d", "o"]).dropna()
    for p in (1, 2):
        cuts = {}
        for start in [real, *starts]:
            mean = frame[(frame.p == p) & (frame.d < start)].groupby("s").o.mean()
            window = frame[(frame.p == p) & (frame.d >= start) & (frame.d < start + dt.timedelta(15))]
            c, o, r = window.s.map(mean).sum(), window.o.sum(), got[p, start]
            cuts[start] = (c - o) / c
            np.testing.assert_allclose([r.counterfactual_total, r.observed_total, r.prevented, r.reduction], [c, o, c - o, cuts[start]])
            assert r.placebo == (start != real) and r.end_date == start + dt.timedelta(14)
        share = np.mean([abs(cuts[s]) >= abs(cuts[real]) for s in starts])
        assert {r.extreme_share for k, r in got.items() if k[0] == p} == {share}
    assert all(r.reduction is None and r.observed_total is None and r.extreme_share is None for k, r in got.items() if k[0] == 3)
