"""Reading damaged CSV exports."""

import datetime as dt

from counterpane.sources import exports
from counterpane.sources.tables import GROUP_AGGREGATES_SCHEMA

NAMES = [f.name for f in GROUP_AGGREGATES_SCHEMA.fields]


def test_short_lines_are_filled_and_long_ones_set_aside(spark, tmp_path):
    """Invented lines, damaged on purpose."""
    full = ",".join(["0.1"] * (len(NAMES) - 4))
    header = ",".join(NAMES)
    odd = '1,"2020-01-02","a, ""b"",\n é ","Total",'
    first = [header, odd + full, '2,"2020-01-02","","avg",7', '3,"2020-01-02","A_ha","total",' + full + ",9", '4,"2020-13-02","A_ha","total",' + full]
    second = [header, '5,"2020-01-03"," B_la","AVG",' + full.replace("0.1", "", 1), '6,"2020-01-03","x,y","avg",many', '7,"2020-01-03","x","avg",' + full + ",,,"]
    (tmp_path / "a.csv").write_text("\n".join(first) + "\n")
    (tmp_path / "b.csv").write_text("\n".join(second) + "\n")
    rows, rejected = exports.ingest_export(spark, str(tmp_path))
    got = {r.panel_id: r for r in rows.collect()}
    assert sorted(got) == [1, 2, 5]
    assert (got[1].group, got[1].stat, got[1].date) == ('a, "b",\n é ', "total", dt.date(2020, 1, 2))
    assert all(got[1][c] == 0.1 for c in NAMES[4:])
    assert (got[2].group, got[2].n) == ("", 7.0) and all(got[2][c] is None for c in NAMES[5:])
    assert got[5].n is None and got[5].nusers == 0.1 and got[5].group == " B_la"
    reasons = {r.record[0]: (r.reason, r.record) for r in rejected.collect()}
    assert {k: v[0] for k, v in reasons.items()} == {"3": "surplus_fields", "4": "bad_date", "6": "bad_number", "7": "surplus_fields"}
    assert reasons["3"][1] == first[3]
