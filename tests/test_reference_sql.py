import os

import duckdb
import pandas as pd
import pytest

from counterpane.operators import events, panel
from counterpane.plans import queries

CASES = {
    "late_event_audit": (events.LATE_EVENT_AUDIT_SQL, ["date"]),
    "target_date_exclusions": (panel.TARGET_DATE_EXCLUSIONS_SQL, ["date"]),
}
TABLES = ("news_events", "collection_outages")


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        src = os.path.join(path, "**", "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src}', hive_partitioning = false)")
    return con.execute(sql).df()


def _norm(df, keys):
    df = df.copy()
    for k in keys:
        df[k] = pd.to_datetime(df[k])
    if "levels" in df:
        df["levels"] = df["levels"].map(lambda v: tuple(v))
    return df.sort_values(keys).reset_index(drop=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, name):
    tables = os.path.join(data_root, folder)
    sql, keys = CASES[name]
    mine = _norm(getattr(queries, name)(spark, tables).toPandas(), keys)
    ref = _norm(_duck(tables, sql), keys)
    assert list(mine.columns) == list(ref.columns)
    assert len(mine) == len(ref)
    for c in mine.columns:
        if pd.api.types.is_numeric_dtype(ref[c]):
            assert (mine[c].astype("float64").fillna(-1) == ref[c].astype("float64").fillna(-1)).all(), c
        else:
            assert mine[c].tolist() == ref[c].tolist(), c
