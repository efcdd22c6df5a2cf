import datetime as dt

import pytest
from pyspark.sql import functions as F

from counterpane.operators import documents as D
from counterpane.settings import DocumentRules, StudyDates
from counterpane.sources.tables import NEWS_DOCS_SCHEMA

# All rows below are made up for the test; names and hosts are fictional.
DAY = dt.date(2020, 5, 1)
TS = dt.datetime(2020, 5, 1, 10, 0)


def doc(i, **kw):
    base = dict(
        gkg_record_id=f"r{i}",
        partition_date=DAY,
        date_added=TS,
        source_collection=1,
        source_name="a.example",
        document_identifier=f"https://a.example/{i}",
        v2_themes="ELECTION,12;TAX,3",
        v2_locations="1#Springfield#US#USIL#1#2#3",
        v2_persons="Harlan Brooke,10",
        v2_organizations="Red Party,5",
        v2_tone="-2.0,1,2,3,4,5,6",
        translation_info=None,
    )
    base.update(kw)
    return tuple(base[f.name] for f in NEWS_DOCS_SCHEMA.fields)


@pytest.fixture()
def raw(spark):
    rows = [
        doc(1),
        doc(1),  # exact repeat of a delivery
        doc(2, v2_tone="4.0,1", source_name=None, v2_themes="election,1"),
        doc(3, v2_tone="0,1", source_name="", v2_themes=None, v2_persons=None, v2_organizations=None),
        doc(4, v2_tone=None, v2_themes="ELECTION_FRAUD,1", v2_persons="Otto Kessler,1", v2_organizations="",
            v2_locations="6#Nowhere#US#X;4#Some #US name#JA#x"),
        doc(5, translation_info="srclc:fra;eng:1"),
        doc(6, source_collection=2),
        doc(7, partition_date=dt.date(2019, 11, 1)),
        doc(8, v2_tone="n/a,1", translation_info=""),
    ]
    return spark.createDataFrame(rows, NEWS_DOCS_SCHEMA)


def test_normalize_keeps_untranslated_web_news_once(raw):
    out = {r.gkg_record_id: r for r in D.normalize_documents(raw).collect()}
    assert sorted(out) == ["r1", "r2", "r3", "r4", "r8"]
    assert out["r1"].themes == ";ELECTION;TAX;"
    assert out["r2"].source == "unknown" and out["r3"].source == "unknown"
    assert out["r3"].themes == ";;" and out["r3"].persons == "" and out["r3"].organizations == ""
    assert out["r1"].persons == "harlan brooke" and out["r1"].organizations == "red party"
    assert out["r4"].tone is None and out["r8"].tone is None and out["r2"].tone == 4.0
    assert out["r2"].themes == ";ELECTION;"


def test_us_context_rules(raw):
    ctx = {r.gkg_record_id: r for r in D.us_context_documents(D.normalize_documents(raw)).collect()}
    assert ctx["r1"].is_election and ctx["r1"].has_us_location and ctx["r1"].mentions_actor
    assert "r4" not in ctx  # type 6 and a name holding '#US' do not count
    assert ctx["r2"].is_election  # lower-case theme counts after upper-casing
    assert sorted(ctx) == ["r1", "r2", "r3", "r8"]


def test_daily_metrics_example(spark):
    # Tones -2, 4, 0 and NULL on one day: mean 2/3, shares 1/3 each.
    rows = [doc(1, v2_tone="-2"), doc(2, v2_tone="4"), doc(3, v2_tone="0"), doc(4, v2_tone=None)]
    raw = spark.createDataFrame(rows, NEWS_DOCS_SCHEMA)
    dates = StudyDates(feed_start=DAY, feed_end=DAY + dt.timedelta(days=1))
    table = D.document_daily_table(raw, spark, dates)
    got = {r.date: r for r in D.document_daily_metrics(table).collect()}
    r = got[DAY]
    assert r.us_document_count == 4
    assert r.us_mean_tone == pytest.approx(2 / 3)
    assert r.us_negative_share == pytest.approx(1 / 3) and r.us_positive_share == pytest.approx(1 / 3)
    empty = got[DAY + dt.timedelta(days=1)]
    assert empty.us_document_count == 0 and empty.election_document_count is None
    assert empty.us_negative_share == 0


def test_quarantine_reasons(raw):
    got = {(r.gkg_record_id, r.reason): r.occurrences for r in D.document_quarantine(raw).collect()}
    assert got[("r1", "repeated_delivery")] == 1
    assert got[("r2", "missing_source")] == 1
    assert got[("r3", "missing_source")] == 1
    assert got[("r4", "bad_tone")] == 1
    assert ("r1", "bad_tone") not in got


def test_actor_rows_are_complete(raw, spark):
    dates = StudyDates(feed_start=DAY, feed_end=DAY)
    table = D.document_daily_table(raw, spark, dates)
    actors = D.actor_daily_metrics(table).collect()
    assert len(actors) == 8
    a = {(r.actor, r.scope): r for r in actors}
    assert a[("candidate_a", "any")].document_count == 3  # r1, r2 and r8
    assert a[("red_party", "election")].document_count == 3
