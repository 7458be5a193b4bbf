"""Catalog tables and permanent views of the mart, seen from another session."""

from __future__ import annotations

from timbertrace.plans import named_mart, refresh, reports
from timbertrace.sources.store import MartStore
from timbertrace.sources.tables import load_sources

from .helpers import normalised
from .test_refresh import LOADED, _key_clean


def test_a_new_session_reads_tables_and_views_by_name(spark, small, scratch):
    s = _key_clean(load_sources(spark, small))
    load = lambda target: refresh.refresh_mart(spark, s, target, loaded_at=LOADED, namespace="mart_test")
    load(scratch)
    found = {r.object_name: (r.object_type, r.row_count, r.column_count) for r in named_mart.named_objects(spark, "mart_test").collect()}
    store = MartStore(spark, scratch)
    packs, lines = store.read(refresh.PACKS), store.read(refresh.LINES)
    assert found[refresh.LINES] == ("table", lines.count(), 64) and found[refresh.PACKS] == ("table", packs.count(), 67)
    assert set(found) == {refresh.LINES, refresh.PACKS, *reports.REPORT_VIEWS}
    other = spark.newSession()
    for name, build in reports.REPORT_VIEWS.items():
        view, report = other.table(f"mart_test.{name}"), build(packs, lines)
        assert view.columns == report.columns and found[name][0] == "view"
        assert normalised(tuple(r) for r in view.collect()) == normalised(tuple(r) for r in report.collect()), name
    load(scratch)
    load(scratch + "-elsewhere")
    again = {r.object_name: (r.object_type, r.row_count, r.column_count) for r in named_mart.named_objects(spark, "mart_test").collect()}
    assert again == found
    assert "elsewhere" in spark.newSession().table(f"mart_test.{refresh.PACKS}").inputFiles()[0]
