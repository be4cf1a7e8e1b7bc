"""Physical plans: filters and column pruning reach the scan; no Python in the profile."""

from urbanlens.operators import linkage
from urbanlens.plans import explore, inputs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_heat_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(linkage.heat_complaints(inputs.requests(spark, sf0001)).select("unique_key"))
    assert "PushedFilters: [IsNotNull(complaint_type)" in plan
    assert "ReadSchema: struct<unique_key:string,complaint_type:string>" in plan


def test_counts_by_hour_reads_one_column(spark, sf0001):
    plan = _plan(explore.counts_by_hour(spark, sf0001))
    assert "ReadSchema: struct<created_date:string>" in plan


def test_a_looked_up_key_is_pushed_to_the_scan(spark, sf0001):
    assert "EqualTo(unique_key," in _plan(explore.lookup_request_by_key(spark, sf0001))


def test_stored_links_need_no_shuffle(spark, sf0001, tmp_path):
    complaints, lots = inputs.heat_complaints(spark, sf0001), inputs.lots(spark, sf0001)
    linkage.store_for_links(complaints, lots, "stored_links", str(tmp_path), buckets=4)
    for how in ("inner", "left"):
        linked = linkage.link_stored(spark, "stored_links", how)
        assert "SortMergeJoin" in _plan(linked) and "Exchange" not in _plan(linked)
        expected = linkage.link_requests_to_buildings(complaints, lots, how)
        assert linked.exceptAll(expected).count() == expected.exceptAll(linked).count() == 0


def test_first_rows_keep_the_stored_order(spark, tmp_path):
    for n in range(3):
        spark.range(10 * n, 10 * n + 10, 1, 1).write.parquet(str(tmp_path / f"rows/part={n}"))
    rows = explore.X.first_rows(spark.read.parquet(str(tmp_path / "rows")), 14)
    assert [r.id for r in rows.collect()] == list(range(14))
