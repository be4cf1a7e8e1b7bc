"""CSV round trips, appends, compaction, version merging and quarantine."""

import gzip
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from urbanlens.operators import versions as V
from urbanlens.plans import ingest
from urbanlens.schema import REQUEST_COLUMNS, REQUEST_SCHEMA
from urbanlens.sources import csv as csv_io
from urbanlens.sources.tables import TableLayout

# Text that CSV defaults damage: quotes, commas, line breaks, edge white space, empty and NULL.
AWKWARD = ['say "hi", then go', "line one\nline two", "  padded\t", "", None, '""', "tail,", "plain"]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(AWKWARD)], "i int, v string")
    path = str(tmp_path / "out")
    csv_io.write_csv(df, path)
    back = {r["i"]: r["v"] for r in csv_io.read_written_csv(spark, path, df.schema).collect()}
    assert back == dict(enumerate(AWKWARD))


def _requests(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in REQUEST_COLUMNS) for r in rows], REQUEST_SCHEMA)


def test_append_checks_columns_first(spark, tmp_path):
    a = _requests(spark, [{"unique_key": "1"}])
    a.write.parquet(str(tmp_path / "a.parquet"))
    a.select(*reversed(REQUEST_COLUMNS)).write.parquet(str(tmp_path / "b.parquet"))
    out = str(tmp_path / "out")
    with pytest.raises(ValueError):
        ingest.append_job(spark, str(tmp_path / "a.parquet"), str(tmp_path / "b.parquet"), out)
    assert not os.path.exists(out)


def test_appended_files_are_compressed_and_headered(spark, tmp_path):
    # Made up for the test: text with quotes, a comma and a line break.
    rows = _requests(spark, [{"unique_key": "1", "descriptor": 'NO "HEAT",\nNO WATER'}, {"unique_key": "2", "city": ""}])
    first, out = str(tmp_path / "a.parquet"), tmp_path / "out"
    rows.coalesce(1).write.parquet(first)
    both = ingest.append_job(spark, first, first, str(out))
    assert sorted(map(str, both.collect())) == sorted(2 * [*map(str, rows.collect())])
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert parts and all(p.endswith(".csv.gz") for p in parts)
    for p in parts:
        assert gzip.open(out / p, "rt").read().count(",".join(REQUEST_COLUMNS) + "\n") == 1


def test_compact_writes_exactly_n_headered_files(spark, sf0001, tmp_path):
    out = str(tmp_path / "compact")
    back = ingest.compact_job(spark, TableLayout(sf0001).requests, out, files=8)
    parts = [p for p in os.listdir(out) if p.endswith(".csv")]
    assert len(parts) == 8
    header = ",".join(REQUEST_COLUMNS)
    for p in parts:
        with open(os.path.join(out, p)) as f:
            text = f.read()
        assert text.startswith(header + "\n") and text.count(header) == 1
    src = spark.read.parquet(TableLayout(sf0001).requests)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    assert os.path.exists(TableLayout(sf0001).requests)


def test_newest_version_rules(spark):
    rows = [
        {"unique_key": "1", "closed_date": "01/02/2015 10:00:00 AM", "status": "Open"},
        {"unique_key": "1", "closed_date": "01/03/2015 10:00:00 AM", "status": "Closed"},
        {"unique_key": "1", "closed_date": "N/A", "status": "Started"},
        {"unique_key": "2", "closed_date": None, "status": "Open"},
        {"unique_key": "2", "closed_date": None, "status": "Pending"},
        {"unique_key": "3", "status": "Open", "agency": "A"},
        {"unique_key": "3", "status": "Open", "agency": "B"},
        {"unique_key": "3", "status": "Open", "agency": "B"},
    ]
    got = {r["unique_key"]: r for r in V.newest_versions(_requests(spark, rows)).collect()}
    assert got["1"]["status"] == "Closed" and got["2"]["status"] == "Pending" and got["3"]["agency"] == "B"
    once = V.newest_versions(_requests(spark, rows))
    twice = V.upsert(once, _requests(spark, rows))
    assert once.exceptAll(twice).count() == 0 and twice.count() == 3


def test_quarantine_matches_duckdb(spark, sf001, tmp_path):
    t = TableLayout(sf001)
    got = ingest.quarantine_job(spark, t.requests, t.postal_codes, str(tmp_path / "judged"))
    got = {r["id"]: list(r["reasons"]) for r in got.collect()}
    from urbanlens.plans.profiling_sql import FLOAT_RE, INT_RE, ZIPSET_CTE, int_expr, num_expr, ts_expr

    def coord_ok(c):
        return (f"(regexp_matches({c}, '{FLOAT_RE}') AND NOT regexp_matches({c}, '{INT_RE}') "
                f"AND ({num_expr(c)} BETWEEN 40.50 AND 45.01 OR {num_expr(c)} BETWEEN -79.76 AND -71.86))")

    con = duckdb.connect()
    con.execute(f"CREATE VIEW postal_codes AS SELECT * FROM read_parquet('{t.postal_codes}')")
    sql = f"""WITH {ZIPSET_CTE},
    r AS (SELECT *, file_row_number AS id FROM read_parquet('{t.requests}', file_row_number=true)),
    j AS (SELECT id, list_filter([
        CASE WHEN NOT regexp_matches(unique_key, '^[0-9]+$') THEN 'bad_key' END,
        CASE WHEN coalesce({ts_expr('created_date')} BETWEEN TIMESTAMP '2009-01-01' AND TIMESTAMP '2017-01-01', false)
             THEN NULL ELSE 'bad_created_date' END,
        CASE WHEN {ts_expr('closed_date')} < {ts_expr('created_date')} THEN 'closed_before_created' END,
        CASE WHEN incident_zip IS NOT NULL AND NOT coalesce(regexp_matches(incident_zip, '{INT_RE}')
             AND {int_expr('incident_zip')} IN (SELECT zip FROM zipset), false) THEN 'bad_zip' END,
        CASE WHEN (latitude IS NOT NULL AND NOT coalesce({coord_ok('latitude')}, false))
               OR (longitude IS NOT NULL AND NOT coalesce({coord_ok('longitude')}, false)) THEN 'bad_coordinates' END
    ], lambda x: x IS NOT NULL) AS reasons FROM r)
    SELECT id, reasons FROM j WHERE len(reasons) > 0"""
    expected = {row[0]: list(row[1]) for row in con.execute(sql).fetchall()}
    assert got == expected
    clean = spark.read.parquet(str(tmp_path / "judged" / "verdict=clean")).count()
    assert clean + len(got) == spark.read.parquet(t.requests).count()


def test_large_tables_are_written_as_several_csv_files(spark, tmp_path):
    rows = spark.range(0, csv_io.ROWS_PER_FILE + 5, numPartitions=1)
    csv_io.write_csv(rows, str(tmp_path / "out"))
    assert len([p for p in os.listdir(tmp_path / "out") if p.endswith(".csv")]) == 2
    assert csv_io.read_written_csv(spark, str(tmp_path / "out"), rows.schema).distinct().count() == csv_io.ROWS_PER_FILE + 5


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark):
    rows = _requests(spark, [{"unique_key": str(i)} for i in range(15)]).repartition(3)
    assert V.newest_versions(rows).rdd.glom().map(len).take(3) == [5, 5, 5]
    unnamed = _requests(spark, [{"unique_key": None}, {"unique_key": None, "status": "Open"}])
    assert V.newest_versions(rows.unionAll(unnamed)).count() == 16


def test_compaction_keeps_even_partitions_together(spark, tmp_path):
    csv_io.compact(spark.range(0, 1600, numPartitions=16), str(tmp_path / "out"), files=4)
    parts = [{int(i) // 100 for i in p.read_text().split()[1:]} for p in (tmp_path / "out").glob("*.csv")]
    assert len(parts) == 4 and sum(map(len, parts)) == 16


@pytest.mark.parametrize("texts, shared", [(["plain", 'say "hi", then go', "", None, " padded "], True), (AWKWARD, False), (["a\rb"], False)])
def test_tasks_share_a_large_csv_file_whose_records_are_lines(spark, tmp_path, texts, shared):
    rows = spark.createDataFrame([(i, texts[i % len(texts)]) for i in range(4000)], "i int, v string")
    csv_io.compact(rows, str(tmp_path / "out"), files=1)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        back = csv_io.read_written_csv(spark, str(tmp_path / "out"), rows.schema, large_files=True)
        assert (back.rdd.getNumPartitions() > 1) == shared
        assert {r.i: r.v for r in back.collect()} == {r.i: r.v for r in rows.collect()} and back.count() == 4000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("line, shared", [('"say ""hi"", then go",x', True), ('"two\nlines",x', False), ('5" pipe,"two\nlines",5"', False)])
def test_tasks_share_a_large_raw_csv_file_whose_records_are_lines(spark, tmp_path, monkeypatch, line, shared):
    # Made up for the test: the last text has stray quotes, which leave each of its two lines with an even number.
    path, width = str(tmp_path / "raw.csv"), 4 if line.startswith("5") else 3
    with open(path, "w") as f:
        f.write(",".join("abcd"[:width]) + "\n" + "".join(f"{i},{line}\n" for i in range(4000)))
    whole = csv_io.read_raw_csv(spark, path)
    monkeypatch.setattr(csv_io, "LARGE_FILE_BYTES", 8000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        for schema in (None, whole.schema):
            back = csv_io.read_raw_csv(spark, path, schema)
            assert (back.rdd.getNumPartitions() > 1) == shared
            assert back.columns == whole.columns and back.count() == 4000
            assert sorted(back.collect()) == sorted(whole.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
