"""CSV folder reads and report writes round trip."""

import os

import pytest

import oracle
from careflow import jobs
from careflow.plans.feed_jobs import FeedVisitTable
from careflow.plans.run import run_measure_from_dir
from careflow.session import read_if_written
from careflow.sources.feed import read_csv_folder, write_csv
from careflow.sources.warehouse import land_tables


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_single_file_folder(spark, scratch):
    _write(scratch, "only.csv", "mrn,practice_name,last_seen,extra_1,extra_2\n001,A,1/1/2026,,\n")
    rows = read_csv_folder(spark, scratch).collect()
    assert [(r.source_file, r.mrn, r.practice_name) for r in rows] == [("only.csv", "001", "A")]


def test_reordered_headers_and_quotes(spark, scratch):
    _write(scratch, "a.csv", 'mrn,practice_name,last_seen,extra_1,extra_2\n001,"Smith, Jones",1/1/2026,x,y\n')
    _write(scratch, "b.csv", "extra_2,last_seen,mrn,practice_name,extra_1\nq,2026-01-02,002,B,p\n")
    _write(scratch, "c.txt", "mrn,practice_name,last_seen,extra_1,extra_2\n003,C,1/3/2026,,\n")
    rows = {r.mrn: r for r in read_csv_folder(spark, scratch).collect()}
    assert set(rows) == {"001", "002"}
    assert rows["001"].practice_name == "Smith, Jones"
    assert (rows["002"].last_seen, rows["002"].extra_1, rows["002"].extra_2) == ("2026-01-02", "p", "q")


def test_header_names_mapping(spark, scratch):
    _write(scratch, "a.csv", "MRN,PRACTICE_NAME,LAST_SEEN_DTS,X1,X2\n 007 ,P,1/1/2026,,\n")
    names = {"mrn": "MRN", "practice_name": "PRACTICE_NAME", "last_seen": "LAST_SEEN_DTS",
             "extra_1": "X1", "extra_2": "X2"}
    rows = read_csv_folder(spark, scratch, header_names=names).collect()
    assert rows[0].mrn == " 007 "


def test_further_columns_and_line_numbers(spark, scratch):
    _write(scratch, "a.csv", "id,mrn,practice_name,last_seen,extra_1,extra_2,more\n1,001,A,1/1/2026,,,z\n2,002,B,1/2/2026,,,z\n")
    _write(scratch, "b.csv", "\ufeffMRN ,practice_name,last_seen,extra_1,extra_2\n003,C,1/3/2026,,\n")
    rows = read_csv_folder(spark, scratch).collect()
    assert sorted((r.source_file, r.line_no, r.mrn, r.practice_name) for r in rows) == [
        ("a.csv", 2, "001", "A"), ("a.csv", 3, "002", "B"), ("b.csv", 2, "003", "C"),
    ]


def test_a_file_without_a_needed_column_is_named(spark, scratch):
    _write(scratch, "good.csv", "mrn,practice_name,last_seen,extra_1,extra_2\n001,A,1/1/2026,,\n")
    _write(scratch, "renamed.csv", "mrn,practice,last_seen,extra_1,extra_2\n002,B,1/1/2026,,\n")
    with pytest.raises(ValueError, match="renamed.csv has no column PRACTICE_NAME"):
        read_csv_folder(spark, scratch)


def test_measure_runs_from_feed_files_and_replaces_its_reports(spark, scratch, data_root):
    tables, feed, out = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    os.mkdir(feed)
    visits = spark.read.parquet(f"{tables}/external_visit.parquet").filter("source_file like '%.csv'").toPandas()
    for name, rows in visits.groupby("source_file"):
        rows[["extra_2", "mrn", "practice_name", "last_seen", "extra_1"]].to_csv(os.path.join(feed, name), index=False)
    report = run_measure_from_dir(spark, tables, out, feed_dir=feed)
    expected = oracle.spark_rows(jobs.visit_report(spark, tables, out))  # from the table, over the same folder
    assert oracle.spark_rows(report) == expected
    written = spark.read.option("header", True).csv(f"{out}/visit_report")
    assert written.count() == sum(expected.values()) and "provider_1" in written.columns and "providers" not in written.columns
    assert written.filter("pcp is null").count() == 0  # missing values read NA
    detail = spark.read.option("header", True).csv(f"{out}/follow_up_detail")
    assert detail.columns == ["visit_id", "visit_date", "practice_name"] and detail.count() >= written.count()


def test_only_missing_folders_count_as_unwritten(spark, scratch):
    assert read_if_written(spark, os.path.join(scratch, "none"), "id int") is None
    assert FeedVisitTable(spark, os.path.join(scratch, "none")).visits().count() == 0


def test_landing_again_drops_months_that_are_gone(spark, scratch):
    rows = spark.createDataFrame([(1, 20260105), (2, 20260205)], "encounter_key int, start_date_key int")
    land_tables(spark, {"encounter": rows}, scratch)
    path = land_tables(spark, {"encounter": rows.filter("encounter_key = 2")}, scratch)["encounter"]
    assert [r.encounter_key for r in spark.read.parquet(path).collect()] == [2]


def test_write_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, None, "a, b"), (2, "", " c ")], "id int, x string, y string")
    out = os.path.join(scratch, "out")
    write_csv(df, out)
    text = "".join(
        open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.endswith(".csv")
    )
    assert "id,x,y" in text
    assert '1,NA,"a, b"' in text
    assert "2,, c " in text
    write_csv(df.limit(1), out)
    again = spark.read.option("header", True).csv(out)
    assert again.count() == 1


def test_fields_with_line_breaks(spark, scratch):
    # Made-up rows; the second file has no line break in a field and can be split.
    _write(scratch, "a.csv", 'last_seen,mrn,practice_name,extra_1,extra_2\n1/1/2026,001,"North\nClinic, ""A""","x\r\ny",\n\n1/2/2026,002,B,,"z"\n')
    _write(scratch, "b c+.csv", 'mrn,practice_name,last_seen,extra_1,extra_2\n003,"C ""5""",1/3/2026,,\n004,D,1/4/2026,,\n')
    rows = read_csv_folder(spark, scratch).collect()
    assert sorted((r.source_file, r.line_no, r.mrn, r.practice_name, r.last_seen) for r in rows) == [
        ("a.csv", 2, "001", 'North\nClinic, "A"', "1/1/2026"),
        ("a.csv", 3, "002", "B", "1/2/2026"),
        ("b c+.csv", 2, "003", 'C "5"', "1/3/2026"),
        ("b c+.csv", 3, "004", "D", "1/4/2026"),
    ]
    unnumbered = read_csv_folder(spark, scratch, line_numbers=False).collect()
    assert {r.line_no for r in unnumbered} == {None} and {r.mrn for r in unnumbered} == {r.mrn for r in rows}


def test_line_numbers_of_a_file_in_many_blocks(spark, scratch):
    rows = "".join(f"{k},P{'x' * (k % 50)},1/1/2026,,\n" for k in range(2, 5000))
    _write(scratch, "big.csv", f"mrn,practice_name,last_seen,extra_1,extra_2\n{rows}")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = read_csv_folder(spark, scratch)
        assert read.rdd.getNumPartitions() > 1
        found = read.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(found) == 4998 and all(r.line_no == int(r.mrn) for r in found)
