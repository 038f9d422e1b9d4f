"""Landing reports on small made-up landing tables."""

import datetime as dt

from airledger.operators import ingest
from airledger.schema import LANDED_FILE_SCHEMA, LANDED_LINE_SCHEMA

HEADER = "Measurement date,Station code,Station name,SO2,NO2,O3,CO,PM10,PM2.5"


def test_redelivered_files_counts_same_and_changed_lines(spark):
    # Made-up landing tables: file 2 resends file 1 (same feed and data date) with one line
    # repeated, one corrected and one new; file 3 is another feed's file for the same date.
    files = spark.createDataFrame(
        [
            (1, "f1", "f1/readings_2024-01-05.csv", HEADER, dt.datetime(2024, 1, 6, 1)),
            (2, "f1", "f1/readings_2024-01-05_resend.csv", HEADER, dt.datetime(2024, 1, 6, 5)),
            (3, "f2", "f2/readings_2024-01-05.csv", HEADER, dt.datetime(2024, 1, 6, 2)),
        ],
        LANDED_FILE_SCHEMA,
    )
    lines = spark.createDataFrame(
        [
            (1, 2, "2024-01-05 00:00", "101", "A", "1", "2", "3", "0.5", "20", "10"),
            (1, 3, "2024-01-05 01:00", "101", "A", "1", "2", "3", "0.5", "20", None),
            (2, 2, "2024-01-05 00:00", "101", "A renamed", "1", "2", "3", "0.5", "20", "10"),
            (2, 3, "2024-01-05 01:00", "101", "A", "1", "2", "3", "0.5", "20", "12"),
            (2, 4, "2024-01-05 02:00", "101", "A", "1", "2", "3", "0.5", "20", "9"),
            (3, 2, "2024-01-05 00:00", "201", "B", "1", "2", "3", "0.5", "20", "10"),
        ],
        LANDED_LINE_SCHEMA,
    )
    rows = [r.asDict() for r in ingest.redelivered_files(files, lines).collect()]
    assert rows == [
        {"file_id": 2, "file_name": "f1/readings_2024-01-05_resend.csv", "earlier_file_id": 1,
         "lines": 3, "same_lines": 1, "changed_lines": 1}
    ]


def test_header_drift(spark):
    # Made-up headers: one reordered with an unknown column, one missing the name column.
    files = spark.createDataFrame(
        [
            (1, "f", "a.csv", HEADER, dt.datetime(2024, 1, 1)),
            (2, "f", "b.csv", "Station code,Measurement date,SO2,NO2,O3,CO,PM10,PM2.5,Remarks", dt.datetime(2024, 1, 1)),
        ],
        LANDED_FILE_SCHEMA,
    )
    got = {r["file_id"]: (r["missing"], r["extra"], r["reordered"]) for r in ingest.header_drift(files).collect()}
    assert got[1] == ([], [], False)
    assert got[2] == (["Station name"], ["Remarks"], True)


def test_redelivered_files_match_reference_sql_where_resends_exist(spark, data_root):
    import oracle
    from airledger import jobs

    folder = f"{data_root}/sf0.1"
    got = oracle.rows_of_spark(jobs.redelivered_files(spark, folder))
    want = oracle.rows_of_duck(oracle.duck(folder), ingest.REDELIVERED_FILES_SQL)
    assert got and oracle.diff(got, want) is None
