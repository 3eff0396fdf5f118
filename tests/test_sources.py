"""Reading delivered files, and the exact rules for times and columns."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from smogline.functions import weather_codes
from smogline.sources import readings, requests, weather
from smogline.streaming.weather import loaded_reports, run_report_stream

CASE = {"case_id": "a", "stations": [], "target": {"longitude": 1.0, "latitude": 2.0, "prediction_start_time": "2024-01-01"}}


def test_request_documents_in_either_form(spark, scratch):
    with open(os.path.join(scratch, "one.json"), "w") as file:
        json.dump({"cases": [CASE, CASE]}, file, indent=2)
    with open(os.path.join(scratch, "lines.json"), "w") as file:
        file.write("\n".join(json.dumps({"cases": [CASE]}) for _ in range(3)))
    with open(os.path.join(scratch, "named.json"), "w") as file:  # another key comes first
        file.write("\n\n".join(json.dumps({"name": "x", "cases": [CASE]}, indent=n) for n in (None, 1, 2)))
    cases = requests.read_request_documents(spark, scratch).collect()
    assert len({(c.request_id, c.case_pos) for c in cases}) == len(cases) == 8
    assert {c.case_id for c in cases} == {"a"}


@pytest.mark.parametrize("text,reason", [('{"cases": [', "MALFORMED_RECORD"), ('{"other": 1}', "no forecast cases")])
def test_unreadable_request_document_fails(spark, scratch, text, reason):
    with open(os.path.join(scratch, "bad.json"), "w") as file:
        file.write(text)
    with pytest.raises(Exception, match=reason):
        requests.read_request_documents(spark, scratch).collect()


def test_yearly_report_files_go_by_their_headers(spark, scratch):
    files = {"2020": 'DATE,STATION,TMP\n2020-01-01T00:00:00,A,"+0010,1"\n',
             "2021": 'STATION,LATITUDE,DATE,AA2\nB,41.5,2021-01-01T00:00:00,"06,1"\nB,41.5,2021/01/01 00:00,\n'}
    for year, text in files.items():
        with open(os.path.join(scratch, f"{year}.csv"), "w") as file:
            file.write(text)
    paths = [os.path.join(scratch, f"{year}.csv") for year in (2019, 2020, 2021)]
    accepted, rejected = weather.load_reports(spark, paths)
    got = {r.station: (r.ts, r.latitude, r.tmp) for r in accepted.collect()}
    assert got == {"A": (datetime(2020, 1, 1), None, "+0010,1"), "B": (datetime(2021, 1, 1), 41.5, None)}
    assert {r.station: r.aa2 for r in accepted.collect()} == {"A": None, "B": "06,1"}
    assert [r.DATE for r in rejected.collect()] == ["2021/01/01 00:00"]
    with pytest.raises(FileNotFoundError):
        weather.load_reports(spark, paths[:1])


@pytest.mark.parametrize("text,start,record,report", [
    ("2024-01-02T03:04:05", True, True, True),
    ("2024-01-02T03:04:05\n", False, False, False),
    ("2024-01-02T03:04:05.123456", True, True, False),
    ("2024-01-02T03:04:05.123456789Z", False, True, False),
    ("2024-01-02T03:04:051", False, False, False),
    ("2024-02-30", False, False, False),
])
def test_which_times_are_read(spark, text, start, record, report):
    row = spark.createDataFrame([(text,)], "t string").select(
        requests.wall_clock(F.col("t"), requests.START_TIME).isNotNull(),
        requests.wall_clock(F.col("t"), requests.RECORD_TIME).isNotNull(),
        weather.parse_report_time(F.col("t")).isNotNull()).first()
    assert tuple(row) == (start, record, report)


def test_cutoff_never_loses_rows(spark):
    raw = spark.createDataFrame([(datetime(2020, 1, d),) for d in (1, 2, 3)] + [(None,)], "loaded_at timestamp_ntz")
    early, late = readings.split_by_cutoff(raw, readings.default_cutoff(raw))
    assert (early.count(), late.count()) == (2, 2)


def test_a_missing_part_is_no_marker(spark):
    cells = spark.createDataFrame([("+0012,1",), ("+9999,9",), ("999,9,9,9999,9",), ("010,1,N,0021,1",), (None,)], "c string")
    kept = cells.select(weather_codes.sentinel_free("c", "field").alias("c")).collect()
    assert [r.c for r in kept] == ["+0012,1", None, None, "010,1,N,0021,1", None]


def test_csv_stream_equals_the_batch_reader(spark, scratch):
    source = os.path.join(scratch, "files")
    os.mkdir(source)
    names = weather.REPORT_COLUMNS
    row = {"STATION": "A", "DATE": "2020-01-01T00:00:00", "CALL_SIGN": '""', "REM": '"a ""b"", c"'}
    with open(os.path.join(source, "2020.csv"), "w") as file:
        file.write(",".join(names) + "\n" + ",".join(row.get(n, "") for n in names) + "\n")
    sink = run_report_stream(spark, source, weather.REPORT_SCHEMA, os.path.join(scratch, "out"),
                             os.path.join(scratch, "checkpoint"), "csv")
    got = loaded_reports(spark, sink).first().asDict()
    assert got == weather.accepted_reports(weather.read_report_csv(spark, source)).first().asDict()
    assert (got["call_sign"], got["name"], got["rem"]) == ("", None, 'a "b", c')
