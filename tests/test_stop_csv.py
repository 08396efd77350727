"""Tests for reading stop CSV files as job input. All data, valid or malformed, is synthetic."""

import pytest
from pyspark.sql import functions as F

from railweave.cli import main
from railweave.plans import directed, multigraph
from railweave.sources.stop_csv import StopCsv
from railweave.sources.tables import read_stops
from tests.comparison import assert_same_rows

REORDERED_COLUMNS_CSV = """Remarks,Longitude,Lat,Rail Line,Dist. (km),Station Names,ID (Stop ID)
"a, b",77.1,28.5,Red,0,Elm,1
,77.2,28.6,Red,1,"Oak
Park",2
5" gap,77.3,28.7,Red,2,NA,3
,77.4,28.8,Red,3,"Ash ""Old"",",4
,77.1,28.5,Red,4,Elm,5
"""
STATIONS = {"elm", "oak park", 'ash "old",'}


@pytest.fixture
def source(tmp_path):
    (tmp_path / "stops [1].csv").write_text(REORDERED_COLUMNS_CSV)
    return StopCsv(str(tmp_path), missing_words=["NA"])


def test_parses_quoted_newlines_and_null_markers(spark, source):
    expected = [
        ("elm", "oak park", 1),
        ("oak park", 'ash "old",', 1),
        ('ash "old",', "elm", 1),
    ]
    assert_same_rows(directed.directed_edges(spark, source), expected)


def test_multigraph_requires_only_three_columns(spark, tmp_path, caplog):
    (tmp_path / "stops.csv").write_text("line,name,distance\nRed,Elm,0\nRed,Oak,1\n")
    report = multigraph.multigraph_report(spark, str(tmp_path / "stops.csv"))
    degrees = report.filter("section = 'degree'").select("station_name", "value")
    assert_same_rows(degrees, [("Elm", 1.0), ("Oak", 1.0)])
    assert "lacks stop_no, lat, lon" in caplog.text


def test_headers_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("line,name,km\nRed,Elm,0\n")
    (tmp_path / "b.csv").write_text('\ufeffkm,lat,line,name\r\n1,28.5,Red,"Oak,"')
    stops = read_stops(spark, str(tmp_path))[
        "row_ord", "station_name", "dist_km", "lat"
    ]
    assert_same_rows(stops, [(1, "Elm", "0", None), (2, "Oak,", "1", "28.5")])


@pytest.mark.parametrize(
    ("text", "splittable", "message"),
    [
        ('line,km,name\nRed,0,"Elm\nRed,1,Oak\n', False, "never closes"),
        ('line,km,name\nRed,0,"Elm"\nRed,1,"\nRed,2,Ash', False, "never closes"),
        ('line,km,name\nRed,0,"Elm\nRed,1,Oak"\n', True, "cannot be split"),
        ('line,km,name\nRed,0,"Elm\nRed,1,"Oak"\n', False, "MALFORMED|never closes"),
        ("line,km,name,note\nRed,0,Elm\n", False, "MALFORMED"),
        ("line,km,name,note\nRed,0,Elm, Park,x\n", True, "MALFORMED"),
        ("line,km,name,station\nRed,0,Elm,Oak\n", False, "could be any of"),
    ],
)
def test_invalid_csv_raises_instead_of_dropping_records(
    spark, tmp_path, text, splittable, message
):
    (tmp_path / "stops.csv").write_text(text)
    with pytest.raises(Exception, match=message):
        read_stops(spark, StopCsv(str(tmp_path), splittable=splittable)).agg(
            F.max("lat")
        ).first()


def test_cli_options_are_passed_to_reader(spark, tmp_path, capsys):
    (tmp_path / "stops.csv").write_text("Halt,line,km\nElm,Red,0\nnone,Red,1\n")
    options = [
        "--columns",
        "station_name=Halt",
        "--missing-words",
        "none",
        "--splittable",
    ]
    main(["station_keys", "--input", str(tmp_path), *options])
    stdout = capsys.readouterr().out
    assert "Elm" in stdout and "none" not in stdout
