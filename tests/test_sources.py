"""Round trips through delivered file formats: CSV and workbooks."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from builders import accidents

from roadrisk.sources.csv import read_accident_csv
from roadrisk.sources.tables import ACCIDENT_SCHEMA
from roadrisk.sources.workbooks import parse_workbook, read_workbooks


def test_csv_round_trip(spark, scratch_dir):
    rows = [
        {"id": "A-1", "description": 'made-up text with "quotes", a comma\nand a second line'},
        {"id": "A-2", "description": "", "county": "\tElm ", "start_lat": 1.0000000000000002},
        {"id": None, "description": "Ünïcode — text", "ingested_at": dt.datetime(2020, 1, 1, 0, 0, 0, 123456)},
    ]
    df = accidents(spark, rows)
    path = os.path.join(scratch_dir, "csv")
    (df.write.option("header", True).option("quoteAll", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))
    back = read_accident_csv(spark, path)
    assert back.schema == ACCIDENT_SCHEMA
    expected = [tuple(None if v == "" else v for v in r) for r in df.collect()]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)


def test_csv_binds_by_header_name(spark, scratch_dir):
    path = os.path.join(scratch_dir, "swapped")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write('"state","id","unused"\n"OH","A-9","x"\n')
    r = read_accident_csv(spark, path).collect()[0]
    assert (r["id"], r["state"], r["county"]) == ("A-9", "OH", None)


def test_csv_files_with_different_column_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "two orders")
    os.makedirs(path)
    for name, text in (("a.csv", "id,state,county\nA-1,OH,Elm\n"), ("b.csv", "county,id,state\nOak,A-2,TX\n")):
        with open(os.path.join(path, name), "w") as f:
            f.write(text)
    rows = read_accident_csv(spark, path).select("id", "state", "county").collect()
    assert sorted(map(tuple, rows)) == [("A-1", "OH", "Elm"), ("A-2", "TX", "Oak")]


def _xlsx(sheet_xml: str, shared: list[str] | None = None) -> bytes:
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{ns}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{ns}">{items}</sst>')
    return buf.getvalue()


def test_parse_workbook_cells():
    sheet = (
        '<row r="1"><c r="C1" t="s"><v>0</v></c></row>'
        '<row r="2"><c r="A2" t="inlineStr"><is><t>State</t></is></c><c r="B2" t="s"><v>1</v></c></row>'
        '<row r="3"></row>'
        '<row r="5"><c r="A5"><v>12</v></c><c r="D5" t="str"><v>x</v></c><c r="E5"/></row>'
    )
    got = parse_workbook(_xlsx(sheet, ["18 to 24 years", "County"]))
    assert got == [
        (0, [None, None, "18 to 24 years"]),
        (1, ["State", "County"]),
        (4, ["12", None, None, "x"]),
    ]


def test_read_folder_and_bad_file(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "books")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.xlsx"), "wb") as f:
        f.write(_xlsx('<row r="1"><c r="A1" t="inlineStr"><is><t>v</t></is></c></row>'))
    rows = [tuple(r) for r in read_workbooks(spark, folder).collect()]
    assert rows == [("a.xlsx", 0, ["v"])]
    with open(os.path.join(folder, "broken.xlsx"), "wb") as f:
        f.write(b"not a zip file")  # made-up corrupt workbook
    with pytest.raises(Exception, match="broken.xlsx"):
        read_workbooks(spark, folder).collect()


def test_csv_without_a_needed_column_names_the_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "needed")
    os.makedirs(path)
    for name, text in (("good.csv", "county,id\nElm,A-1\n"), ("bad file.csv", "id,note\nA-2,x\n")):
        with open(os.path.join(path, name), "w") as f:
            f.write(text)
    assert {(r["id"], r["county"]) for r in read_accident_csv(spark, path).collect()} == {("A-1", "Elm"), ("A-2", None)}
    with pytest.raises(Exception, match="bad%20file.csv has no column county"):
        read_accident_csv(spark, path, required=["id", "county"]).collect()


def test_csv_reading_starts_no_job_per_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "many")
    os.makedirs(path)
    for i in range(40):
        with open(os.path.join(path, f"{i}.csv"), "w") as f:
            f.write(f'id,description\nA-{i},"two\nlines"\n')
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup())
    rows = read_accident_csv(spark, path).select("id", "description")
    assert len(tracker.getJobIdsForGroup()) - before <= 1
    assert {tuple(r) for r in rows.collect()} == {(f"A-{i}", "two\nlines") for i in range(40)}


def test_csv_columns_behind_hundreds_of_others(spark, scratch_dir):
    path = os.path.join(scratch_dir, "wide")
    os.makedirs(path)
    unused = [f"unused{i}" for i in range(230)]
    for name, header in (("narrow.csv", ["county", "id"]), ("wide.csv", [*unused, "id", "county"]), ("broken name.csv", ['"a name\nin two lines"', "id", "county"])):
        with open(os.path.join(path, name), "w") as f:
            f.write(",".join(header) + "\n" + ",".join("Elm" if c == "county" else "A-1" if c == "id" else "x" for c in header) + "\n")
    rows = read_accident_csv(spark, path, required=["id", "county"]).select("id", "county").collect()
    assert [tuple(r) for r in rows] == [("A-1", "Elm")] * 3
