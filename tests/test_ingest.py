import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from custometry.plans import ingest_jobs
from custometry.sources import profile_loader
from custometry.sources.tables import CUSTOMER_PROFILES_SCHEMA, PROFILE_EXPORTS_SCHEMA
from custometry.sources import workbooks
from custometry.sources.workbooks import parse_workbook, parse_workbooks, read_workbook_folder

HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
          "Customer ID", "Country"]


def _cell(ref, value, date=False):
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'
    style = ' s="1"' if date else ""
    return f'<c r="{ref}"{style}><v>{value}</v></c>'


def make_workbook(rows, name="S", first=None) -> bytes:
    """A minimal .xlsx with one worksheet, or an empty one called ``first`` before it; the rows are made up for the test."""
    sheet_rows = []
    for r, values in enumerate([HEADER] + rows, start=1):
        cells = "".join(_cell(f"{chr(65 + i)}{r}", v, date=(i == 4 and r > 1))
                        for i, v in enumerate(values))
        sheet_rows.append(f'<row r="{r}">{cells}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets>'
                   + (f'<sheet name="{first}" sheetId="2" r:id="rId2"/>' if first else "")
                   + f'<sheet name="{name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {ns}><sheetData/></worksheet>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_round_trip():
    serial = 45485.60069444  # 2024-07-12 14:25:00 as a spreadsheet date
    rows = [["700000", 81312, "TEAL OWL TEA TOWEL", 3, serial, 4.99, 12007.0, "United Kingdom"],
            ["C700001", "58727J", None, -1, serial, 2.5, None, "France"]]
    out = parse_workbook("a.xlsx", make_workbook(rows))
    assert [r["row_number"] for r in out] == [2, 3]
    first, second = out
    assert first["stockcode"] == "81312" and first["customer_id"] == 12007 and first["quantity"] == 3
    assert first["invoicedate"] == dt.datetime(2024, 7, 12, 14, 25, 0)
    assert second["description"] is None and second["customer_id"] is None
    assert second["invoice"] == "C700001" and second["price"] == 2.5


def test_bad_file_is_quarantined(spark, scratch):
    good = make_workbook([["1", "2", "X", 1, 45000.5, 1.0, 1.0, "UK"]])
    files = spark.createDataFrame(
        [("good.xlsx", dt.datetime(2024, 1, 1), len(good), bytearray(good)),
         # deliberately corrupted bytes, made up for the test
         ("bad.xlsx", dt.datetime(2024, 1, 1), 4, bytearray(b"nope"))],
        "path string, modification_time timestamp_ntz, length bigint, content binary")
    parsed = parse_workbooks(files).collect()
    assert [r["path"] for r in parsed if r["error"] is None] == ["good.xlsx"]
    assert [r["path"] for r in parsed if r["error"] is not None] == ["bad.xlsx"]
    lines = ingest_jobs.ingest_workbook_files(spark, files, f"{scratch}/lines")
    assert lines.count() == 1
    assert spark.read.parquet(f"{scratch}/lines").where(F.col("status") == "quarantined").count() == 1


def test_store_workbooks_ingest(spark, small_dir, scratch):
    lines = ingest_jobs.ingest_workbooks(spark, small_dir, f"{scratch}/store")
    assert lines.count() > 0
    assert lines.where(F.col("row_number") < 2).count() == 0
    assert lines.where(F.col("invoice").endswith(".0")).count() == 0


def test_profile_validation_rules(spark):
    good = ("0a1b2c3d-0000-1111-2222-333344445555", "Desktop", "Offline", "2021-01-01", "2024-01-01",
            "2023-01-01", "2024-01-01", 2.0, 1.0, 10.5, 20.25, "[KADIN]")
    # made-up invalid profiles, one rule broken in each
    rows = [good, good,
            ("not-an-id",) + good[1:],
            good[:3] + ("2023-02-30",) + good[4:],
            good[:3] + ("2024-06-01",) + good[4:],
            good[:7] + (1.5,) + good[8:],
            good[:9] + (-1.0,) + good[10:]]
    checked = profile_loader.validate(spark.createDataFrame(rows, CUSTOMER_PROFILES_SCHEMA))
    valid = checked.where(F.col("reasons").isNull())
    assert valid.count() == 1
    assert checked.where(F.col("reasons").isNotNull()).count() == 5
    typed = profile_loader.typed(valid).collect()[0]
    assert typed["order_num_total_ever_online"] == 2 and typed["first_order_date"] == dt.date(2021, 1, 1)


def test_load_profiles_job(spark, odd_dir, scratch):
    out = f"{scratch}/profiles"
    loaded = ingest_jobs.load_profiles(spark, odd_dir, out)
    assert loaded.count() == loaded.select("master_id").distinct().count()
    assert dict(loaded.dtypes)["first_order_date"] == "date"


def test_all_channel_rfm_counts_both_sources(spark, small_dir, scratch):
    from custometry.operators.cleaning import clean_lines
    from custometry.plans.history_jobs import combined_lines
    from custometry.sources.tables import LINE_COLUMNS, invoice_lines
    seg = ingest_jobs.all_channel_rfm_segmentation(spark, small_dir, output=f"{scratch}/s")
    stores = spark.read.parquet(f"{scratch}/s").where(F.col("status") == "parsed").select(*LINE_COLUMNS)
    lines = clean_lines(combined_lines(invoice_lines(spark, small_dir)).unionByName(stores), "rfm")
    per_customer = lines.groupBy("customer_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("m"))
    expected = {r[0]: r[1] for r in per_customer.where(F.col("m") > 0).collect()}
    got = {r["customer_id"]: r["monetary"] for r in seg.collect()}
    assert set(got) == set(expected)
    assert all(abs(got[c] - expected[c]) <= 1e-6 * max(1.0, abs(expected[c])) for c in got)
    assert stores.count() > 0


def test_workbook_folder_lists_files_for_the_parser(spark, small_dir, tmp_path):
    row = spark.read.parquet(f"{small_dir}/store_workbooks.parquet").first()
    (tmp_path / "stores").mkdir()
    (tmp_path / "stores" / "week_1.xlsx").write_bytes(row.content)
    (tmp_path / "stores" / "notes.txt").write_text("not a workbook")
    files = read_workbook_folder(spark, str(tmp_path))
    assert files.columns == ["path", "modification_time", "length", "content"]
    assert files.count() == 1 and parse_workbooks(files).where("error IS NULL").count() > 0


def test_csv_exports_are_checked_and_typed(spark, scratch):
    # Made-up records: one valid, the others each with damage named by the reasons expected.
    good = ["0a1b2c3d-0000-4000-8000-00000000000f", "Mobile", 'a "b",\nc ', "2024-01-31", "2024-02-01", "2024-02-01",
            "2024-01-31", "3.0", "0", "12.50", "0", None]
    names = CUSTOMER_PROFILES_SCHEMA.names
    place = {name: i for i, name in enumerate(names)}
    changes = [({}, []), ({"master_id": good[0][:-1]}, ["master_id"]), ({"master_id": None}, ["master_id"]),
               ({"last_order_date_online": "2024-02-30"}, ["date"]), ({"first_order_date": "2024-02-02"}, ["date_order"]),
               ({"order_num_total_ever_online": "1.5"}, ["order_count"]),
               ({"order_num_total_ever_offline": "-1", "customer_value_total_ever_online": "1,5"}, ["order_count", "value"]),
               ({"customer_value_total_ever_offline": "N/A", "last_order_date": "1.2.2024"}, ["date", "value"])]
    rows = []
    for number, (change, _) in enumerate(changes):
        row = dict(zip(names, good)) | change
        rows.append((number, *[row[name] for name in names]))
    records = spark.createDataFrame(rows, PROFILE_EXPORTS_SCHEMA)
    records.write.parquet(f"{scratch}/data/profile_exports.parquet")
    records.repartition(3).write.option("header", True).option("escape", '"').option(
        "ignoreTrailingWhiteSpace", False).csv(f"{scratch}/csv")
    loaded = ingest_jobs.load_profile_exports(spark, f"{scratch}/csv", f"{scratch}/out").collect()
    day = dt.date(2024, 1, 31)
    assert [r.export_row for r in loaded] == [0]
    assert loaded[0][place["last_order_channel"] + 1] == 'a "b",\nc ' and loaded[0].first_order_date == day
    assert (loaded[0].order_num_total_ever_online, loaded[0].customer_value_total_ever_offline) == (3, 12.5)
    bad = {r.export_row: r.reasons for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert bad == {number: reasons for number, (_, reasons) in enumerate(changes) if reasons}
    summary = {r.reason: (r.records, r.quarantined) for r in ingest_jobs.profile_quarantine_summary(spark, f"{scratch}/data").collect()}
    assert summary == {reason: (sum(reason in reasons for _, reasons in changes), 7)
                       for reason in ("master_id", "date", "date_order", "order_count", "value")}


def test_worksheet_by_name(spark):
    line = lambda invoice: [invoice, "2", " X ", 1, 45000.5, 1.0, 1.0, "UK"]
    one, both = make_workbook([line("1")], "Year 2023"), make_workbook([line("2")], "Year 2024", first="Year 2023")
    files = spark.createDataFrame([("a", bytearray(one)), ("b", bytearray(both)), ("c", bytearray(b"no workbook"))],
                                  "path string, content binary")
    rows = ingest_jobs.load_yearly_worksheet(spark, files, "Year 2024").collect()
    assert [(r.invoice, r.description) for r in rows] == [("2", " X ")]
    with pytest.raises(ValueError, match="no workbook has a worksheet named 'year 2024'"):
        ingest_jobs.load_yearly_worksheet(spark, files, "year 2024")


def test_usual_worksheets_need_no_xml_parser(monkeypatch):
    # Made-up lines with marked up characters, line ends, gaps and a number as text.
    rows = [["1", 85123, " a &amp; b&#13;\r\n&lt;c&gt; ", 2, 45000.5, 1.25, None, "UK"], ["C2", "x", None, -1, 45000.25, 0, 7.0, "\u00c5land"]] * 9
    usual = make_workbook(rows)
    commented = make_workbook([*rows[:-1], [*rows[-1][:-1], "\u00c5land<!-- no usual form -->"]])
    expected = parse_workbook("a", commented)
    assert expected[0]["description"] == " a & b\r\n<c> " and expected[1]["country"] == "\u00c5land" and len(expected) == 18
    monkeypatch.setattr(workbooks, "_any_rows", None)
    for part in (1 << 20, 400):
        monkeypatch.setattr(workbooks, "_PART", part)
        assert parse_workbook("a", usual) == expected
