import pytest

from custometry.plans import report_jobs, report_sql
from tests.sql_compare import assert_same, duck


@pytest.mark.parametrize("name,job", [
    ("NULL_COUNTS", report_jobs.null_counts),
    ("DISTINCT_COUNTS", report_jobs.distinct_counts),
    ("COUNTRY_VALUE_COUNTS", report_jobs.country_value_counts),
    ("DESCRIBE_COLUMNS", report_jobs.describe_columns),
    ("PRODUCT_QUANTITIES", report_jobs.product_quantities),
    ("PRODUCT_SUMMARY", report_jobs.product_summary),
    ("INVOICE_TOTALS", report_jobs.invoice_totals),
    ("TOP_LINES", report_jobs.top_lines),
    ("LIST_CANCELLATIONS", report_jobs.list_cancellations),
    ("PREVIEW_ROWS", report_jobs.preview_rows),
])
def test_report_jobs_match_sql(spark, odd_dir, name, job):
    assert_same(job(spark, odd_dir), duck(odd_dir), getattr(report_sql, name))


def test_table_overview_counts(spark, odd_dir):
    rows = {r["column"]: r for r in report_jobs.table_overview(spark, odd_dir).collect()}
    assert rows["sheet"]["ordinal"] == 1 and rows["country"]["ordinal"] == 9
    assert rows["invoicedate"]["data_type"] == "timestamp_ntz"
    total = rows["invoice"]["rows"]
    assert all(r["rows"] == total and r["non_null"] <= total for r in rows.values())


def test_classify_columns_rules(spark):
    from custometry.operators.profiling import classify_columns
    df = spark.createDataFrame([(f"t{i % 25}", i % 5, float(i), f"c{i % 3}") for i in range(50)],
                               "txt string, small long, big double, cat string")
    kinds = {r["column"]: r["kind"] for r in classify_columns(df, exclude=["CAT"]).collect()}
    assert kinds == {"txt": "cardinal", "small": "categorical", "big": "numeric"}


def test_histogram_bins_cover_all_values(spark):
    from custometry.operators.profiling import histograms
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "x double")
    rows = histograms(df, ["x"], bins=5).orderBy("bin").collect()
    assert [r["customers"] for r in rows] == [2, 2, 0, 0, 1]
    const = histograms(spark.createDataFrame([(2.0,), (2.0,)], "x double"), ["x"], 3).collect()
    assert sorted((r["bin"], r["customers"]) for r in const) == [(1, 2), (2, 0), (3, 0)]


def test_normalize_and_select_columns(spark):
    from custometry.operators.cleaning import normalize_columns, select_columns
    df = spark.createDataFrame([(1, "a", 2.0)], "`Customer ID` long, `First Order Date` string, `Price` double")
    norm = normalize_columns(df)
    assert norm.columns == ["customer_id", "first_order_date", "price"]
    assert select_columns(norm, contains="date").columns == ["first_order_date"]
    assert select_columns(norm, numeric=True).columns == ["customer_id", "price"]


def test_profiles_csv_round_trip(spark, odd_dir, scratch):
    from custometry.sources.sinks import write_csv
    from custometry.sources.tables import customer_profiles, read_profiles_csv
    raw = customer_profiles(spark, odd_dir)
    write_csv(raw, f"{scratch}/profiles_csv")
    back = read_profiles_csv(spark, f"{scratch}/profiles_csv")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, raw.collect()))
