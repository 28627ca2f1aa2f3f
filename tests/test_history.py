import pandas as pd
import pytest
from pyspark.sql import functions as F

from custometry.operators.cleaning import clean_lines
from custometry.plans import history_jobs, history_sql, rfm_jobs
from custometry.operators.ordering import equal_bin_probs, quantile_edges
from custometry.sources.sinks import finished
from custometry.sources.tables import INVOICE_LINES_SCHEMA, invoice_lines
from tests.sql_compare import assert_same, duck


@pytest.mark.parametrize("name,job", [
    ("COMBINE_YEARLY_SHEETS", history_jobs.combine_yearly_sheets),
    ("INCREMENTAL_CUSTOMER_TOTALS", history_jobs.incremental_customer_totals),
    ("MONTHLY_SEGMENT_SNAPSHOTS", history_jobs.monthly_segment_snapshots),
    ("SEGMENT_MIGRATION", history_jobs.segment_migration),
])
def test_history_jobs_match_sql(spark, odd_dir, name, job):
    assert_same(job(spark, odd_dir), duck(odd_dir), getattr(history_sql, name))


def test_merge_rerun_leaves_same_table(spark, odd_dir, scratch):
    from custometry.sources.tables import invoice_lines
    lines = invoice_lines(spark, odd_dir)
    table = f"{scratch}/totals"
    v1 = history_jobs.build_totals(spark, lines, "Year 2023", table)
    v2 = history_jobs.merge_totals(spark, lines, "Year 2024", v1, f"{table}/v2")
    first = sorted(map(tuple, spark.read.parquet(finished(spark, f"{v2}/customers")).collect()))
    history_jobs.merge_totals(spark, lines, "Year 2024", v1, f"{table}/v2")
    again = sorted(map(tuple, spark.read.parquet(finished(spark, f"{v2}/customers")).collect()))
    assert first == again


def test_approx_edges_within_one_percent(spark, odd_dir):
    approx = {(r["metric"], r["j"]): r["edge"] for r in history_jobs.approx_rfm_edges(spark, odd_dir).collect()}
    metrics = rfm_jobs.rfm_metrics(spark, odd_dir)
    for m in ("recency", "monetary"):
        exact = quantile_edges(metrics, m, equal_bin_probs(5))[()]
        for j, e in enumerate(exact):
            assert approx[(m, j)] == pytest.approx(e, rel=0.01, abs=1e-9)
        assert approx[(m, 0)] == exact[0] and approx[(m, 5)] == exact[5]


def test_approx_distinct_within_five_percent(spark, odd_dir):
    from custometry.sources.tables import invoice_lines
    est = {r["country"]: r["customers_estimate"]
           for r in history_jobs.approx_distinct_customers(spark, odd_dir).collect()}
    exact = {r["country"]: r["n"] for r in invoice_lines(spark, odd_dir).where(F.col("country").isNotNull())
             .groupBy("country").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for c, n in exact.items():
        assert est[c] == pytest.approx(n, rel=0.05, abs=0.5)


def test_interrupted_merge_counts_nothing_twice(spark, odd_dir, scratch):
    lines = invoice_lines(spark, odd_dir)
    v1 = history_jobs.build_totals(spark, lines, "Year 2023", f"{scratch}/totals")
    full = history_jobs.merge_totals(spark, lines, "Year 2024", v1, f"{scratch}/full")
    for part in ("ledger", "customers"):
        # Half of the rows moved into place, then the write stopped before its marker.
        left = f"{scratch}/stopped/{part}/attempt-0"
        spark.read.parquet(finished(spark, f"{full}/{part}")).sample(0.5, seed=1).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(left)
        assert finished(spark, f"{scratch}/stopped/{part}") is None
    again = history_jobs.merge_totals(spark, lines, "Year 2024", v1, f"{scratch}/stopped")
    totals = [sorted(map(tuple, spark.read.parquet(finished(spark, f"{v}/customers")).collect())) for v in (full, again)]
    assert totals[0] == totals[1]


def test_cohorts_return(spark, odd_dir):
    rows = history_jobs.cohort_retention(spark, odd_dir).toPandas()
    lines = clean_lines(history_jobs.combined_lines(invoice_lines(spark, odd_dir)), "value").toPandas()
    lines["month"] = lines.invoicedate.dt.to_period("M")
    lines["cohort"] = lines.groupby("customer_id").month.transform("min")
    lines["revenue"] = lines.quantity * lines.price
    found = lines.groupby(["cohort", "month"]).agg(customers=("customer_id", "nunique"), revenue=("revenue", "sum"))
    sizes, last = lines.groupby("cohort").customer_id.nunique(), lines.month.max()
    want = {(c, n) for c in sizes.index for n in range((last - c).n + 1)}
    got = {(pd.Period(r.cohort, "M"), r.month_number): r for r in rows.itertuples()}
    assert set(got) == want and len(rows) == len(want)
    for (cohort, n), row in got.items():
        customers, revenue = found.loc[(cohort, cohort + n)] if (cohort, cohort + n) in found.index else (0, 0.0)
        assert (row.cohort_size, row.customers) == (sizes[cohort], customers)
        assert row.retention == pytest.approx(customers / sizes[cohort]) and row.revenue == pytest.approx(revenue)


def test_only_lines_of_invoices_in_several_sheets_are_compared(spark, monkeypatch):
    # Lines made up for the test: invoice 2 lies in both sheets, with one copied line and one late posting.
    rows = [("Year 2023", "1", "A"), ("Year 2023", "1", "A"), ("Year 2023", "2", "B"), ("Year 2024", "2", "B"),
            ("Year 2024", "2", "B"), ("Year 2024", "2", "C"), ("Year 2024", "3", None)]
    lines = spark.createDataFrame([(s, i, c, None, 1, None, 1.0, 7, "UK") for s, i, c in rows], INVOICE_LINES_SCHEMA)
    compared, compare = [], history_jobs._most_in_one_sheet
    monkeypatch.setattr(history_jobs, "_most_in_one_sheet", lambda some: compared.append(some.count()) or compare(some))
    expected = [("1", "A"), ("1", "A"), ("2", "B"), ("2", "B"), ("2", "C"), ("3", None)]
    for most, count in ((10, 4), (0, 7)):
        monkeypatch.setattr(history_jobs, "MAX_SHARED_INVOICES", most)
        found = history_jobs.combined_lines(lines).select("invoice", "stockcode").collect()
        assert sorted(map(tuple, found), key=str) == expected and compared.pop() == count


def test_merges_of_three_sheets_count_copied_lines_once(spark, scratch):
    # Lines made up for the test: a line that two sheets hold three times and once, and a repeat in a third sheet.
    rows = [("A", "1", 2)] * 3 + [("B", "1", 2), ("B", "2", 5), ("C", "3", 7), ("C", "3", 7), ("C", "2", 5)]
    lines = spark.createDataFrame([(s, i, "x", "y", n, pd.Timestamp("2024-01-01").to_pydatetime(), 1.0, 7, "UK") for s, i, n in rows], INVOICE_LINES_SCHEMA)
    version = history_jobs.build_totals(spark, lines, "A", f"{scratch}/totals")
    for number, sheet in enumerate("BCC", 2):
        version = history_jobs.merge_totals(spark, lines, sheet, version, f"{scratch}/totals/v{number}")
    row = spark.read.parquet(finished(spark, f"{version}/customers")).collect()
    assert [(r.total_transaction, r.total_unit, r.total_price) for r in row] == [(3, 25, 25.0)]


def test_ledger_is_written_without_a_shuffle(spark, odd_dir):
    ledger = history_jobs._sheet_ledger(invoice_lines(spark, odd_dir), "Year 2023")
    assert "Exchange" not in ledger._jdf.queryExecution().executedPlan().toString()
