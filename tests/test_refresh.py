"""The refresh of the profile table and the customer scorecard."""

import math

import pytest
from pyspark.sql import functions as F

from custometry.operators import lifetime_models as lmod
from custometry.operators.profiles import refresh
from custometry.plans import cltv_jobs, ingest_jobs, model_jobs, rfm_jobs
from custometry.sources import profile_loader
from custometry.sources.tables import PROFILE_EXPORTS, customer_profiles, read_table


def test_refresh_follows_the_last_valid_record(spark, odd_dir, scratch):
    found = ingest_jobs.refresh_profiles(spark, odd_dir, f"{scratch}/profiles")
    rows = {r.master_id: r.asDict() for r in found.collect()}
    assert found.count() == len(rows)

    old, new = {}, {}
    valid = profile_loader.validate(customer_profiles(spark, odd_dir)).where("reasons IS NULL")
    for r in sorted(profile_loader.typed(valid).collect(), key=lambda r: r.master_id):
        old[r.master_id.lower()] = r.asDict()
    checked = ingest_jobs.with_broken_rules(read_table(spark, odd_dir, PROFILE_EXPORTS))
    for r in sorted(profile_loader.typed_records(checked.where(F.size("reasons") == 0)).collect(), key=lambda r: r.export_row):
        new[r.master_id.lower()] = r.asDict()
    assert rows.keys() == old.keys() | new.keys()
    columns = [c for c in found.columns if c not in ("master_id", "status")]
    values = lambda row: [row[c] for c in columns]
    for customer, row in rows.items():
        assert values(row) == values(new.get(customer) or old[customer])
        expected = ("new" if customer not in old else "missing" if customer not in new
                    else "unchanged" if values(old[customer]) == values(new[customer]) else "updated")
        assert row["status"] == expected

    again = {r.master_id: r.asDict() for r in ingest_jobs.refresh_profiles(spark, odd_dir, f"{scratch}/profiles").collect()}
    assert again == rows
    export = profile_loader.typed_records(checked.where(F.size("reasons") == 0))
    twice = {r.master_id: r.asDict() for r in refresh(found.drop("status"), export).collect()}
    assert {k: values(r) for k, r in twice.items()} == {k: values(r) for k, r in rows.items()}
    assert {r["status"] for r in twice.values()} <= {"unchanged", "missing"}
    assert spark.read.parquet(f"{scratch}/profiles/quarantine/attempt-0").where(F.size("reasons") == 0).count() == 0


def test_chance_of_being_active(spark):
    rows = [(2, 30.43, 38.86), (2, 20.0, 38.86), (2, 38.86, 38.86), (100_000, 1.0, 90.0)]
    chance = lmod.alive_probability(lmod.FIXED_BGNBD)
    found = [r[0] for r in spark.createDataFrame(rows, "frequency long, recency_weeks double, tenure_weeks double")
             .select(chance).collect()]
    assert found[0] == pytest.approx(0.72658, abs=1e-5)
    assert found[1] < found[0] < found[2] < 1 and found[3] == 0


def test_scorecard_holds_every_customer_of_its_analyses(spark, small_dir):
    card = {r.customer_id: r for r in model_jobs.customer_scorecard(spark, small_dir).collect()}
    segments = {r.customer_id: r for r in rfm_jobs.rfm_segmentation(spark, small_dir).collect()}
    values = {r.customer_id: r for r in cltv_jobs.historical_cltv(spark, small_dir).collect()}
    predicted = {r.customer_id: r for r in model_jobs.predicted_cltv_fixed(spark, small_dir).collect()}
    assert card.keys() == segments.keys() | values.keys() | predicted.keys()
    for customer, row in card.items():
        assert row.segment == (segments[customer].segment if customer in segments else None)
        assert row.value_tier == (values[customer].segment if customer in values else None)
        assert (row.alive_probability is None) == (customer not in predicted)
        if customer in predicted:
            assert row.predicted_tier == predicted[customer].segment
            assert math.isclose(row.predicted_clv, predicted[customer].clv) and 0 <= row.alive_probability <= 1
