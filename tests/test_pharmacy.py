import pytest

from lakeforge.plans import pharmacy
from lakeforge.session import fresh_path
from tests.support import assert_same, duck

CASES = [
    (pharmacy.sale_local_time, pharmacy.SALE_LOCAL_TIME_SQL),
    (pharmacy.allergy_valid_at_sale, pharmacy.ALLERGY_VALID_AT_SALE_SQL),
    (pharmacy.allergy_description_resolved, pharmacy.ALLERGY_DESCRIPTION_RESOLVED_SQL),
    (pharmacy.allergy_updater_names, pharmacy.ALLERGY_UPDATER_NAMES_SQL),
    (pharmacy.allergy_update_local_time, pharmacy.ALLERGY_UPDATE_LOCAL_TIME_SQL),
    (pharmacy.allergy_reactions_clean, pharmacy.ALLERGY_REACTIONS_CLEAN_SQL),
    (pharmacy.receipt_latest_version, pharmacy.RECEIPT_LATEST_VERSION_SQL),
    (pharmacy.diagnosis_code_rollup, pharmacy.DIAGNOSIS_CODE_ROLLUP_SQL),
    (pharmacy.diagnosis_code_distinct, pharmacy.DIAGNOSIS_CODE_DISTINCT_SQL),
    (pharmacy.dispense_clinical_report, pharmacy.DISPENSE_CLINICAL_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_updates_by_staff(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(pharmacy.allergy_updates_by_staff(spark, path), duck(path), pharmacy.ALLERGY_UPDATES_BY_STAFF_SQL)


@pytest.mark.parametrize("job,sql", [
    (pharmacy.active_allergy_report, pharmacy.ACTIVE_ALLERGY_REPORT_SQL),
    (pharmacy.allergy_report_two_loads, pharmacy.ALLERGY_REPORT_TWO_LOADS_SQL),
], ids=["one_load", "two_loads"])
def test_report_loads(spark, sf001, job, sql):
    got = job(spark, sf001)
    assert got.select("rctl_load_dttm").distinct().count() >= 1
    assert_same(got.drop("rctl_load_dttm"), duck(sf001), sql)


def test_failed_load_leaves_no_rows(spark, sf001):
    store = pharmacy.ReportStore(spark, fresh_path(spark, "report-test"))
    inputs = pharmacy._inputs(spark, sf001)
    first = pharmacy.run_report_load(store, *inputs, pharmacy.FEBRUARY)
    before = first.count()
    with pytest.raises(RuntimeError, match="disk full"):
        pharmacy.run_report_load(store, *inputs, pharmacy.MARCH, fault=RuntimeError("disk full"))
    assert store.table().count() == before
    assert store.table().where("rctl_load_id = 'load-2024-03'").count() == 0
    status = {r["report_refresh_id"]: r for r in store.statuses().collect()}
    assert status["load-2024-03"]["status"] == "FAILED"
    assert "disk full" in status["load-2024-03"]["error_msg"]
    assert status["load-2024-03"]["actual_end_datetime"] is not None


def test_loads_without_rows_numeric_ids_and_failed_reruns(spark, sf001):
    store = pharmacy.ReportStore(spark, fresh_path(spark, "report-test"))
    inputs = pharmacy._inputs(spark, sf001)
    nothing = pharmacy.LoadWindow("1990-01-01 00:00:00", "1990-01-31 00:00:00", "19900131")
    assert pharmacy.run_report_load(store, *inputs, nothing).count() == 0
    assert store.loads().count() == 0
    march = pharmacy.LoadWindow(pharmacy.MARCH.start, pharmacy.MARCH.end, "20240301")
    first = pharmacy.run_report_load(store, *inputs, march)
    assert {r[0] for r in first.select("rctl_load_id").distinct().collect()} == {"20240301"}
    before = store.loads().collect()
    february = pharmacy.LoadWindow(pharmacy.FEBRUARY.start, pharmacy.FEBRUARY.end, "20240301")
    with pytest.raises(RuntimeError, match="disk full"):
        pharmacy.run_report_load(store, *inputs, february, fault=RuntimeError("disk full"))
    assert before and sorted(store.loads().collect(), key=str) == sorted(before, key=str)


def test_duplicate_product_code_fails(spark, odd):
    # the odd tables repeat some product codes that product allergies refer to
    with pytest.raises(Exception, match="several rows"):
        pharmacy.allergy_description_resolved(spark, odd).collect()


def test_staff_table_function(spark, sf001):
    assert_same(pharmacy.staff_names_by_role(spark, sf001), duck(sf001),
                pharmacy.STAFF_NAMES_BY_ROLE_SQL)
    assert pharmacy.staff_names_by_role(spark, sf001, "nobody").count() == 0


def test_lateral_lookup_equals_join(spark, sf001):
    allergies = spark.read.parquet(f"{sf001}/allergy_history.parquet")
    pharmacy.register_staff_lookup(spark, spark.read.parquet(f"{sf001}/team_members.parquet"))
    lateral = pharmacy.updater_names_lateral(spark, allergies)
    assert_same(lateral, duck(sf001), pharmacy.ALLERGY_UPDATER_NAMES_SQL)
