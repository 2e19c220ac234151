"""Every job with an exact answer, against the SQL statement of its rules, on tables with nulls and repeats."""

import pytest

from gridform import jobs
from gridform.plans import sql_equivalents as S

from .conftest import assert_same, data_dir, duck_over

CASES = [
    (jobs.typed_meter_readings, S.INGEST_METER_READINGS),
    (jobs.typed_account_records, S.INGEST_ACCOUNT_RECORDS),
    (jobs.typed_supply_periods, S.INGEST_SUPPLY_PERIODS),
    (jobs.typed_service_requests, S.INGEST_SERVICE_REQUESTS),
    (jobs.typed_theft_cases, S.INGEST_THEFT_CASES),
    (jobs.typed_scoring_list, S.INGEST_SCORING_LIST),
    (jobs.typed_power_codes, S.INGEST_POWER_CODES),
    (jobs.typed_rate_codes, S.INGEST_RATE_CODES),
    (jobs.typed_supplier_codes, S.INGEST_SUPPLIER_CODES),
    (jobs.typed_use_codes, S.INGEST_USE_CODES),
    (jobs.quarantined_dates, S.INGEST_REJECTS),
    (jobs.detection_date_repairs, S.MIXED_DATE_VALUES),
    (jobs.conformed_readings, S.CONFORM_READINGS),
    (jobs.conformed_records, S.CONFORM_RECORDS),
    (jobs.conformed_supply_periods, S.CONFORM_SUPPLY_PERIODS),
    (jobs.conformed_requests, S.CONFORM_REQUESTS),
    (jobs.conformed_thefts, S.CONFORM_THEFTS),
    (jobs.conformed_powers, S.CONFORM_POWERS),
    (jobs.conformed_rates, S.CONFORM_RATES),
    (jobs.conformed_suppliers, S.CONFORM_SUPPLIERS),
    (jobs.conformed_uses, S.CONFORM_USES),
    (jobs.conformed_tests, S.CONFORM_TESTS),
    (jobs.accounts, S.DIM_ACCOUNTS),
    (jobs.meters, S.DIM_METERS),
    (jobs.methods, S.DIM_METHODS),
    (jobs.places, S.DIM_PLACES),
    (jobs.powers, S.DIM_POWERS),
    (jobs.rates, S.DIM_RATES),
    (jobs.suppliers, S.DIM_SUPPLIERS),
    (jobs.uses, S.DIM_USES),
    (jobs.theft_facts, S.FACT_POWERTHEFTS),
    (jobs.records_and_locations_facts, S.FACT_RECORDS_AND_LOCATIONS),
    (jobs.location_facts, S.FACT_LOCATIONS),
    (jobs.record_facts, S.FACT_RECORDS),
    (jobs.representation_facts, S.FACT_REPRESENTATIONS),
    (jobs.request_facts, S.FACT_REQUESTS),
    (jobs.scoring_facts, S.FACT_TESTS),
    (jobs.denormalized_consumptions, S.CONSUMPTIONS_DENORMALIZED),
    (jobs.split_disagreement_rows, S.SPLIT_DISAGREEMENTS),
    (jobs.orphan_customers, S.ORPHAN_CUSTOMER_KEYS),
    (jobs.ranked_power_codes, S.POWER_CODE_RANK),
    (jobs.duplicate_record_keys, S.DUPLICATE_RECORD_KEYS),
    (jobs.duplicate_location_accounts, S.DUPLICATE_LOCATION_ACCOUNTS),
    (jobs.undescribed_codes, S.UNDESCRIBED_CODES),
    (jobs.typed_input_profiles, S.PROFILE_TYPED_INPUTS),
    (jobs.output_profiles, S.PROFILE_OUTPUTS),
    (jobs.fact_row_balances, S.FACT_ROW_BALANCE),
    (jobs.repeated_codes, S.REPEATED_LOOKUP_CODES),
    (jobs.unlisted_values, S.VALUES_OUTSIDE_LISTS),
    (jobs.reversed_dates, S.REVERSED_DATE_PAIRS),
    (jobs.patched_requests, S.APPLY_REQUEST_PATCHES),
    (jobs.normalize_folder, S.PUBLISHED_ROW_COUNTS),
]


@pytest.fixture(scope="module")
def odd():
    folder = data_dir("odd")
    return folder, duck_over(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, odd, job, sql):
    folder, con = odd
    assert_same(job(spark, folder), con, sql)
