"""Readings with account, meter and tariff ids, checked against the SQL statement of the rules."""

import pytest

from gridform import jobs
from gridform.plans import sql_equivalents as S

from .conftest import assert_same, data_dir, duck_over


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_readings_with_own_accounts(spark, folder):
    src = data_dir(folder)
    assert_same(jobs.readings_with_ids(spark, src), duck_over(src), S.READINGS_WITH_OWN_ACCOUNTS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_consumption_facts(spark, folder):
    src = data_dir(folder)
    assert_same(jobs.consumption_facts(spark, src), duck_over(src), S.FACT_CONSUMPTIONS)
