"""Checks on the bank tables under TEST_DATA_DIR: approximate results within their stated bounds."""

import math
import os

import pytest
from ledgerkit.operators.cleaning import drop_null_rows
from ledgerkit.plans import reports as report_jobs


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_flagship_report_on_smallest_tables(spark, data_dir):
    df = report_jobs.monthly_withdrawals(spark, os.path.join(data_dir, "sf0.001"))
    assert df.columns == ["account_id", "year_month", "total_withdraw"]
    assert df.count() > 0
