"""The daily job from delivered files to customer statements, on made-up rows."""

from ledgerkit.operators import reports
from ledgerkit.operators.ledger import build_ledger_summary
from ledgerkit.plans.statements import run_statements
from ledgerkit.schemas import DELIVERY_LINES_SCHEMA
from tests.fixtures import bank_inputs

LINES = [
    ("transactions_20240401_b000000001.csv", 2, "50,a1,2024-04-01,2.50,deposit"),
    ("transactions_20240401_b000000001.csv", 3, "51,a3,2024-04-01,4.00"),
    ("customers_20240401_b000000002.csv", 2, "c2,Two Again,2020-05-05"),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_without_deliveries_statements_are_the_customer_flows(spark, workdir):
    inputs = bank_inputs(spark)
    got = run_statements(spark, inputs, spark.createDataFrame([], DELIVERY_LINES_SCHEMA), workdir + "/out", "a")
    expected = reports.customer_monthly_flows(build_ledger_summary(inputs))
    assert _rows(got.select(*expected.columns)) == _rows(expected)


def test_loading_the_same_files_again_changes_nothing(spark, workdir):
    inputs, lines = bank_inputs(spark), spark.createDataFrame(LINES, DELIVERY_LINES_SCHEMA)
    first = _rows(run_statements(spark, inputs, lines, workdir + "/out", "a"))
    assert ("c1", "2024-04", "Nan", 2.5, None, 1) in first  # a delivered transaction
    assert ("c2", "2024-03", "Two Again", 20.0, None, 1) in first  # a held one, of a customer who is complete now
    assert _rows(run_statements(spark, inputs, lines, workdir + "/out", "b")) == first
    assert spark.read.parquet(workdir + "/out/deliveries/quarantine").count() == 1
