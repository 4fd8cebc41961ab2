import pytest
from pyspark.sql import functions as F

from ledgerkit.functions.amounts import amount_class, cents, from_cents
from ledgerkit.operators import reports
from ledgerkit.operators.cleaning import drop_null_rows
from ledgerkit.operators.ledger import (
    account_month_totals,
    build_ledger,
    build_ledger_summary,
    classify_transactions,
    cleaned_profiles,
    ledger_summary,
    parse_transactions,
)
from tests.fixtures import ACCOUNTS, CUSTOMERS, TRANSACTIONS, bank_inputs


def _rows(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((x is None, "" if x is None else str(x)) for x in t))


@pytest.fixture
def inputs(spark):
    return bank_inputs(spark)


@pytest.fixture
def summary(inputs):
    return build_ledger_summary(inputs)


@pytest.fixture
def classified(inputs):
    return classify_transactions(drop_null_rows(inputs.transactions))


def test_classes_with_inclusive_medium(classified):
    got = dict(_rows(classified, "transaction_id", "classifies"))
    assert [got[i] for i in range(1, 8)] == ["low", "medium", "medium", "high", "high", "low", "low"]


def test_ledger_joins_drop_unknown_account_and_cleaned_customer(inputs):
    ledger = build_ledger(inputs)
    assert sorted(r[0] for r in ledger.select("transaction_id").collect()) == [1, 2, 3, 4, 5]
    assert ledger.columns[-2:] == ["customer_name", "join_date"]
    unmatched = build_ledger(inputs, how="left")
    assert unmatched.count() == 7
    assert unmatched.where(F.col("customer_name").isNotNull()).count() == 5


def test_monthly_withdrawals_and_deposits(summary):
    assert _rows(reports.monthly_withdrawals(summary), "account_id", "year_month", "total_withdraw") == [
        ("a1", "2024-03", 1000.00), ("a2", "2024-12", 1000.01)]
    assert _rows(reports.monthly_deposits(summary), "account_id", "year_month", "total_deposit") == [
        ("a1", "2024-03", 999.99), ("a2", "2021-01", 1000.01)]


def test_monthly_flows_null_side(summary):
    flows = {(r[0], r[1]): (r[2], r[3]) for r in reports.monthly_flows(summary).collect()}
    assert flows[("a1", "2024-03")] == (999.99, 1000.00)
    assert flows[("a2", "2021-01")] == (1000.01, None)


def test_balance_both_variants(summary):
    per_tx = _rows(reports.monthly_balance_by_type(summary), "account_type", "year_month", "total_balance")
    assert per_tx == [("checking", "2024-03", 300.00), ("savings", "2021-01", 200.00), ("savings", "2024-12", 200.00)]
    per_account = _rows(reports.monthly_balance_by_account(summary), "account_type", "year_month", "total_balance")
    assert per_account == [("checking", "2024-03", 100.00), ("savings", "2021-01", 200.00), ("savings", "2024-12", 200.00)]


def test_average_per_customer(summary):
    (cust, avg), = _rows(reports.avg_amount_per_customer(summary), "customer_id", "avg_transaction_amount")
    assert cust == "c1" and avg == pytest.approx(800.002, rel=1e-12)


def test_weekly_counts_and_maxima(classified):
    weekly = _rows(reports.weekly_class_counts(classified), "year_month", "week_number", "classifies", "number_of_transactions")
    assert weekly == [("2021-01", 2, "high", 1), ("2024-03", 1, "low", 2), ("2024-03", 2, "medium", 2),
                      ("2024-03", 5, "low", 1), ("2024-12", 6, "high", 1)]
    assert dict(_rows(reports.max_amount_per_class(classified), "classifies", "max_trans_amount")) == {
        "high": 1000.01, "medium": 1000.00, "low": 499.99}
    top = sorted(r[0] for r in reports.top_transactions_per_class(classified).select("transaction_id").collect())
    assert top == [1, 3, 4, 5]


def test_top_rows_need_no_window(classified):
    plan = reports.top_transactions_per_class(classified)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "BroadcastHashJoin" in plan


def test_duplicate_account_key_multiplies_rows(spark):
    accounts = ACCOUNTS + [("a1", "c1", "checking", 100.00)]
    inputs = bank_inputs(spark, accounts=accounts)
    assert build_ledger(inputs).count() == 8  # ids 1, 2, 3 now pair with two account rows
    wd = _rows(reports.monthly_withdrawals(build_ledger_summary(inputs)), "account_id", "total_withdraw")
    assert wd == [("a1", 2000.00), ("a2", 1000.01)]


def test_unparseable_date_keeps_row_with_null_month(spark):
    tx = TRANSACTIONS + [(11, "a1", "2024/03/07", 10.0, "withdrawal")]
    inputs = bank_inputs(spark, transactions=tx)
    wd = _rows(reports.monthly_withdrawals(build_ledger_summary(inputs)), "account_id", "year_month", "total_withdraw")
    assert ("a1", None, 10.0) in wd


def _brute_force_reports(ledger):
    """The reports computed row by row from the ledger, as the job defines them."""
    t = F.col("transaction_type")
    return {
        "withdrawals": ledger.where(t == "withdrawal").groupBy("account_id", "year_month").agg(
            from_cents(F.sum(cents("amount"))).alias("v")),
        "balance": ledger.groupBy("account_type", "year_month").agg(from_cents(F.sum(cents("balance"))).alias("v")),
        "average": ledger.groupBy("customer_id").agg((from_cents(F.sum(cents("amount"))) / F.count("*")).alias("v")),
    }


def test_pre_aggregated_summary_equals_row_level_ledger(spark):
    # Made-up rows with repeated keys on every side and a hot account.
    accounts = [("h", "c1", "checking", 10.5), ("h", "c1", "savings", 7.25), ("b", "c2", "checking", -3.0)]
    customers = [("c1", "One", "2020-01-01"), ("c2", "Two", "2020-01-01")]
    tx = [(i, "h" if i % 3 else "b", f"2024-0{1 + i % 3}-1{i % 9}", float(i) + 0.01, ["deposit", "withdrawal", "fee"][i % 3])
          for i in range(60)]
    tx += [(7, "h", "2024-01-17", 7.01, "withdrawal")] * 3
    inputs = bank_inputs(spark, transactions=tx, accounts=accounts, customers=customers)
    summary = build_ledger_summary(inputs)
    brute = _brute_force_reports(build_ledger(inputs))
    assert _rows(reports.monthly_withdrawals(summary), "account_id", "year_month", "total_withdraw") == _rows(
        brute["withdrawals"], "account_id", "year_month", "v")
    assert _rows(reports.monthly_balance_by_type(summary), "account_type", "year_month", "total_balance") == _rows(
        brute["balance"], "account_type", "year_month", "v")
    got = dict(_rows(reports.avg_amount_per_customer(summary), "customer_id", "avg_transaction_amount"))
    want = dict(_rows(brute["average"], "customer_id", "v"))
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], rel=1e-12) for k in got)


def test_results_do_not_depend_on_partitioning(spark, inputs):
    base = _rows(reports.monthly_flows(build_ledger_summary(inputs)), "account_id", "year_month", "total_deposit")
    spread = bank_inputs(spark)
    spread = type(spread)(spread.transactions.repartition(7), spread.accounts.repartition(3), spread.customers)
    assert _rows(reports.monthly_flows(build_ledger_summary(spread)), "account_id", "year_month", "total_deposit") == base


def test_summary_layers_compose(inputs):
    tx = parse_transactions(drop_null_rows(inputs.transactions))
    summary = ledger_summary(account_month_totals(tx), cleaned_profiles(inputs))
    assert summary.agg(F.sum("rows")).collect()[0][0] == build_ledger(inputs).count()


def test_no_python_udfs_in_report_plans(summary, classified):
    for df in (reports.monthly_flows(summary), reports.weekly_class_counts(classified), amount_class_plan(classified)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def amount_class_plan(classified):
    return classified.select(amount_class("amount"))


def test_customers_fixture_is_used(inputs):
    assert inputs.customers.count() == len(CUSTOMERS)


def test_weekly_maxima_give_the_class_maxima(classified):
    weekly = reports.weekly_class_counts_with_max(classified)
    from_weekly = dict(_rows(weekly.groupBy("classifies").agg(F.max("max_amount").alias("m")), "classifies", "m"))
    assert from_weekly == dict(_rows(reports.max_amount_per_class(classified), "classifies", "max_trans_amount"))
    counts = weekly.drop("max_amount")
    assert counts.exceptAll(reports.weekly_class_counts(classified)).count() == 0


def _depth(line):
    return len(line) - len(line.lstrip(" :+-|"))


def _first_aggregate_or_join_above_transactions(df):
    raw = df._jdf.queryExecution().optimizedPlan().treeString().splitlines()
    # Expressions may print line breaks; keep only the lines that start a plan node.
    lines = [ln for i, ln in enumerate(raw) if ln.lstrip(" :+-|")[:1].isalpha() and (i == 0 or ln[:1] in " :+")]
    leaves = [i for i, ln in enumerate(lines)
              if "transaction_id#" in ln and ln.lstrip(" :+-|").startswith(("Relation", "LocalRelation", "LogicalRDD"))]
    found = []
    for i in leaves:
        depth = _depth(lines[i])
        for j in range(i - 1, -1, -1):
            if _depth(lines[j]) < depth:
                depth = _depth(lines[j])
                node = lines[j].lstrip(" :+-|")
                if node.startswith(("Aggregate", "Join")):
                    found.append(node.split(" ")[0])
                    break
    return found


def test_transactions_are_aggregated_before_the_join(summary):
    for report in (reports.monthly_withdrawals, reports.monthly_balance_by_type, reports.avg_amount_per_customer):
        above = _first_aggregate_or_join_above_transactions(report(summary))
        assert above and set(above) == {"Aggregate"}, above
