import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerkit.operators.quality import same_rows
from ledgerkit.plans.incremental import MonthlyFlowsTable
from ledgerkit.plans.monthly_run import (
    ReportRunConfig, ReportRunError, reconcile, run_monthly_report, stop_after_first_table,
)
from ledgerkit.plans import exports
from ledgerkit.plans.exports import append_in_batches
from ledgerkit.plans.quality import input_schema_check, null_row_audit
from ledgerkit.plans.reports import max_amount_per_class
from ledgerkit.session import is_local
from ledgerkit.operators import reports
from ledgerkit.operators.ledger import build_ledger_summary, cleaned_profiles
from ledgerkit.schemas import REPORT_COLUMNS, REPORT_TABLES
from tests.fixtures import bank_inputs, write_inputs


def _config(source, target, **target_extra):
    conf = {"source": {"type": "parquet", "basepath": source},
            "target": {"type": "delta", "fallbackType": "parquet", "loadMode": "overwrite", "basepath": target,
                       **target_extra}}
    return ReportRunConfig.from_dict(json.loads(json.dumps(conf)))


def test_run_writes_six_tables_and_reruns_identically(spark, workdir):
    source = write_inputs(bank_inputs(spark), workdir + "/in")
    config = _config(source, workdir + "/out")
    first = {r["output"]: r for r in run_monthly_report(spark, config).collect()}
    assert list(first) == REPORT_TABLES
    assert first["totalWithdrawal"]["rows"] == 2 and first["enrichedClassifiedTransaction"]["rows"] == 7
    assert {r["format"] for r in first.values()} <= {"delta", "parquet"}
    snapshot = {n: spark.read.parquet(f"{workdir}/out/{n}").collect() for n in REPORT_TABLES}
    for name in REPORT_TABLES:
        assert spark.read.parquet(f"{workdir}/out/{name}").columns == REPORT_COLUMNS[name]
    run_monthly_report(spark, config).collect()
    for name in REPORT_TABLES:
        again = spark.read.parquet(f"{workdir}/out/{name}")
        assert same_rows(again, spark.createDataFrame(snapshot[name], again.schema))


def test_failed_writes_are_all_attempted_then_raised(spark, workdir):
    source = write_inputs(bank_inputs(spark), workdir + "/in")
    config = ReportRunConfig(source_path=source, target_path=workdir + "/out", target_type="no_such_format",
                             fallback_type=None)
    with pytest.raises(ReportRunError) as err:
        run_monthly_report(spark, config)
    assert sorted(err.value.failed) == sorted(REPORT_TABLES)
    assert not spark.sparkContext._jsc.sc().isStopped()


def test_incremental_merge_matches_full_recompute(spark, workdir):
    inputs = bank_inputs(spark)
    table = MonthlyFlowsTable(spark, workdir + "/upsert", cleaned_profiles(inputs))
    tx = inputs.transactions
    table.merge(tx.where("transaction_id in (3, 5, 9)"), 0)
    table.merge(tx.where("transaction_id in (1, 2, 4, 6, 7, 8, 10)"), 1)
    table.merge(tx.where("transaction_id in (1, 2, 4, 6, 7, 8, 10)"), 1)  # a replayed batch adds nothing
    expected = reports.monthly_flows(build_ledger_summary(inputs))
    assert same_rows(table.report(), expected.select(*table.report().columns))


def test_run_reads_csv_inputs(spark, workdir):
    from ledgerkit.sources.sinks import write_table

    inputs = bank_inputs(spark)
    source = workdir + "/csv-in"
    files = {name: f"bank_{name}.csv" for name in inputs.as_dict()}
    for name, df in inputs.as_dict().items():
        write_table(df, source, files[name], "csv")
    config = ReportRunConfig(source_path=source, source_type="csv", source_files=files, target_path=workdir + "/out")
    rows = {r["output"]: r["rows"] for r in run_monthly_report(spark, config).collect()}
    assert rows["totalWithdrawal"] == 2 and rows["enrichedClassifiedTransaction"] == 7


def test_appended_runs_repeat_every_total_unchanged(spark, workdir):
    config = _config(write_inputs(bank_inputs(spark), workdir + "/in"), workdir + "/out", loadMode="append")
    run_monthly_report(spark, config).collect()
    once = {n: spark.read.parquet(f"{workdir}/out/{n}").collect() for n in REPORT_TABLES}
    run_monthly_report(spark, config).collect()
    for name, rows in once.items():
        both = spark.read.parquet(f"{workdir}/out/{name}")
        assert same_rows(both, spark.createDataFrame(rows + rows, both.schema)), name


def test_ignored_run_changes_nothing(spark, workdir):
    config = _config(write_inputs(bank_inputs(spark), workdir + "/in"), workdir + "/out", loadMode="ignore")
    first = run_monthly_report(spark, config).collect()
    assert run_monthly_report(spark, config).collect() == first


def test_stopped_run_fails_and_a_second_one_completes(spark, workdir):
    config = _config(write_inputs(bank_inputs(spark), workdir + "/in"), workdir + "/out")
    assert isinstance(stop_after_first_table(spark, config), Exception)
    assert [r["output"] for r in run_monthly_report(spark, config).collect()] == REPORT_TABLES


def test_appends_follow_the_order_of_days(spark, workdir):
    days = spark.createDataFrame([("2024-01-02", 1), (None, 2), ("2024-01-01", 3), ("2024-01-02", 4)], "day string, n int")
    assert append_in_batches(days, F.to_date("day"), workdir + "/days") == [date(2024, 1, 1), date(2024, 1, 2), None]
    assert same_rows(spark.read.parquet(workdir + "/days"), days)


@pytest.mark.parametrize("columns", [["account_id", "customer_id", "account_type"],
                                     ["account_id", "customer_id", "account_type", "balance", "more"],
                                     ["customer_id", "account_id", "account_type", "balance"]])
def test_schema_check_finds_wrong_columns(spark, workdir, columns):
    inputs = bank_inputs(spark)
    source = write_inputs(inputs, workdir + "/in")
    inputs.accounts.withColumn("more", F.lit(1)).select(*columns).write.mode("overwrite").parquet(source + "/bank_accounts.parquet")
    ok = {r["dataset"]: r["columns_ok"] for r in input_schema_check(spark, source).collect()}
    assert ok == {"transactions": True, "accounts": False, "customers": True}


def test_audit_is_logged_and_maxima_are_shown(spark, workdir, caplog, capsys):
    source = write_inputs(bank_inputs(spark), workdir + "/in")
    null_row_audit(spark, source)
    assert "dataset transactions" in caplog.text and "rejected" in caplog.text
    max_amount_per_class(spark, source)
    assert "max_trans_amount" in capsys.readouterr().out


def test_cluster_without_shared_folder_is_an_error():
    assert is_local("local") and is_local("local[4]")
    assert not is_local("local-cluster[3,2,1024]") and not is_local("yarn")


def test_reconciliation_holds_and_finds_a_wrong_report(spark, monkeypatch):
    inputs = bank_inputs(spark)
    rows = {r["check_name"]: tuple(r)[1:] for r in reconcile(spark, inputs).collect()}
    assert rows["clean_partition"] == (10.0, 10.0, True)
    assert rows["account_match"] == (7.0, 7.0, True) and rows["withdrawal_total"] == (2000.01, 2000.01, True)
    assert len(rows) == 8 and all(holds for _, _, holds in rows.values())

    monthly_deposits = reports.monthly_deposits
    monkeypatch.setattr(reports, "monthly_deposits", lambda s: monthly_deposits(s).where("account_id <> 'a2'"))
    assert [r["check_name"] for r in reconcile(spark, inputs).collect() if not r["holds"]] == ["deposit_total"]


def test_reconciliation_of_empty_tables_holds(spark):
    rows = reconcile(spark, bank_inputs(spark, [], [], [])).collect()
    assert len(rows) == 8 and all(r["holds"] and r["left_value"] == 0 for r in rows)


def test_report_sources_share_one_summary(spark, workdir):
    from pathlib import Path

    from ledgerkit.plans.monthly_run import report_sources
    from ledgerkit.session import checkpoint_root

    scratch = Path(checkpoint_root(spark).removeprefix("file:"), "ledgerkit")
    before = set(scratch.glob("*"))
    sources = report_sources(spark, write_inputs(bank_inputs(spark), workdir))
    assert {name: df.columns for name, df in sources.items()} == REPORT_COLUMNS
    assert len(set(scratch.glob("*")) - before) == 1


def test_a_large_day_is_appended_by_many_tasks(spark, workdir, monkeypatch):
    monkeypatch.setattr(exports, "ROWS_PER_STAGED_FILE", 10)
    day = spark.range(40).withColumn("day", F.lit("2024-01-02"))
    assert append_in_batches(day, F.to_date("day"), workdir + "/days") == [date(2024, 1, 2)]
    appended = spark.read.parquet(workdir + "/days")
    assert len(appended.inputFiles()) == 4 and same_rows(appended, day)


def test_reports_are_compressed_with_zstandard(spark, workdir):
    config = _config(write_inputs(bank_inputs(spark), workdir + "/in"), workdir + "/out", type="parquet")
    run_monthly_report(spark, config).collect()
    for name in REPORT_TABLES:
        assert all(f.endswith(".zstd.parquet") for f in spark.read.parquet(f"{workdir}/out/{name}").inputFiles()), name
