"""The monthly report run: read three inputs, clean, derive dates, join, export six report tables.

Driven by a JSON configuration::

    {"source": {"type": "parquet", "basepath": "<folder of the inputs>"},
     "target": {"type": "delta", "fallbackType": "parquet", "loadMode": "overwrite",
                "basepath": "<folder of the reports>"}}

Plan of one run:

1. The cleaned, classified transactions are written first
   (``enrichedClassifiedTransaction``). The rejected-row count of the
   transactions rides on that write as an observed metric, so no extra scan.
2. Every other report reads that written table back (columnar, so each reads
   only its columns); a lost executor costs a re-read, not a re-clean.
3. Transactions are aggregated to account-months, then joined to the account
   and customer profiles: the four ledger reports come from that small summary,
   which is persisted for the run and released at the end.
4. All six writes are attempted; the run then fails naming any that failed.
   The caller's session is never stopped.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark import InheritableThread, StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.missing import row_has_missing
from ledgerkit.operators import reports
from ledgerkit.operators.cleaning import drop_null_rows, log_null_row_audit, null_row_audit
from ledgerkit.operators.ledger import (
    account_month_totals,
    classify_transactions,
    cleaned_profiles,
    enrich_ledger,
    ledger_summary,
)
from ledgerkit.operators.quality import same_rows, transactions_without_account
from ledgerkit.plans import reports as report_jobs
from ledgerkit.plans.exports import export_read_back
from ledgerkit.schemas import REPORT_COLUMNS, REPORT_TABLES
from ledgerkit.session import join_path, scratch_path
from ledgerkit.sources.sinks import COLUMNAR_FORMATS, export_table, read_table_back, write_table
from ledgerkit.sources.tables import BankInputs, read_bank_inputs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportRunConfig:
    source_path: str
    target_path: str
    source_type: str = "parquet"
    target_type: str = "delta"
    fallback_type: str | None = "parquet"
    load_mode: str = "overwrite"
    source_files: dict[str, str] | None = None

    @classmethod
    def from_dict(cls, conf: dict) -> "ReportRunConfig":
        src, tgt = conf["source"], conf["target"]
        return cls(
            source_path=src["basepath"],
            source_type=src.get("type", "parquet"),
            source_files=src.get("files"),
            target_path=tgt["basepath"],
            target_type=tgt.get("type", "delta"),
            fallback_type=tgt.get("fallbackType", "parquet"),
            load_mode=tgt.get("loadMode", "overwrite"),
        )

    @classmethod
    def from_json(cls, path: str) -> "ReportRunConfig":
        with open(path, encoding="utf-8") as f:
            return cls.from_dict(json.load(f))


class ReportRunError(RuntimeError):
    """Raised after all writes were attempted, naming the tables that failed."""

    def __init__(self, failed: dict[str, Exception]):
        self.failed = failed
        super().__init__(f"report tables failed to export: {', '.join(failed)}")


def run_monthly_report(
    spark: SparkSession,
    config: ReportRunConfig,
    outputs: Sequence[str] | None = None,
    inputs: BankInputs | None = None,
) -> DataFrame:
    """Run the job and return one row per exported table: output, format, rows.

    ``outputs`` restricts the run to some report tables (all six by default).
    """
    wanted = list(outputs) if outputs is not None else list(REPORT_TABLES)
    unknown = set(wanted) - set(REPORT_TABLES)
    if unknown:
        raise ValueError(f"unknown report tables: {sorted(unknown)}")
    inputs = inputs or read_bank_inputs(spark, config.source_path, config.source_type, config.source_files)

    tx_audit = Observation("transactions")
    raw_tx = inputs.transactions
    observed_tx = raw_tx.observe(
        tx_audit,
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(row_has_missing(raw_tx)).alias("rejected_rows"),
    )
    classified = classify_transactions(drop_null_rows(observed_tx))

    results: list[tuple[str, str, int]] = []
    failed: dict[str, Exception] = {}
    written: dict[str, tuple[str, str, int]] = {}

    def export(name: str, df: DataFrame) -> bool:
        """Write one report; in overwrite mode its row count rides on the write as an observed metric."""
        if name not in wanted:
            return False
        counted = Observation(f"rows of {name}")
        try:
            res = export_table(
                df.select(*REPORT_COLUMNS[name]).observe(counted, F.count(F.lit(1)).alias("rows")),
                config.target_path, name, config.target_type, config.load_mode, config.fallback_type,
                columnar_codec="zstd",  # the classified table is as long as the transactions
            )
        except Exception as e:  # every write is attempted; failures are raised at the end
            log.error("export of %s failed: %s", name, e)
            failed[name] = e
            return False
        if config.load_mode == "overwrite":
            rows = counted.get["rows"]
        else:  # an ignored write runs nothing and an append adds to older rows: count the table
            rows = spark.read.format(res.format).load(res.path).count()
        written[name] = (res.path, res.format, rows)
        return True

    classified_source = classified
    audited = {"accounts": inputs.accounts, "customers": inputs.customers}
    if export("enrichedClassifiedTransaction", classified):
        path, fmt, _ = written["enrichedClassifiedTransaction"]
        if config.load_mode == "ignore":  # a write that was ignored has observed nothing
            audited = {"transactions": raw_tx, **audited}
        else:
            metrics = tx_audit.get
            log_null_row_audit(
                [{"dataset": "transactions", "total_rows": metrics["total_rows"],
                  "rejected_rows": metrics["rejected_rows"],
                  "kept_rows": metrics["total_rows"] - metrics["rejected_rows"]}],
                log,
            )
        # Only an overwritten table holds this run's rows and no others; later reports read it column by column.
        if fmt in COLUMNAR_FORMATS and config.load_mode == "overwrite":
            classified_source = spark.read.format(fmt).load(path)
    else:
        # No classified write carried the observed counts: count the transactions directly.
        audited = {"transactions": raw_tx, **audited}
    log_null_row_audit(null_row_audit(audited).collect(), log)

    persisted = []
    try:
        if not set(wanted) <= {"enrichedClassifiedTransaction"}:
            summary = ledger_summary(
                account_month_totals(classified_source), cleaned_profiles(inputs)
            ).persist(StorageLevel.MEMORY_AND_DISK)
            persisted.append(summary)
            export("totalWithdrawal", reports.monthly_withdrawals(summary))
            export("totalWithDeposit", reports.monthly_deposits(summary))
            export("totalBalance", reports.monthly_balance_by_type(summary))
            export("avgTransactionAmount", reports.avg_amount_per_customer(summary))
            # One pass over the classified rows serves the weekly counts and the per-class maxima.
            weekly = reports.weekly_class_counts_with_max(classified_source).persist(StorageLevel.MEMORY_AND_DISK)
            persisted.append(weekly)
            export("enrichedTransactionCountPerWeek", weekly)
            try:
                weekly.groupBy("classifies").agg(F.max("max_amount").alias("max_trans_amount")).show()
            except Exception as e:  # what failed to export is named at the end, not hidden by this
                log.error("the largest amounts could not be shown: %s", e)
    finally:
        for df in persisted:
            df.unpersist()

    for name in wanted:
        if name in written:
            _, fmt, rows = written[name]
            results.append((name, fmt, rows))
    if failed:
        raise ReportRunError(failed)
    order = {n: i for i, n in enumerate(REPORT_TABLES)}
    results.sort(key=lambda r: order[r[0]])
    return spark.createDataFrame(results, "output string, format string, rows bigint")


def monthly_report_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job run from a JSON configuration on the inputs under ``base_dir``."""
    conf = {
        "source": {"type": "parquet", "basepath": base_dir},
        "target": {"type": "delta", "fallbackType": "parquet", "loadMode": "overwrite",
                   "basepath": scratch_path(spark, "monthly-run")},
    }
    return run_monthly_report(spark, ReportRunConfig.from_dict(json.loads(json.dumps(conf))))


#: The figure that each report table is about.
REPORT_MEASURES = {
    "totalWithdrawal": "total_withdraw",
    "totalWithDeposit": "total_deposit",
    "totalBalance": "total_balance",
    "avgTransactionAmount": "avg_transaction_amount",
    "enrichedClassifiedTransaction": "amount",
    "enrichedTransactionCountPerWeek": "number_of_transactions",
}


def run_with_totals(spark: SparkSession, config: ReportRunConfig) -> DataFrame:
    """Run the job; per exported table its rows and the total of its measure, to compare runs by."""
    totals = []
    for row in run_monthly_report(spark, config).collect():
        table = spark.read.format(row["format"]).load(join_path(config.target_path, row["output"]))
        # Decimals add up to the same total in any order.
        total = table.agg(F.sum(F.col(REPORT_MEASURES[row["output"]]).cast("decimal(38,10)")).cast("double")).first()[0]
        totals.append((row["output"], row["rows"], total))
    return spark.createDataFrame(totals, "output string, rows bigint, total double")


def report_sources(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The query behind each report table, computed directly from the inputs.

    The four ledger reports share one account-month summary, which is written first.
    """
    summary = read_table_back(spark, write_table(report_jobs.summary(spark, base_dir), scratch_path(spark, "sources"), "summary"))
    classified = report_jobs.classified(spark, base_dir)
    return {
        "totalWithdrawal": reports.monthly_withdrawals(summary),
        "totalWithDeposit": reports.monthly_deposits(summary),
        "totalBalance": reports.monthly_balance_by_type(summary),
        "avgTransactionAmount": reports.avg_amount_per_customer(summary),
        "enrichedClassifiedTransaction": classified,
        "enrichedTransactionCountPerWeek": reports.weekly_class_counts(classified),
    }


def export_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the job, read every report table back, and check rows, column order and content."""
    target = scratch_path(spark, "round-trip")
    config = ReportRunConfig(source_path=base_dir, target_path=target)
    run = run_monthly_report(spark, config).collect()
    sources = report_sources(spark, base_dir)
    out = []
    for row in run:
        back = export_read_back(spark, join_path(target, row["output"]), row["format"])
        expected = sources[row["output"]]
        out.append(
            (
                row["output"],
                back.count(),
                list(back.columns) == list(expected.columns),
                same_rows(back, expected),
            )
        )
    return spark.createDataFrame(out, "output string, rows bigint, columns_ok boolean, same boolean")


def stop_after_first_table(spark: SparkSession, config: ReportRunConfig) -> ReportRunError:
    """Start a run and cancel its jobs once its first table is there; returns the error it ended with."""
    tag, ended = f"monthly-run-{uuid.uuid4().hex}", []

    def run() -> None:
        spark.sparkContext.addJobTag(tag)
        try:
            run_monthly_report(spark, config)
        except Exception as e:
            ended.append(e)

    first = join_path(config.target_path, "enrichedClassifiedTransaction")
    worker = InheritableThread(target=run)
    worker.start()
    started = False
    while worker.is_alive():
        if not started:
            try:
                started = bool(spark.read.format(config.fallback_type or config.target_type).load(first).columns)
            except AnalysisException:
                pass
        if started:
            spark.sparkContext.cancelJobsWithTag(tag)
        worker.join(0.05)
    if not ended:
        raise RuntimeError("the run ended before it could be stopped")
    return ended[0]


def rerun_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """A run cancelled while it writes, then re-run in overwrite mode, against one uninterrupted run."""
    clean_target = scratch_path(spark, "rerun-uninterrupted")
    run_monthly_report(spark, ReportRunConfig(source_path=base_dir, target_path=clean_target)).collect()

    config = ReportRunConfig(source_path=base_dir, target_path=scratch_path(spark, "rerun"))
    target = config.target_path
    log.warning("the first run was stopped: %s", stop_after_first_table(spark, config))
    run = run_monthly_report(spark, config).collect()

    out = []
    for row in run:
        name, fmt = row["output"], row["format"]
        mine = export_read_back(spark, join_path(target, name), fmt)
        uninterrupted = export_read_back(spark, join_path(clean_target, name), fmt)
        out.append((name, mine.count(), same_rows(mine, uninterrupted)))
    return spark.createDataFrame(out, "output string, rows bigint, same boolean")


def report_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-checks between report outputs and inputs, one row per check; every check holds on correct code."""
    return reconcile(spark, read_bank_inputs(spark, base_dir))


def reconcile(spark: SparkSession, inputs: BankInputs) -> DataFrame:
    """One row per check: its name, both values and whether they agree.

    Each input is scanned once: the cleaned tables and the account-month summary are
    written first, as in the monthly run, and the reports under test are built from them.
    """
    counted = Observation("input rows")
    observed = inputs.transactions.observe(
        counted,
        F.count(F.lit(1)).alias("all"),
        F.count_if(row_has_missing(inputs.transactions)).alias("rejected"),
    )

    def written(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, f"reconcile-{name}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    classified = written(classify_transactions(drop_null_rows(observed)), "classified")
    input_rows = counted.get
    accounts = written(drop_null_rows(inputs.accounts), "accounts")
    cleaned = BankInputs(classified, accounts, written(drop_null_rows(inputs.customers), "customers"))
    summary = written(ledger_summary(account_month_totals(classified), cleaned_profiles(cleaned)), "summary")
    with_details = enrich_ledger(classified, cleaned_profiles(cleaned, "left"), "left")

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("double").alias(name))

    def total(df: DataFrame, **columns: str) -> DataFrame:
        # Whole cents, as sums of doubles depend on their order.
        return df.agg(*[
            F.coalesce((F.sum(F.round(F.col(c) * 100).cast("decimal(38,0)")) / 100).cast("double"), F.lit(0.0)).alias(name)
            for name, c in columns.items()
        ])

    figures = [
        count(classified, "classified"),
        total(reports.weekly_class_counts(classified), weekly="number_of_transactions"),
        total(reports.weekly_class_counts(classified, "iso_diff"), weekly_iso="number_of_transactions"),
        total(reports.monthly_withdrawals(summary), withdrawn="total_withdraw"),
        total(reports.monthly_deposits(summary), deposited="total_deposit"),
        total(reports.monthly_flows(summary), withdrawn_flow="total_withdraw", deposited_flow="total_deposit"),
        count(enrich_ledger(classified, cleaned_profiles(cleaned)), "ledger"),
        count(with_details.where(F.col("customer_name").isNotNull()), "with_customer"),
        count(classified.join(accounts.hint("shuffle_hash"), "account_id", "left_semi"), "with_account"),
        count(transactions_without_account(classified, accounts), "without_account"),
        count(reports.monthly_balance_by_type(summary), "balances_by_type"),
        count(reports.monthly_balance_by_account(summary), "balances_by_account"),
    ]
    # One row per aggregate, so one small row in all.
    united = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), figures)
    v = united.agg(*[F.max(c).alias(c) for c in united.columns]).first()
    checks = {
        "clean_partition": (float(input_rows["all"]), v["classified"] + input_rows["rejected"]),
        "weekly_counts": (v["weekly"], v["classified"]),
        "weekly_counts_iso": (v["weekly_iso"], v["classified"]),
        "withdrawal_total": (v["withdrawn"], v["withdrawn_flow"]),
        "deposit_total": (v["deposited"], v["deposited_flow"]),
        "ledger_rows": (v["ledger"], v["with_customer"]),
        "account_match": (v["classified"], v["with_account"] + v["without_account"]),
        "balance_keys": (v["balances_by_type"], v["balances_by_account"]),
    }
    return spark.createDataFrame(
        [(name, left, right, left == right) for name, (left, right) in checks.items()],
        "check_name string, left_value double, right_value double, holds boolean",
    )
