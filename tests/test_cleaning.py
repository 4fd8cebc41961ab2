from ledgerkit.operators import cleaning
from ledgerkit.plans import quality
from ledgerkit.schemas import MISSING_MARKERS, TRANSACTIONS_SCHEMA
from tests.fixtures import bank_inputs


def test_rejected_rows_per_table_on_edge_fixture(spark):
    inputs = bank_inputs(spark)
    audit = {r["dataset"]: r for r in cleaning.null_row_audit(inputs.as_dict()).collect()}
    assert audit["accounts"]["rejected_rows"] == 2
    assert audit["customers"]["rejected_rows"] == 1
    assert audit["transactions"]["rejected_rows"] == 3
    assert audit["transactions"]["kept_rows"] == 7
    rejected_ids = sorted(r[0] for r in cleaning.rejected_rows(inputs.transactions).collect())
    assert rejected_ids == [8, 9, 10]


def test_clean_and_rejected_partition_the_input(spark):
    inputs = bank_inputs(spark)
    for df in inputs.as_dict().values():
        kept = cleaning.drop_null_rows(df)
        rejected = cleaning.rejected_rows(df)
        assert kept.count() + rejected.count() == df.count()
        assert kept.intersectAll(rejected).count() == 0


def test_markers_are_exact_text(spark):
    # Made-up values: every marker, plus look-alikes that must survive.
    rows = [(i, "acc", m, 1.0, "deposit") for i, m in enumerate(MISSING_MARKERS)]
    survivors = ["Nan", "nan ", " NA", "NONE", "n/a ", "2024-01-01"]
    rows += [(100 + i, "acc", s, 1.0, "deposit") for i, s in enumerate(survivors)]
    df = spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)
    kept = sorted(r["transaction_date"] for r in cleaning.drop_null_rows(df).collect())
    assert kept == sorted(survivors)


def test_nan_to_null_keeps_rows_and_types(spark):
    df = spark.createDataFrame(
        [(1, "NaN", "nan", float("nan"), "Nan"), (2, None, "x", 2.5, "NA")], TRANSACTIONS_SCHEMA
    )
    out = cleaning.nan_to_null(df)
    assert out.schema == df.schema
    rows = {r[0]: r for r in out.collect()}
    assert rows[1]["account_id"] is None and rows[1]["amount"] is None
    assert rows[1]["transaction_date"] == "nan" and rows[1]["transaction_type"] == "Nan"
    assert rows[2]["transaction_type"] == "NA" and rows[2]["amount"] == 2.5


def test_missing_value_profile_counts(spark):
    inputs = bank_inputs(spark)
    prof = {
        (r["dataset"], r["column_name"]): r
        for r in cleaning.missing_value_profile(inputs.as_dict()).collect()
    }
    assert prof[("transactions", "amount")]["nans"] == 1
    assert prof[("transactions", "transaction_type")]["markers"] == 1
    assert prof[("transactions", "account_id")]["nulls"] == 1
    assert prof[("accounts", "balance")]["nulls"] == 1
    assert prof[("customers", "customer_name")]["markers"] == 0  # "Nan" is a name, not a marker


def test_empty_and_one_column_tables(spark):
    empty = spark.createDataFrame([], TRANSACTIONS_SCHEMA)
    assert cleaning.drop_null_rows(empty).count() == 0
    one = spark.createDataFrame([("x",), (None,), ("NA",)], "v string")
    assert [r[0] for r in cleaning.drop_null_rows(one).collect()] == ["x"]
    audit = cleaning.null_row_audit({"one": one}).collect()[0]
    assert (audit["total_rows"], audit["rejected_rows"]) == (3, 2)


def test_nan_is_never_silently_high(spark):
    from ledgerkit.functions.amounts import amount_class

    df = spark.createDataFrame([(float("nan"),), (None,)], "amount double")
    got = [r[0] for r in df.select(amount_class("amount")).collect()]
    assert got[0] == "high" and got[1] == "None"  # why cleaning must run first


def test_any_tables_are_cleaned_into_kept_and_rejected_rows(spark, workdir, caplog):
    numbers = spark.createDataFrame([(1e7, None), (2.5, "x"), (float("nan"), "y"), (3.0, "NA"), (3.0, "NA")], "`a.b` double, `c``d` string")
    single = spark.createDataFrame([("x",), (None,), ("",)], "only string")
    empty = spark.createDataFrame([], "k long, v string")
    got = quality.clean_tables({"numbers": numbers, "single": single, "empty": empty}, workdir)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
        ("numbers", "10000000", ["c`d"]), ("numbers", "NaN", ["a.b"]), ("numbers", "3", ["c`d"]), ("numbers", "3", ["c`d"]),
        ("single", None, ["only"]), ("single", "", ["only"]),
    ]))
    assert [tuple(r) for r in spark.read.parquet(f"{workdir}/numbers/kept").collect()] == [(2.5, "x")]
    assert spark.read.parquet(f"{workdir}/single/rejected").count() == 2
    assert "dataset numbers: 5 rows, 4 rejected for missing values, 1 kept" in caplog.text
