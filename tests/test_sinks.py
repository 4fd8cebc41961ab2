import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerkit.operators.quality import hash_differences, same_rows, table_diff, table_stats
from ledgerkit.schemas import CUSTOMERS_SCHEMA
from ledgerkit.sources.sinks import ExportError, export_table, read_table_back, write_table
from ledgerkit.sources.tables import read_input

# Made-up customer rows with text that is hard to round-trip.
ODD_CUSTOMERS = [
    ("c1", "Doe, Jane", "2020-01-01"),
    ("c2", 'Said "hi"', None),
    ("c3", "  edge spaces  ", ""),
    ("c4", "line\nbreak", "2020-02-02"),
    ("c5", "Ünïcødé ñame", "NA"),
    ("c6", None, "x" * 500),
    ("c7", "", "2020-03-03"),
]


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_formats_round_trip_exactly(spark, workdir, fmt):
    df = spark.createDataFrame(ODD_CUSTOMERS, CUSTOMERS_SCHEMA)
    path = write_table(df, workdir, "customers", fmt)
    back = read_table_back(spark, path, fmt, CUSTOMERS_SCHEMA)
    assert back.count() == len(ODD_CUSTOMERS)
    assert same_rows(back, df), table_diff(back, df).collect()


def test_save_modes(spark, workdir):
    df = spark.createDataFrame(ODD_CUSTOMERS, CUSTOMERS_SCHEMA)
    for mode, expected in (("overwrite", 7), ("append", 14), ("ignore", 7)):
        path = write_table(df, workdir, mode)
        write_table(df, workdir, mode, mode=mode)
        assert read_table_back(spark, path).count() == expected
    write_table(df, workdir, "error")
    with pytest.raises(AnalysisException):
        write_table(df, workdir, "error", mode="error")


def test_delta_export_falls_back_and_says_so(spark, workdir):
    df = spark.createDataFrame(ODD_CUSTOMERS, CUSTOMERS_SCHEMA)
    result = export_table(df, workdir, "totalWithdrawal", "delta", fallback_format="parquet")
    if result.format != "delta":
        assert result.format == "parquet"
        with pytest.raises(ExportError, match="totalWithdrawal"):
            export_table(df, workdir, "totalWithdrawal", "delta", fallback_format=None)


def test_table_diff_is_a_multiset_difference(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (3, "y")], "k int, v string")
    sides = sorted((r["side"], r["k"]) for r in table_diff(a, b).collect())
    assert sides == [("left_only", 1), ("right_only", 3)]
    assert same_rows(a, a)


def test_table_stats(spark):
    df = spark.createDataFrame([("b", 2.5), ("a", None), (None, -1.0)], "t string, n double")
    stats = {r["column_name"]: r for r in table_stats(df).collect()}
    assert (stats["t"]["position"], stats["t"]["nulls"], stats["t"]["min_text"], stats["t"]["max_text"]) == (1, 1, "a", "b")
    assert (stats["n"]["rows"], stats["n"]["min_number"], stats["n"]["max_number"]) == (3, -1.0, 2.5)
    assert stats["n"]["min_text"] is None


def test_csv_columns_are_found_by_header(spark, workdir):
    rows = [("c1", 'Ann "A", B ', "2020-01-02"), ("c2", None, "NA"), ("c3", "", " x")]
    customers = spark.createDataFrame(rows, CUSTOMERS_SCHEMA).withColumn("extra", F.lit(1))
    write_table(customers.select("join_date", "extra", "customer_name", "customer_id"), workdir, "people.csv", "csv")
    back = read_input(spark, workdir, "customers", "csv", "people.csv")
    assert sorted(map(tuple, back.collect())) == rows
    write_table(customers.drop("join_date"), workdir, "customers.csv", "csv")
    with pytest.raises(ValueError, match="customers.csv has no column join_date"):
        read_input(spark, workdir, "customers", "csv")


def test_tables_are_compared_where_their_rows_lie(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "a string, b string, n double")

    rows = [("x", None, 1.0), ("x", None, 1.0), (None, "y", float("nan")), (None, None, None)]
    assert same_rows(table(*rows), table(*reversed(rows)))
    assert same_rows(table(), table()) and same_rows(spark.range(3), spark.range(3).selectExpr("int(id)"))
    for changed in (rows[1:], [*rows[1:], rows[2]], [(None, "x", 1.0), *rows[1:]], [*rows[:3], (None, None, 0.0)]):
        assert not same_rows(table(*rows), table(*changed))
    nested = "SELECT array(null, 1) AS a", "SELECT array(1, null) AS a"
    assert not same_rows(*map(spark.sql, nested)) and same_rows(*map(spark.sql, nested[:1] * 2))
    plan = hash_differences(table(*rows), table(*rows))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Sort" not in plan
