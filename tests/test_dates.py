import datetime as dt

from pyspark.sql import functions as F

from ledgerkit.functions.dates import parse_date_text, week_of_month, year_month


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r[0] for r in df.select(parse_date_text("s")).collect()]


def test_valid_and_invalid_date_texts(spark):
    got = _parse(
        spark,
        ["2024-03-05", " 2024-03-05 ", "2024-03-05 10:11:12", "2024-03-05T10:11:12", "2024-02-29",
         "2023-02-30", "2024-13-01", "2024/03/05", "05-03-2024", "20240305", "2024-3-5", "2024-03-05 25:00:00", None],
    )
    midnight = dt.datetime(2024, 3, 5)
    assert got[:5] == [midnight, midnight, dt.datetime(2024, 3, 5, 10, 11, 12),
                       dt.datetime(2024, 3, 5, 10, 11, 12), dt.datetime(2024, 2, 29)]
    assert got[5:] == [None] * 8


def test_parsed_type_is_timestamp_ntz(spark):
    df = spark.createDataFrame([("2024-03-05",)], "s string").select(parse_date_text("s").alias("t"))
    assert df.schema["t"].dataType.typeName() == "timestamp_ntz"


def test_week_of_month_both_rules(spark):
    days = ["2024-03-01", "2024-03-04", "2024-03-05", "2021-01-04", "2024-12-30", "2024-03-31", "2024-03-01"]
    df = spark.createDataFrame([(d,) for d in days], "s string").withColumn("t", parse_date_text("s"))
    rows = df.select(
        week_of_month("t", "calendar").alias("cal"), week_of_month("t", "iso_diff").alias("iso"),
        year_month("t").alias("ym"),
    ).collect()
    assert [r["cal"] for r in rows] == [1, 2, 2, 2, 6, 5, 1]
    assert [r["iso"] for r in rows] == [1, 2, 2, -51, -46, 5, 1]
    assert rows[3]["ym"] == "2021-01"


def test_calendar_week_agrees_with_iso_diff_where_positive(spark):
    days = spark.range(0, 366 * 6).select(F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("d"))
    df = days.select(week_of_month("d", "calendar").alias("c"), week_of_month("d", "iso_diff").alias("i"))
    bad = df.where((F.col("i") > 0) & (F.col("i") != F.col("c"))).count()
    assert bad == 0
    assert df.agg(F.min("c"), F.max("c")).collect()[0] == (1, 6)


def test_null_date_gives_null_keys(spark):
    df = spark.createDataFrame([(None,)], "s string").withColumn("t", parse_date_text("s"))
    r = df.select(year_month("t"), week_of_month("t")).collect()[0]
    assert r[0] is None and r[1] is None
