import pytest
from pyspark.sql import functions as F

from ledgerkit.operators.joins import join_tables


@pytest.fixture
def sides(spark):
    # Made-up parent and child rows, with a NULL key and a repeated child key.
    parent = spark.createDataFrame(
        [(1, "k1", 10), (2, "k2", 20), (3, None, 30), (4, "k9", 40)], "id int, key string, lo int"
    )
    child = spark.createDataFrame(
        [("k1", 5, "x"), ("k1", 15, "y"), ("k2", 25, "z"), (None, 0, "n")], "key string, lo int, tag string"
    )
    return parent, child


def test_equi_join_types(sides):
    p, c = sides
    cond = [("key", "==", "key")]
    assert join_tables(p, c, cond, "inner").count() == 3
    assert join_tables(p, c, cond, "left").count() == 5
    assert join_tables(p, c, cond, "full").count() == 6
    assert join_tables(p, c, cond, "right").count() == 4
    semi = join_tables(p, c, cond, "left_semi", child_columns=[])
    anti = join_tables(p, c, cond, "left_anti", child_columns=[])
    assert sorted(r[0] for r in semi.collect()) == [1, 2]
    assert sorted(r[0] for r in anti.collect()) == [3, 4]
    assert semi.columns == p.columns


def test_semi_join_rejects_child_columns(sides):
    p, c = sides
    with pytest.raises(ValueError):
        join_tables(p, c, [("key", "==", "key")], "left_semi", child_columns=["tag"])


def test_null_safe_and_range_conditions(sides):
    p, c = sides
    assert join_tables(p, c, [("key", "<=>", "key")]).count() == 4
    both = join_tables(p, c, [{"parentKey": "key", "childKey": "key", "operator": "=="},
                              {"parentKey": "lo", "childKey": "lo", "operator": "<"}])
    assert sorted(r["tag"] for r in both.collect()) == ["y", "z"]


def test_conditions_without_operator_are_skipped_and_none_left_raises(sides):
    p, c = sides
    with pytest.raises(ValueError):
        join_tables(p, c, [{"parentKey": "key", "childKey": "key", "operator": ""}])
    with pytest.raises(ValueError):
        join_tables(p, c, [("key", "LIKE", "key")])


def test_projection_and_suffix(sides):
    p, c = sides
    star = join_tables(p, c, [("key", "==", "key")])
    assert star.columns == ["id", "key", "lo", "key_right", "lo_right", "tag"]
    chosen = join_tables(p, c, [("key", "==", "key")], parent_columns=["id"], child_columns=["tag"])
    assert chosen.columns == ["id", "tag"]


def test_dominant_account_keeps_all_its_rows(spark):
    # Made-up rows: one account holds 900 of 1,000 transactions and is delivered twice.
    big = spark.range(1000).select(F.when(F.col("id") < 900, "hot").otherwise("cold").alias("key"), "id")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("cold", 3)], "key string, v int")
    rows = join_tables(big, small, [("key", "==", "key")], child_columns=["v"]).groupBy("v").count().collect()
    assert {r["v"]: r["count"] for r in rows} == {1: 900, 2: 900, 3: 100}


def test_ledger_joins_sort_no_transactions(spark, workdir):
    from ledgerkit.operators.ledger import build_ledger
    from ledgerkit.operators.quality import transactions_without_account
    from ledgerkit.plans.reports import enrich_accounts
    from tests.fixtures import bank_inputs, write_inputs

    inputs = bank_inputs(spark)
    joined = [
        build_ledger(inputs), build_ledger(inputs, "left"), enrich_accounts(spark, write_inputs(inputs, workdir)),
        transactions_without_account(inputs.transactions, inputs.accounts),
    ]
    for df in joined:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin [account_id" in plan and "Sort [account_id" not in plan
