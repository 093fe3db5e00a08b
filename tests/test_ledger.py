from pyspark.sql import functions as F

from thesisflow.operators.ledger import insert_if_absent, latest_per_key, upsert_latest


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_per_key_is_a_combining_aggregate(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 2, "b"), ("j", 1, "c")], "key string, ts int, v string")
    out = latest_per_key(df, "key", ["ts"])
    assert _rows(out) == [("j", 1, "c"), ("k", 2, "b")]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and "Window" not in plan


def test_hot_key_collapses(spark):
    # One key holds most rows; the result is still one row per key.
    df = spark.range(0, 20000).select(F.when(F.col("id") % 10 != 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("key"),
                                      F.col("id").alias("ts"))
    out = latest_per_key(df, "key", ["ts"])
    assert out.filter("key = 'hot'").first().ts == 19999
    assert out.count() == 2001


def test_upsert_laws(spark):
    schema = "key string, ts int, v string"
    current = spark.createDataFrame([("a", 1, "a1"), ("b", 1, "b1")], schema).select("key", "v")
    batch = spark.createDataFrame([("b", 2, "b2"), ("b", 3, "b3"), ("c", 1, "c1")], schema)
    once = upsert_latest(current, batch, "key", ["ts"])
    assert _rows(once) == [("a", "a1"), ("b", "b3"), ("c", "c1")]
    assert _rows(upsert_latest(once, batch, "key", ["ts"])) == _rows(once)
    empty = batch.limit(0)
    assert _rows(upsert_latest(current, empty, "key", ["ts"])) == _rows(current)


def test_first_write_wins_in_any_batching(spark):
    schema = "key string, ts int, v string"
    rows = [("a", 3, "late"), ("a", 1, "early"), ("b", 2, "b"), ("a", 2, "mid")]
    all_at_once = insert_if_absent(spark.createDataFrame([], "key string, v string"),
                                   spark.createDataFrame(rows, schema), "key", ["ts"])
    ordered = sorted(rows, key=lambda r: r[1])
    state = spark.createDataFrame([], "key string, v string")
    for chunk in (ordered[:1], ordered[1:3], ordered[3:]):
        state = insert_if_absent(state, spark.createDataFrame(chunk, schema), "key", ["ts"])
    assert _rows(all_at_once) == _rows(state) == [("a", "early"), ("b", "b")]
    again = insert_if_absent(state, spark.createDataFrame(rows, schema), "key", ["ts"])
    assert _rows(again) == _rows(state)
