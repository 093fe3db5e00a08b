import datetime as dt

from pyspark.sql import functions as F

from thesisflow.functions.dates import add_months_rolling, us_date
from thesisflow.functions.text import fold_ascii, normalize_space, strip_accents

D = dt.date


def test_month_steps_roll_over(spark):
    df = spark.createDataFrame([(D(2019, 8, 31), 6), (D(2019, 6, 15), 6), (D(2020, 1, 31), 1)], "d date, m int")
    got = [r[0] for r in df.select(add_months_rolling(F.col("d"), F.col("m"))).collect()]
    assert got == [D(2020, 3, 2), D(2019, 12, 15), D(2020, 3, 2)]


def test_us_dates_by_position(spark):
    df = spark.createDataFrame([("06/15/2019",), ("",), ("13/45/2019",), (None,), ("6/1/2019",)], "s string")
    assert [r[0] for r in df.select(us_date("s")).collect()] == [D(2019, 6, 15), None, None, None, None]


def test_text_helpers(spark):
    df = spark.createDataFrame([("  A \t b\n c  ", "SALT Marsh ÉTUDE", "Núñez, Ana María")], "a string, b string, c string")
    r = df.select(normalize_space("a"), fold_ascii("b"), strip_accents(F.col("c"))).first()
    assert tuple(r) == ("A b c", "salt marsh Étude", "Nunez, Ana Maria")


def _ledger(spark, rows):
    return spark.createDataFrame(rows, "local_id string, embargo_code int, accept_date date, "
                                       "local_embargo_period string, sales_restrict_remove date")
