"""Stored ledgers: folding in steps, what changed, and runs that fail."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark
from thesisflow.functions.dates import before_day_end
from thesisflow.operators.ledger import fold_changes, mark_changes
from thesisflow.plans import ledger_refresh
from thesisflow.plans.cycle import delivery_run
from thesisflow.plans.intake import metadata_ledger_from_archives
from thesisflow.plans.ledger_refresh import LEDGER_KEYS, refresh_ledgers
from thesisflow.plans.ledgers import Ledgers
from thesisflow.sinks.ledger_store import LedgerStore
from thesisflow.sources.tables import Tables

DAYS = [dt.date(2019, 9, 1), dt.date(2020, 1, 15), dt.date(2020, 3, 5)]


@pytest.fixture(scope="module")
def stepwise(spark, small, tmp_path_factory):
    """A store brought forward in three steps, and the changes of the last one."""
    store = LedgerStore(spark, str(tmp_path_factory.mktemp("stepwise")))
    for day in DAYS:
        changes = refresh_ledgers(Tables(spark, small), store, day)
    return store, changes


def test_steps_end_in_the_ledgers_of_their_own_jobs(spark, small, stepwise):
    stored, whole = Ledgers(spark, small, DAYS[-1], stepwise[0]), Ledgers(spark, small, DAYS[-1])
    archives = whole.tables.etd_archives.filter(before_day_end(F.col("landed_at"), DAYS[-1]))
    assert rows_of_spark(stored.metadata) == rows_of_spark(metadata_ledger_from_archives(archives))
    for name in ("ingests", "links", "gateway"):
        found = rows_of_spark(getattr(stored, name))
        assert found and found == rows_of_spark(getattr(whole, name).select(*getattr(stored, name).columns))


def test_changes_are_the_difference_between_two_days(spark, small, stepwise):
    before, after = (Ledgers(spark, small, day) for day in DAYS[1:])
    found = {tuple(r) for r in stepwise[1].collect()}
    for name in ("ingests", "links", "gateway"):
        old, new = ({r[LEDGER_KEYS[name]]: r for r in getattr(led, name).collect()} for led in (before, after))
        assert {(k, c) for n, k, c in found if n == name} == {
            (k, "changed" if k in old else "new") for k, r in new.items() if old.get(k) != r}


def test_same_rows_again_change_nothing_and_a_failed_run_keeps_the_old_ledgers(spark, small, stepwise, monkeypatch):
    store = stepwise[0]
    version = store.current()

    def fail(*_):
        raise OSError("made-up failure")
    with monkeypatch.context() as m:
        m.setattr(ledger_refresh, "mark_changes", fail)  # the last table is never written
        with pytest.raises(OSError):
            refresh_ledgers(Tables(spark, small), store, DAYS[-1])
    assert store.current() == version and store.read("links").count() > 0
    assert refresh_ledgers(Tables(spark, small), store, DAYS[-1]).count() == 0
    assert store.current().number == version.number + 1
    with pytest.raises(Exception, match="[Ee]xist"):  # another job has published since
        store.publish(store.new_folder(), DAYS[-1], version)


def test_folding_keeps_the_winner_and_names_the_change(spark):
    row = "k string, n int, v string"
    current = spark.createDataFrame([("a", 5, "x"), ("b", 5, "x"), ("c", 5, None), ("d", 5, "x")], row)
    batch = spark.createDataFrame([("a", 6, "y"), ("a", 7, "x"), ("b", 4, "y"), ("c", 6, None), ("d", 6, None),
                                   ("e", 1, "x")], row)
    found = {r.k: (r.n, r.v, r.change) for r in fold_changes(current, batch, "k", ["n"], ["k", "v"]).collect()}
    assert found == {"a": (7, "x", None), "b": (5, "x", None), "c": (6, None, None), "d": (6, None, "changed"),
                     "e": (1, "x", "new")}
    first = {r.k: (r.n, r.change) for r in fold_changes(current, batch, "k", ["n"], ["k", "v"], latest=False).collect()}
    assert first == {"a": (5, None), "b": (4, "changed"), "c": (5, None), "d": (5, None), "e": (1, "new")}
    marked = mark_changes(current, batch.filter("n = 6"), "k", ["k", "v"]).collect()
    assert {r.k: (r.v, r.change) for r in marked} == {"a": ("y", "changed"), "c": (None, None), "d": (None, "changed")}


def test_delivery_reads_the_store_and_logs_what_it_sends(spark, small, stepwise, tmp_path):
    out = str(tmp_path / "out")
    plan = delivery_run(spark, small, out_dir=out, store=stepwise[0])
    assert rows_of_spark(plan) == rows_of_spark(delivery_run(spark, small))
    sent = spark.read.parquet(f"{out}/outgoing")
    generated = spark.read.parquet(f"{out}/generated")
    logged = spark.read.parquet(f"{out}/deliveries").filter("date_delivered = timestamp_ntz'2020-03-05 13:30:00'")
    assert generated.filter("error is not null").count() > 0  # a failed lookup holds no record back
    assert sent.count() == generated.count() > 0
    assert logged.count() == generated.select("eschol_link").distinct().count()
