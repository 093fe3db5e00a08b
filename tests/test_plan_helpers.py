"""Plan-shaping helpers keep results whole and unchanged."""

from pyspark.sql import functions as F

from thesisflow.functions.binding import evaluated_once
from oracle import rows_of_spark


def test_evaluated_once_keeps_every_row(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None), (3, ""), (3, "")], "id int, text string")
    bound = df.select("id", evaluated_once(F.split("text", " ")).alias("parts"))
    assert bound.count() == 4
    kept = bound.filter(F.size("parts") > 1).select("id").collect()
    assert [r.id for r in kept] == [1]
    assert rows_of_spark(bound.filter(F.col("parts").isNull()).select("id")) == [(2,)]


def test_submissions_parse_each_document_once(spark, small, capsys):
    from thesisflow.plans.intake import submissions
    capsys.readouterr()
    submissions(spark, small).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert plan.count("from_xml(") == 1


def test_ready_submissions_are_parsed_once_and_moved_once(spark, small, capsys):
    from thesisflow.plans.generation import ready_submissions
    capsys.readouterr()
    ready_submissions(spark, small).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert plan.count("from_xml(") == 1
    # Neither the documents nor what was parsed from them are shuffled again.
    moved = [step for step in plan.split("\n\n") if ") Exchange" in step and ("xml" in step or "submission" in step)]
    assert len(moved) <= 1


def test_exports_parse_documents_once(spark, small, monkeypatch):
    from thesisflow.plans import intake, vendor
    parsed = []
    parse = intake.parse_submissions
    monkeypatch.setattr(intake, "parse_submissions", lambda docs: parsed.append(1) or parse(docs))
    assert vendor.export_catalog_binary_table(spark, small).count() > 0
    assert len(parsed) == 1


def test_daily_cycle_delivers_by_the_ledgers_it_has_synced(spark, small, monkeypatch):
    from thesisflow.plans import cycle, ledgers
    derived = []
    for name in ("ingest_ledger", "link_ledger"):
        derive = getattr(ledgers, name)
        monkeypatch.setattr(ledgers, name, lambda *a, derive=derive, name=name: derived.append(name) or derive(*a))
    steps = {r.step: r.rows for r in cycle.daily_catalog_cycle(spark, small).collect()}
    assert sorted(derived) == ["ingest_ledger", "link_ledger"]
    assert steps["inventory_sync"] > 0 and steps["deliveries"] > 0
