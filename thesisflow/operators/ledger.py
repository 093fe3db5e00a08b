"""Keyed ledger writes: last write wins, first write wins.

Both reduce a batch to one row per key with ``max``/``min`` over a struct whose
leading fields are the ordering columns.  That is an ordinary aggregate, so
Spark combines rows map-side before the shuffle: a key that holds a third of
all rows is collapsed on every executor instead of landing whole in one task,
as it would with a window ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _pick_per_key(df: DataFrame, key, order, latest: bool) -> DataFrame:
    key, order = _as_list(key), _as_list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_v")
    agg = F.max(packed) if latest else F.min(packed)
    out = df.groupBy(*key).agg(agg.alias("_v"))
    return out.select(*key, *[F.col(f"_v.{c}").alias(c) for c in order + rest]).select(*df.columns)


def latest_per_key(df: DataFrame, key, order) -> DataFrame:
    """One row per key: the one with the largest ``order`` (then largest row)."""
    return _pick_per_key(df, key, order, latest=True)


def earliest_per_key(df: DataFrame, key, order) -> DataFrame:
    """One row per key: the one with the smallest ``order`` (then smallest row)."""
    return _pick_per_key(df, key, order, latest=False)


def versions_per_key(df: DataFrame, key, order, day: Column) -> DataFrame:
    """Every state a last-write-wins ledger went through, one row per key and day of writing.

    Adds ``since``, the day of writing, and ``until``, the day the next version
    replaced it (NULL for the current one).  A day's rows are combined map-side,
    so a hot key ranks one row per day.
    """
    key = _as_list(key)
    by_day = latest_per_key(df.withColumn("since", day), [*key, "since"], order)
    return by_day.withColumn("until", F.lead("since").over(Window.partitionBy(*key).orderBy("since")))


def stood_on(day: Column) -> Column:
    """A row of :func:`versions_per_key` was the current one at the end of ``day``."""
    return (F.col("since") <= day) & (F.col("until").isNull() | (F.col("until") > day))


def upsert_latest(current: DataFrame, batch: DataFrame, key, order) -> DataFrame:
    """Whole-row replace, last write wins.

    ``batch`` rows are reduced to the latest per key by ``order``; current rows
    whose key appears in the batch are replaced.  Output has ``current``'s
    columns; ``order`` columns that ``current`` lacks are dropped.
    """
    key = _as_list(key)
    newest = latest_per_key(batch, key, order).select(*current.columns)
    kept = current.join(newest.select(*key), key, "left_anti")
    return kept.unionByName(newest)


def fold_changes(current: DataFrame | None, batch: DataFrame, key: str, order, columns: Sequence[str],
                 latest: bool = True) -> DataFrame:
    """Fold ``batch`` into a stored ledger and say what that changed, in one aggregation.

    The row with the largest ``order`` wins, or with the smallest unless ``latest``.  Returns one row per key: the
    ``order`` columns, the ledger's ``columns`` and ``change`` ('new', 'changed', or NULL if every column is as before).
    """
    rest = [c for c in columns if c != key and c not in order]
    rows = batch.select(key, *order, *rest, F.lit(False).alias("_stored"))
    if current is not None:
        rows = current.select(key, *order, *rest, F.lit(True).alias("_stored")).unionByName(rows)
    packed = F.struct(*order, *rest)
    shown = [c for c in columns if c != key]
    out = rows.groupBy(key).agg((F.max if latest else F.min)(packed).alias("_v"),
                                F.max(F.when(F.col("_stored"), F.struct(*shown))).alias("_old"))
    now = F.struct(*[F.col(f"_v.{c}").alias(c) for c in shown])
    return out.select(key, *[F.col(f"_v.{c}").alias(c) for c in [*order, *rest]], _change(now).alias("change"))


def _change(now: Column) -> Column:
    return F.when(F.col("_old").isNull(), F.lit("new")).when(~now.eqNullSafe(F.col("_old")), F.lit("changed"))


def mark_changes(previous: DataFrame | None, ledger: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``ledger`` with ``change`` against its previous state, as in :func:`fold_changes`."""
    shown = [c for c in columns if c != key]
    rows = ledger.select(key, F.struct(*shown).alias("_now"))
    old = F.lit(None).cast(rows.schema["_now"].dataType)
    rows = rows.withColumn("_old", old)
    if previous is not None:
        rows = rows.unionByName(previous.select(key, old.alias("_now"), F.struct(*shown).alias("_old")))
    both = rows.groupBy(key).agg(F.max("_now").alias("_now"), F.max("_old").alias("_old")).filter("_now is not null")
    return both.select(key, "_now.*", _change(F.col("_now")).alias("change"))


def insert_if_absent(current: DataFrame, batch: DataFrame, key, order) -> DataFrame:
    """First write wins: a batch row is added only when its key is new."""
    key = _as_list(key)
    first = earliest_per_key(batch, key, order).select(*current.columns)
    added = first.join(current.select(*key), key, "left_anti")
    return current.unionByName(added)
