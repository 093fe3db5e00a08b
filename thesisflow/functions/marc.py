"""Builders for catalog-record field structs (see ``thesisflow.schemas.FIELD``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NO_SUBS = "array<struct<code:string,value:string>>"
FIELD_TYPE = ("struct<tag:string,ind1:string,ind2:string,value:string,"
              "subfields:array<struct<code:string,value:string>>>")


def lit_or(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


# Subfields and control fields built from plain text only, kept by their
# text.  Column expressions are immutable, so one may appear in any number of
# records' rules; reusing them keeps building a profile's rules cheap.
_CONSTANT_PARTS: dict[tuple, Column] = {}


def _constant(key: tuple, build) -> Column:
    if key not in _CONSTANT_PARTS:
        _CONSTANT_PARTS[key] = build()
    return _CONSTANT_PARTS[key]


def sub(code: str, value) -> Column:
    """A subfield; a missing value is an empty text, as catalog files have no NULL."""
    def build():
        text = F.coalesce(lit_or(value).cast("string"), F.lit(""))
        return F.struct(F.lit(code).alias("code"), text.alias("value"))
    if isinstance(value, str):
        return _constant(("sub", code, value), build)
    return build()


def control(tag: str, value) -> Column:
    def build():
        return F.struct(F.lit(tag).alias("tag"), F.lit(None).cast("string").alias("ind1"),
                        F.lit(None).cast("string").alias("ind2"), lit_or(value).cast("string").alias("value"),
                        F.lit(None).cast(_NO_SUBS).alias("subfields"))
    if isinstance(value, str):
        return _constant(("control", tag, value), build)
    return build()


def data(tag: str, ind1, ind2, subs) -> Column:
    """A data field; ``subs`` is a list of subfield structs or an array column."""
    arr = subs if isinstance(subs, Column) else F.array(*subs)
    return F.struct(F.lit(tag).alias("tag"), lit_or(ind1).cast("string").alias("ind1"),
                    lit_or(ind2).cast("string").alias("ind2"), F.lit(None).cast("string").alias("value"),
                    arr.cast(_NO_SUBS).alias("subfields"))


def one(field: Column) -> Column:
    return F.array(field)


def optional(cond: Column, field: Column) -> Column:
    """``[field]`` when ``cond`` holds, else an empty array."""
    return F.when(cond, F.array(field)).otherwise(F.array().cast(f"array<{FIELD_TYPE}>"))


def fields(*parts: Column) -> Column:
    """Concatenate field arrays in order."""
    return F.concat(*[p.cast(f"array<{FIELD_TYPE}>") for p in parts])


def tagged(fields_col: Column, tag: str) -> Column:
    return F.filter(fields_col, lambda f: f["tag"] == tag)
