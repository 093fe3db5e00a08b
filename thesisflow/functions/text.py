"""String expressions: XPath-style whitespace, ASCII case folding, splitting."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_space(c: Column | str) -> Column:
    """Collapse runs of XML whitespace to one space and trim both ends."""
    return F.trim(F.regexp_replace(col_or(c), r"[ \t\r\n]+", " "))


def fold_ascii(c: Column | str) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    return F.translate(col_or(c), _UPPER, _LOWER)


def blank(c: Column | str) -> Column:
    """A missing value reads as the empty string."""
    return F.coalesce(col_or(c), F.lit(""))


def empty_to_null(c: Column | str) -> Column:
    c = col_or(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def before(c: Column | str, sep: str) -> Column:
    """Text before the first ``sep``; empty when ``sep`` is absent."""
    c = col_or(c)
    pos = F.instr(c, sep)
    return F.when(pos > 0, F.substring_index(c, sep, 1)).otherwise(F.lit(""))


def after(c: Column | str, sep: str) -> Column:
    """Text after the first ``sep``; empty when ``sep`` is absent."""
    c = col_or(c)
    pos = F.instr(c, sep)
    return F.when(pos > 0, c.substr(pos + F.lit(len(sep)), F.lit(1 << 30))).otherwise(F.lit(""))


def feed_of_local_id(c: Column | str) -> Column:
    """The feed name of a local id: text between ``PQETD:`` and trailing digits."""
    return F.regexp_extract(col_or(c), r"^PQETD:(.*?)[0-9]*$", 1)


def trailing_digits(c: Column | str) -> Column:
    return F.regexp_extract(col_or(c), r"([0-9]*)$", 1)


def _strip_accents_udf():
    # Built inside a function so the UDF is shipped to executors by value and
    # does not need this package installed on them.
    def strip(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(v):
            if v is None:
                return None
            return "".join(ch for ch in ud.normalize("NFKD", v) if not ud.combining(ch))
        return values.map(one)
    return F.pandas_udf(strip, T.StringType())


strip_accents = _strip_accents_udf()
strip_accents.__doc__ = "Unicode NFKD with combining marks removed (Arrow-batched)."
