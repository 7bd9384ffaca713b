"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flatten_bracket_list(col: Column) -> Column:
    """``[a, b],[c, d]`` becomes ``a - b/c - d``.

    In order: ``],[`` becomes ``/``, every ``[`` and ``]`` is removed and
    ``, `` becomes `` - ``.  ``[]`` and ``''`` give ``''``; NULL stays NULL.
    """
    s = F.replace(col, F.lit("],["), F.lit("/"))
    s = F.replace(s, F.lit("["), F.lit(""))
    s = F.replace(s, F.lit("]"), F.lit(""))
    return F.replace(s, F.lit(", "), F.lit(" - "))


def strip_brackets(col: Column) -> Column:
    """Every ``[`` and ``]`` removed."""
    return F.replace(F.replace(col, F.lit("["), F.lit("")), F.lit("]"), F.lit(""))


def identifier_safe(col: Column) -> Column:
    """Text usable as a table name: runs of other characters become ``_``."""
    return F.lower(F.regexp_replace(col, r"[^A-Za-z0-9_]+", "_"))


def concat_nullable(*cols: Column, sep: str = "") -> Column:
    """Concatenation where NULL parts count as empty text."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
