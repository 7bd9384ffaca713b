"""Reading JSON text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][-+.0-9eE]*+)'
OPEN, CLOSE = "\ue000", "\ue001"  # private characters around the numbers of a line

def parse(col: Column | str, ddl: str) -> Column:
    """JSON text parsed once into a struct of the given DDL.

    Field names match case-sensitively; a missing path or JSON null gives
    NULL; a value of the wrong type gives NULL for that field only.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, ddl)


def object_fields(line: Column) -> Column:
    """The fields of a JSON object as a map of variants; NULL for any other line.

    The parser stops at the end of the first value.  Inside brackets, anything behind that is an error or a second value.
    """
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))), "$", "array<map<string,variant>>")
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def numbers_marked(line: Column) -> Column:
    """The line with every number as a marked string: a parsed number would forget how it was written."""
    marked = F.replace(F.regexp_replace(line, STRING_OR_NUMBER, f"$1{OPEN}$2{CLOSE}"), F.lit(OPEN + CLOSE), F.lit(""))
    return F.regexp_replace(marked, f"{OPEN}([^{CLOSE}]*){CLOSE}", f'"{OPEN}$1"')


def numbers_back(text: Column) -> Column:
    return F.regexp_replace(text, f'"?{OPEN}([-+.0-9eE]+)"?', "$1")
