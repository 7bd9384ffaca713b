"""Distributed generation of synthetic change feeds and schema-shaped records.

Every value is a pure function of (seed, row id, column name) computed with
built-in hash expressions over ``spark.range``, so generation runs in every
executor without Python per row, reruns reproduce the same rows, and any
partitioning gives the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.json_schema import resolve_schema
from lakeforge.operators.joins import positional_join

DAY_SECONDS = 86_400


def uniform(seed: int, salt: str | Column, id_col: str = "id") -> Column:
    """A uniform double in [0, 1) from (seed, salt, id)."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), F.col(id_col))
    return h.bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def pick(values: Sequence, seed: int, salt: str | Column, id_col: str = "id") -> Column:
    """One element of ``values``, uniformly."""
    arr = F.array(*[F.lit(v) for v in values])
    idx = (F.floor(uniform(seed, salt, id_col) * len(values)) + 1).cast("int")
    return F.element_at(arr, idx)


def weighted(choices: Mapping[str | None, float], seed: int, salt: str,
             id_col: str = "id") -> Column:
    """One key of ``choices`` with probability proportional to its weight."""
    total = float(sum(choices.values()))
    u = uniform(seed, salt, id_col) * total
    items = list(choices.items())
    out = None
    upper = 0.0
    for value, w in items[:-1]:
        upper += w
        cond = u < F.lit(upper)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    last = F.lit(items[-1][0]).cast("string")
    return last if out is None else out.otherwise(last)


def integer_between(lo: int, hi: int, seed: int, salt: str | Column, id_col: str = "id") -> Column:
    """A uniform integer in [lo, hi], both ends included."""
    return (F.lit(lo) + F.floor(uniform(seed, salt, id_col) * (hi - lo + 1))).cast("long")


def timestamp_between(start: str, end: str, seed: int, salt: str, id_col: str = "id") -> Column:
    lo = F.unix_seconds(F.lit(start).cast("timestamp"))
    hi = F.unix_seconds(F.lit(end).cast("timestamp"))
    return F.timestamp_seconds(lo + F.floor(uniform(seed, salt, id_col) * (hi - lo)))


# Operation weights of generated change feeds (None stands for a missing operation).
OPERATION_WEIGHTS = {"APPEND": 0.5, "DELETE": 0.1, "UPDATE": 0.3, None: 0.01}
# Syllables the generated names and streets are built from.
SYLLABLES = ("ka", "lo", "mi", "ren", "tha", "vel", "dor", "sa", "quin", "bri", "ost", "zan")
CHANGE_TIME_FORMAT = "MM-dd-yyyy HH:mm:ss"


def _word(seed: int, salt: str | Column, parts: int = 2) -> Column:
    return F.initcap(F.concat(*[pick(SYLLABLES, seed, F.concat(F.lit(salt), F.lit(str(i)))) for i in range(parts)]))


def customer_changes(spark: SparkSession, rows: int, customers: int, seed: int = 1,
                     start: str = "2021-11-15 00:00:00", end: str = "2022-02-15 00:00:00") -> DataFrame:
    """A customer change feed: ``rows`` changes over ``customers`` keys.

    Keys repeat (each customer changes several times); operations follow
    ``OPERATION_WEIGHTS``; ``operation_date`` is text in ``MM-dd-yyyy HH:mm:ss``.
    """
    base = spark.range(rows)
    key = F.floor(uniform(seed, "key") * customers).cast("long")
    first, last = _word(seed, "first"), _word(seed, "last")
    return base.select(
        F.concat(F.lit("cust-"), F.lpad(key.cast("string"), 10, "0")).alias("id"),
        first.alias("firstname"), last.alias("lastname"),
        F.lower(F.concat(first, F.lit("."), last, F.lit("@example.com"))).alias("email"),
        F.concat(integer_between(1, 9999, seed, "num").cast("string"), F.lit(" "),
                 _word(seed, "street", 3), F.lit(" Street\n"), _word(seed, "city")).alias("address"),
        weighted(OPERATION_WEIGHTS, seed, "op").alias("operation"),
        F.date_format(timestamp_between(start, end, seed, "when"), CHANGE_TIME_FORMAT)
        .alias("operation_date"))


def transaction_changes(spark: SparkSession, customers_df: DataFrame, rows: int, seed: int = 2,
                        start: str = "2021-11-15 00:00:00",
                        end: str = "2022-02-15 00:00:00") -> DataFrame:
    """A transaction change feed whose n-th row belongs to the n-th customer change.

    The pairing is positional over an explicit order (a dense index on both
    sides), so it does not depend on how either side is partitioned.
    """
    tx = spark.range(rows).select(
        F.col("id").alias("tx_n"),
        F.concat(F.lit("tx-"), F.col("id").cast("string")).alias("id"),
        F.date_format(timestamp_between(start, end, seed, "txday"), CHANGE_TIME_FORMAT)
        .alias("transaction_date"),
        F.round(uniform(seed, "amount") * 1000, 2).alias("amount"),
        F.floor(uniform(seed, "items") * 10 + 1).cast("double").alias("item_count"),
        weighted(OPERATION_WEIGHTS, seed, "op").alias("operation"),
        F.date_format(timestamp_between(start, end, seed, "when"), CHANGE_TIME_FORMAT)
        .alias("operation_date"))
    owners = customers_df.select(F.col("id").alias("customer_id"))
    return positional_join(tx, owners, ["tx_n"], ["customer_id"]).drop("tx_n")


# --- Records shaped by a JSON Schema ---------------------------------------------

def _time_text(seed: int, name: str | Column) -> Column:
    """An ISO ``yyyy-MM-ddTHH:mm:ssZ`` time from ten years back to thirty ahead."""
    now = F.unix_seconds(F.current_timestamp())
    lo, span = now - 10 * 365 * DAY_SECONDS, 40 * 365 * DAY_SECONDS
    ts = F.timestamp_seconds(lo + F.floor(uniform(seed, name) * span))
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def property_column(name: str | Column, spec: Mapping, seed: int, most_items: int = 3,
                    default_bounds: tuple[int, int] = (-10_000, 99_999)) -> Column | None:
    """The generator expression of one JSON Schema property, or None if the
    property has no usable type (e.g. an unresolved external reference)."""
    kind = spec.get("type")
    if "enum" in spec:
        return pick(list(spec["enum"]), seed, name)
    if kind == "integer":
        lo = spec.get("minimum", default_bounds[0])
        hi = spec.get("maximum", max(default_bounds[1], lo))
        return integer_between(int(lo), int(hi), seed, name)
    if kind == "number":
        lo = float(spec.get("minimum", 0.0))
        hi = float(spec.get("maximum", 4.99))
        return F.round(F.lit(lo) + uniform(seed, name) * (hi - lo), 2)
    if kind == "boolean":
        return uniform(seed, name) < 0.5
    if kind == "string" and spec.get("format") == "date-time":
        return _time_text(seed, name)
    if kind == "string":
        return _word(seed, name, 3)
    if kind == "array":
        lo = int(spec.get("minItems", 0))
        hi = int(spec.get("maxItems", max(lo, most_items)))
        count = integer_between(lo, hi, seed, F.concat(F.lit(name), F.lit("_n"))).cast("int")
        if property_column(name, spec.get("items", {}), seed, most_items) is None:
            return None
        places = F.slice(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), F.lit(1), count)
        return F.transform(places, lambda i: property_column(
            F.concat(F.lit(name), F.lit("_"), i.cast("string")), spec.get("items", {}), seed, most_items))
    return None


def records_from_schema(spark: SparkSession, schema: Mapping, rows: int, first_id: int = 0,
                        seed: int = 1, now_fields: Sequence[str] = ("date",),
                        schemas: Mapping[str, Mapping] | None = None, most_items: int = 3) -> DataFrame:
    """``rows`` records following a JSON Schema object's properties.

    Enums pick uniformly; integers respect ``minimum``/``maximum`` (both
    inclusive); numbers are two-decimal values; date-time strings are ISO
    text; arrays hold ``minItems``..``maxItems`` items, without ``maxItems`` up to ``most_items`` or ``minItems``.
    Properties inherited through ``$ref`` and ``allOf`` come from ``schemas``, documents by name.  ``id`` continues from
    ``first_id`` so consecutive batches never reuse an id; ``now_fields`` get
    the generation time.
    """
    base = spark.range(first_id, first_id + rows)
    cols = []
    for name, spec in resolve_schema(schema, schemas).get("properties", {}).items():
        if name == "id":
            cols.append(F.col("id").cast("string").alias("id"))
            continue
        if name in now_fields:
            cols.append(F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                      "yyyy-MM-dd'T'HH:mm:ss'Z'").alias(name))
            continue
        expr = property_column(name, spec, seed, most_items)
        if expr is not None:
            cols.append(expr.alias(name))
    return base.select(*cols)
