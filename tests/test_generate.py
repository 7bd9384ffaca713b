import pytest
from pyspark.sql import functions as F

from lakeforge.functions.json_schema import resolve_schema
from lakeforge.operators.generate import (OPERATION_WEIGHTS, customer_changes, records_from_schema,
                                          transaction_changes)
from lakeforge.operators.cdc import ChangeSpec, accepted_changes, scd1

SCHEMA = {
    "type": "object",
    "properties": {
        "id": {"type": "string"},
        "date": {"type": "string", "format": "date-time"},
        "level": {"type": "integer", "minimum": 1, "maximum": 3},
        "rate": {"type": "number"},
        "kind": {"type": "string", "enum": ["a", "b", "c"]},
        "flag": {"type": "boolean"},
        "dates": {"type": "array", "minItems": 1, "maxItems": 2,
                  "items": {"type": "string", "format": "date-time"}},
        "merged": {"allOf": [{"type": "integer"}, {"minimum": 5, "maximum": 6}]},
        "external": {"$ref": "elsewhere.json#/thing"},
    },
}


def test_records_follow_the_schema(spark):
    first = records_from_schema(spark, SCHEMA, 500, first_id=1000, seed=3)
    second = records_from_schema(spark, SCHEMA, 500, first_id=1500, seed=4)
    rows = first.unionByName(second)
    assert rows.count() == 1000 and rows.select("id").distinct().count() == 1000
    assert "external" not in rows.columns
    stats = rows.agg(F.min("level"), F.max("level"), F.min("merged"), F.max("merged"),
                     F.min("rate"), F.max("rate")).first()
    assert (stats[0], stats[1]) == (1, 3) and (stats[2], stats[3]) == (5, 6)
    assert 0.0 <= stats[4] and stats[5] <= 4.99
    assert rows.where(~F.col("kind").isin("a", "b", "c")).count() == 0
    iso = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
    assert rows.where(~F.col("date").rlike(iso)).count() == 0
    assert rows.where((F.size("dates") < 1) | (F.size("dates") > 2)).count() == 0
    again = records_from_schema(spark, SCHEMA, 500, first_id=1000, seed=3).drop("date")
    assert again.exceptAll(first.drop("date")).count() == 0


def test_inherited_properties_and_long_arrays(spark):
    schemas = {"base.json": {"required": ["kind"], "properties": {"kind": {"enum": ["x"]}, "n": {"$ref": "#/definitions/few"}},
                             "definitions": {"few": {"type": "integer", "minimum": 1, "maximum": 2}}}}
    schema = {"allOf": [{"$ref": "base.json"}], "properties": {
        "many": {"type": "array", "minItems": 40, "items": {"type": "array", "minItems": 2, "items": {"type": "integer"}}}}}
    rows = records_from_schema(spark, schema, 50, schemas=schemas).collect()
    assert all(r["kind"] == "x" and r["n"] in (1, 2) and len(r["many"]) == 40 and all(2 <= len(x) <= 3 for x in r["many"]) for r in rows)
    assert len({x for r in rows for item in r["many"] for x in item}) > 1000
    resolved = resolve_schema(schema, schemas)
    assert resolved["required"] == ["kind"] and set(resolved["properties"]) == {"kind", "n", "many"}
    assert resolve_schema({"allOf": [{"type": "integer"}, {"minimum": 2}]}) == {"type": "integer", "minimum": 2}
    with pytest.raises(ValueError):
        resolve_schema({"$ref": "a"}, {"a": {"allOf": [{"$ref": "a"}]}})


def test_change_feeds(spark):
    customers = customer_changes(spark, 20_000, 500, seed=5)
    ops = {r["operation"]: r["count"] for r in customers.groupBy("operation").count().collect()}
    total = sum(OPERATION_WEIGHTS.values())
    for op, w in OPERATION_WEIGHTS.items():
        assert abs(ops.get(op, 0) / 20_000 - w / total) < 0.02
    assert customers.select("id").distinct().count() <= 500
    spec = ChangeSpec(key="id", payload=("firstname", "lastname", "email", "address"))
    assert scd1(accepted_changes(customers, spec), spec).count() > 0
    tx = transaction_changes(spark, customers, 2_000)
    assert tx.count() == 2_000 and tx.where("customer_id IS NULL").count() == 0
