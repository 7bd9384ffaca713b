"""JSON Schema documents: resolving inherited parts, and checking JSON lines against a schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeforge.functions.json import OPEN, numbers_marked, object_fields

DATE_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$"


def resolve_schema(spec: Mapping, schemas: Mapping[str, Mapping] | None = None, name: str = "",
                   within: tuple[str, ...] = ()) -> dict:
    """``spec`` with the parts that it takes over through ``$ref`` and ``allOf`` merged in; its own entries win.

    ``schemas`` has documents by name: ``base.json`` refers to one, ``base.json#/definitions/money`` to a part of it and
    ``#/definitions/money`` to a part of the document ``name`` itself.  A reference to an unknown document stays as it is.
    """
    schemas = schemas or {}
    merged: dict = {}
    parts = []
    if "$ref" in spec:
        file, _, path = spec["$ref"].partition("#")
        file = file or name
        if file not in schemas:
            merged["$ref"] = spec["$ref"]
        elif (target := f"{file}#{path}") in within:
            raise ValueError(f"schema {target} refers to itself")
        else:
            part = schemas[file]
            for step in path.strip("/").split("/") if path.strip("/") else ():
                part = part[step]
            parts.append(resolve_schema(part, schemas, file, (*within, target)))
    parts += [resolve_schema(part, schemas, name, within) for part in spec.get("allOf", ())]
    own = {k: v for k, v in spec.items() if k not in ("$ref", "allOf")}
    if "properties" in own:
        own["properties"] = {n: resolve_schema(p, schemas, name, within) for n, p in own["properties"].items()}
    for part in [*parts, own]:
        properties = {**merged.get("properties", {}), **part.get("properties", {})}
        required = list(dict.fromkeys([*merged.get("required", ()), *part.get("required", ())]))
        merged.update(part)
        merged.update({k: v for k, v in (("properties", properties), ("required", required)) if v})
    return merged


def _broken_keyword(fields: Column, name: str, spec: Mapping, required: bool) -> Column:
    """The first of required, type, format and enum that a property breaks; NULL if it breaks none."""
    value = fields[name]
    text, kind = F.try_variant_get(value, "$", "string"), F.schema_of_variant(value)
    number = (kind == "STRING") & F.startswith(text, F.lit(OPEN))
    types = {
        "string": (kind == "STRING") & ~number, "number": number, "integer": number & text.rlike(f"^{OPEN}-?[0-9]+$"),
        "boolean": kind == "BOOLEAN", "array": kind.startswith("ARRAY"), "object": kind.startswith("OBJECT"), "null": kind == "VOID",
    }
    broken = F.when(~F.map_contains_key(fields, name), "required" if required else None)
    if "type" in spec:
        broken = broken.when(~types[spec["type"]], "type")
    if spec.get("format") == "date-time":
        real = text.rlike(DATE_TIME) & F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")).isNotNull()
        broken = broken.when((kind == "STRING") & ~number & ~real, "format")
    if "enum" in spec:
        broken = broken.when(~F.coalesce(text.isin([v for v in spec["enum"] if isinstance(v, str)]), F.lit(False)), "enum")
    return broken


def schema_breaches(line: Column, schema: Mapping) -> Column:
    """``array<struct<property, keyword>>``: what a line of JSON breaks of a resolved object schema.

    Types, date-times written like 2022-01-31T00:00:00Z, enums of strings and required properties are checked; further
    fields are free.  An integer has no fraction or exponent.  A line that is no JSON object breaks ``type`` and no property.
    """
    def entry(name: Column, keyword: Column) -> Column:
        return F.struct(name.cast("string").alias("property"), keyword.alias("keyword"))

    def check(fields: Column) -> Column:
        found = []
        for name, spec in schema.get("properties", {}).items():
            keyword = _broken_keyword(fields, name, spec, name in schema.get("required", ()))
            found.append(F.when(keyword.isNotNull(), entry(F.lit(name), keyword)))
        return F.when(fields.isNull(), F.array(entry(F.lit(None), F.lit("type")))).otherwise(F.array_compact(F.array(*found)))

    # a number's text tells an integer; lines that are no JSON stay out, as marks could mend a broken number
    fields = F.when(object_fields(line).isNotNull(), object_fields(numbers_marked(line)))
    return F.get(F.transform(F.array(fields), check), F.lit(0))
