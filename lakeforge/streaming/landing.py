"""Landing JSON-lines files with a fixed or widening schema.

Landing files are read as ordinary text lines, so a large file is split
over many tasks like any other input.  Each line gets its 1-based number in
its file from the position of its read split (``_metadata.file_block_start``)
and its position inside that split: per micro-batch, one small summary row
per (file, split) gives the lines before each split.  No file is ever held
in one row or one task.  Every line is parsed once into a VARIANT:

* a declared column takes the field of the same name (case-sensitive) only
  when the JSON value fits the declared type - an integer for bigint, any
  number for double, a string for string; JSON null gives NULL;
* ``_rescued_data`` keeps what does not fit: undeclared fields and misfit
  values as a JSON object, numbers written as they were (``5.0``, ``1e2``), or the line itself when it
  is no JSON object; it is NULL for a clean line.  No input value is lost.

In the widening mode every field name seen so far becomes a column (text),
the list of extra fields is saved beside the checkpoint and grows between
runs, and the table is read back with ``mergeSchema`` so older files show
NULL for newer columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeforge.functions.json import numbers_back, numbers_marked, object_fields
from lakeforge.streaming.ingest import file_stream, load_schema, run_available_now, save_schema

RESCUED = "_rescued_data"
FIELD = "field"  # metadata of an extra column: the JSON field that it holds

# JSON types that a declared type holds.
_FITS = {
    "bigint": ("BIGINT",),
    "double": ("BIGINT", "DOUBLE", "FLOAT", "DECIMAL"),
    "string": ("STRING",),
    "boolean": ("BOOLEAN",),
}


def split_lines(files: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per line of each whole-file row: ``line_no`` (1-based) and ``line``.

    A trailing newline does not make an extra empty line.
    """
    body = F.regexp_replace(F.col(text_col), r"\n$", "")
    return (files.select("*", F.posexplode(F.split(body, "\n")).alias("_pos", "line"))
                 .withColumn("line_no", (F.col("_pos") + 1).cast("long"))
                 .drop("_pos", text_col))


def _left_over(line: Column, stored: Column) -> Column:
    """The JSON text of the fields of ``line`` that are not among ``stored``."""
    fields = F.map_filter(object_fields(numbers_marked(line)), lambda name, _: ~F.array_contains(stored, name))
    return numbers_back(F.to_json(fields))


def _text_of(line: Column, value: Column, name: str) -> Column:
    """A field as text: a string itself, anything else as it was written."""
    written = F.try_variant_get(object_fields(numbers_marked(line))[name], "$", "string")
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return F.when(kind.isin("STRING", "VOID"), F.try_variant_get(value, "$", "string")).otherwise(numbers_back(written))


def _fits(value: Column, dtype: str) -> Column:
    """Whether a field is missing, null or of a JSON type that ``dtype`` holds."""
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return F.substring_index(kind, "(", 1).isin("VOID", *_FITS[dtype])


def parse_declared(lines: DataFrame, declared: Sequence[tuple[str, str]],
                   extra_fields: Mapping[str, str] | None = None, line_col: str = "line") -> DataFrame:
    """Typed declared columns, a text column per extra field and ``_rescued_data`` per line.

    ``extra_fields`` gives the column of each extra field.
    """
    extra_fields = extra_fields or {}
    parsed = lines.withColumn("_fields", object_fields(F.col(line_col)))
    fields = F.col("_fields")
    fits = {n: _fits(fields[n], t) for n, t in declared}
    cols = [F.when(fits[n], F.try_variant_get(fields[n], "$", t)).alias(n) for n, t in declared]
    cols += [_text_of(F.col(line_col), fields[n], n).alias(column) for n, column in extra_fields.items()]
    stored = F.array_compact(F.array(*[F.when(fits[n], F.lit(n)) for n, _ in declared], *map(F.lit, extra_fields)))
    rescued = F.when(fields.isNull(), F.col(line_col)).when(
        F.size(F.array_except(F.map_keys(fields), stored)) > 0, _left_over(F.col(line_col), stored))
    others = [c for c in lines.columns if c != line_col]
    return parsed.select(*cols, rescued.alias(RESCUED), *others)


def landing_stream(spark: SparkSession, source: str, named_folders: bool = False) -> DataFrame:
    """Line stream over a folder of landing files, each row with its file and the start of its read split.

    A file goes by its path, or with ``named_folders`` by the name in its ``file_name=<name>`` folder.
    """
    schema = "value string, file_name string" if named_folders else "value string"
    name = "file_name" if named_folders else "_metadata.file_path"
    # only a newline ends a line: by default a carriage return inside one would too
    return file_stream(spark, source, "text", schema, {"lineSep": "\n"}).select(
        F.col("value").alias("line"), F.col(name).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"))


def number_lines(spark: SparkSession, batch: DataFrame, staging: str) -> DataFrame:
    """Adds ``line_no`` (1-based within each file) to a micro-batch of lines.

    Directly over the batch's file scan, an id increasing with each row's
    position in its read task is attached, and the batch is written to
    ``staging`` so those positions are fixed (a re-evaluation could place
    rows differently).  Lines before each split are summed per file over the
    (file, split) summary, and each line adds its offset inside its split.
    """
    batch.withColumn("_pos", F.monotonically_increasing_id()) \
        .write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    splits = staged.groupBy("file_name", "_split").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (staged.join(splits, ["file_name", "_split"])
                  .withColumn("line_no",
                              (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long"))
                  .drop("_split", "_pos", "_first", "_n", "_before"))


def ingest_landing(spark: SparkSession, source: str, target: str, checkpoint: str,
                   declared: Sequence[tuple[str, str]], named_folders: bool = False) -> DataFrame:
    """Fixed-schema ingest with a rescue column; returns the raw table.

    Each micro-batch is appended as its own folder (overwritten if the batch
    is replayed), so the raw table only grows.
    """
    out_cols = [n for n, _ in declared] + [RESCUED, "source_file", "line_no"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(spark, batch, f"{checkpoint}/_staging/batch={batch_id}")
        parsed = parse_declared(numbered.withColumnRenamed("file_name", "source_file"), declared)
        parsed.select(*out_cols).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    run_available_now(landing_stream(spark, source, named_folders), target, checkpoint, batch_fn=write_batch)
    return spark.read.parquet(target).drop("batch").select(*out_cols)


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def ingest_landing_widening(spark: SparkSession, source: str, target: str, checkpoint: str,
                            declared: Sequence[tuple[str, str]], named_folders: bool = False,
                            max_fields: int = 2000) -> DataFrame:
    """Ingest that adds a text column for every new top-level field it meets.

    The field names of each micro-batch join the saved list of extra fields, and the batch is written
    with every known extra column.  A field whose name differs from a column's only in case gets a column with
    a number behind its name: ``Id`` beside ``id`` is ``Id_2``.  More than ``max_fields`` names in a batch mean
    that names carry data, which no table can be wide enough for: the run fails and stores nothing of it.
    """
    names = [n for n, _ in declared]
    tail = [RESCUED, "source_file", "line_no"]
    location = f"{checkpoint}/_fields"

    def saved_extras() -> dict[str, str]:
        saved = load_schema(spark, location)
        return {f.metadata.get(FIELD, f.name): f.name for f in saved.fields} if saved else {}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        extras = saved_extras()
        seen = (batch.select(F.explode(F.map_keys(object_fields(F.col("line")))).alias("name"))
                     .distinct().limit(max_fields + 1).collect())
        if len(seen) > max_fields:
            raise ValueError(f"landing lines have more than {max_fields} different field names")
        taken = {n.lower() for n in (*names, *extras.values(), *tail, "batch")}
        for name in sorted({r["name"] for r in seen} - {*names, *extras}):
            column, n = name, 2
            while column.lower() in taken:
                column, n = f"{name}_{n}", n + 1
            extras[name] = column
            taken.add(column.lower())
        save_schema(spark, StructType([StructField(c, StringType(), True, {FIELD: f}) for f, c in extras.items()]), location)
        numbered = number_lines(spark, batch, f"{checkpoint}/_staging/batch={batch_id}")
        parsed = parse_declared(numbered.withColumnRenamed("file_name", "source_file"), declared, extras)
        # One folder per batch id, overwritten: a replayed batch rewrites itself.
        (parsed.select(*names, *map(_column, extras.values()), *tail)
               .write.mode("overwrite").parquet(f"{target}/batch={batch_id}"))

    run_available_now(landing_stream(spark, source, named_folders), target, checkpoint, batch_fn=write_batch)
    extras = saved_extras().values()
    table = spark.read.option("mergeSchema", "true").parquet(target)
    return table.select(*names, *map(_column, extras), *tail)
