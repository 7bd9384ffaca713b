import json
import re

from pyspark.sql import functions as F

from lakeforge.session import fresh_path
from lakeforge.streaming.landing import RESCUED, ingest_landing_widening, parse_declared, split_lines

DECLARED = (("id", "string"), ("n", "bigint"), ("x", "double"))


def test_rescue_keeps_every_value(spark):
    # made-up landing lines: a clean one, an unknown field, a wrongly typed
    # value, a number in a text column, a truncated line, JSON that is no object, names that differ in case
    lines = [
        '{"id":"a","n":1,"x":2.5}',
        '{"id":"b","n":2,"x":1,"extra":"E"}',
        '{"id":"c","n":"three","x":"n/a"}',
        '{"id":5,"n":null}',
        '{"id":"d","n":',
        '5',
        '[1, 2]',
        '{"id":"e","Id":7,"n":1.5}',
        '{"id":"f","n":5.0,"x":1e2,"more":[1.50,"2.0",{"a":-1E+3}],"big":12345678901234567890123.10,"say":"\\"1.0\\" é"}',
        '{"id":"g"} {"id":"h"}',
    ]
    text = "\n".join(lines) + "\n"
    files = spark.createDataFrame([(text, "f1")], "value string, file_name string")
    out = {r["line_no"]: r for r in parse_declared(split_lines(files), DECLARED).collect()}
    assert len(out) == 10
    assert out[1][RESCUED] is None and out[1]["x"] == 2.5
    assert json.loads(out[2][RESCUED]) == {"extra": "E"} and out[2]["x"] == 1.0
    assert out[3]["n"] is None and out[3]["x"] is None
    assert json.loads(out[3][RESCUED]) == {"n": "three", "x": "n/a"}
    assert out[4]["id"] is None and json.loads(out[4][RESCUED]) == {"id": 5}
    assert out[4]["n"] is None
    for at in (5, 6, 7):
        assert out[at]["id"] is None and out[at][RESCUED] == lines[at - 1]
    assert out[8]["id"] == "e" and json.loads(out[8][RESCUED]) == {"Id": 7, "n": 1.5}
    assert out[9]["x"] == 100.0
    assert sorted(re.findall(r'"[a-z]+":(?:\[.*\]|"(?:[^"\\]|\\.)*"|[^,}]+)', out[9][RESCUED])) == [
        '"big":12345678901234567890123.10', '"more":[1.50,"2.0",{"a":-1E+3}]', '"n":5.0', '"say":"\\"1.0\\" é"']
    assert out[10]["id"] is None and out[10][RESCUED] == lines[9]


def test_widening_reads_new_fields(spark):
    lines = '{"id":"a","n":1}\n{"id":"b","n":2,"grade":"B"}\n'
    files = spark.createDataFrame([(lines, "f1")], "value string, file_name string")
    out = parse_declared(split_lines(files), DECLARED, {"grade": "grade"})
    rows = {r["id"]: r for r in out.collect()}
    assert rows["a"]["grade"] is None and rows["b"]["grade"] == "B"
    assert rows["b"][RESCUED] is None


def test_ordinary_folder_with_clashing_names(spark):
    # made-up lines; the second run brings a new field, and one that differs from "id" only in case
    root = fresh_path(spark, "plain-landing")
    runs = [['{"id":"a",\r"n":1}', '{"id":"b"}'], ['{"id":"c","Id":5.0,"a b.c":"x"}'], ['{"ID":"d","Id":"D"}']]
    for lines in runs:
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").text(f"{root}/in")
        out = ingest_landing_widening(spark, f"{root}/in", f"{root}/out", f"{root}/ck", DECLARED)
    rows = {r["id"]: r for r in out.collect()}
    assert set(rows) == {"a", "b", "c", None} and [rows["a"]["line_no"], rows["b"]["line_no"], rows["c"]["line_no"]] == [1, 2, 1]
    assert rows["c"]["a b.c"] == "x" and rows["a"]["a b.c"] is None
    assert all(r[RESCUED] is None for r in rows.values())
    assert rows["c"]["Id_2"] == "5.0" and rows[None]["Id_2"] == "D" and rows[None]["ID_3"] == "d"
    assert rows["a"]["source_file"] == rows["b"]["source_file"] != rows["c"]["source_file"]
