"""Quality rules kept as data: a (name, constraint, tag) table selects rules by tag.

Rule files are CSV; their headers and values may be padded and are trimmed,
and a rule name defined twice fails the job rather than silently replacing
the first definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.quality import expect_drop, rules_from_table
from lakeforge.sources.files import scan_csv

MARKET_COLUMNS = ("c_custkey", "c_name", "c_nationkey", "c_acctbal")


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv(spark, path)


def apply_tagged_rules(df: DataFrame, rule_table: DataFrame, tag: str) -> DataFrame:
    """Rows of ``df`` meeting every rule tagged ``tag`` (NULL is a violation)."""
    return expect_drop(df, rules_from_table(rule_table, tag, "drop"))


def rule_driven_quality(raw: DataFrame, rule_table: DataFrame,
                        segment: str = "BUILDING") -> DataFrame:
    """Validity rules on raw rows, a segment filter and projection, then
    maintenance rules on the result."""
    valid = apply_tagged_rules(raw, rule_table, "validity")
    shaped = valid.where(F.col("c_mktsegment") == segment).select(*MARKET_COLUMNS)
    return apply_tagged_rules(shaped, rule_table, "maintained")
