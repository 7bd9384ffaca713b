"""Clickstream job: page-pair counts typed and checked, then the top referrers of a page.

Raw rows carry (curr_title, prev_title, n) with the count as text.  The
prepared table types and renames them; a NULL current page only warns, a
non-positive or unparseable count fails the job before anything is written.
The top table keeps the k referrers sending most clicks to one page (no
summing across rows; ties by ascending referrer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.quality import Rule, apply_rules, raise_on_failures
from lakeforge.sources.files import materialize_table

PREPARED_RULES = (
    Rule("valid_current_page", "current_page_title IS NOT NULL", "warn"),
    Rule("valid_count", "click_count > 0", "fail"),
)


def prepare(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("curr_title").alias("current_page_title"),
                      F.expr("try_cast(n AS INT)").alias("click_count"),
                      F.col("prev_title").alias("previous_page_title"))


def top_referrers(prepared: DataFrame, page: str, k: int = 10) -> DataFrame:
    return (prepared.where(F.col("current_page_title") == page)
            .select(F.col("previous_page_title").alias("referrer"), "click_count")
            .orderBy(F.col("click_count").desc(), F.col("referrer").asc())
            .limit(k))


def run(spark: SparkSession, raw: DataFrame, root: str, page: str, k: int = 10,
        prefix: str = "clickstream") -> DataFrame:
    """Materialises the raw, prepared and top tables under ``root``; returns the top table."""
    raw_t = materialize_table(spark, raw, f"{prefix}_raw", f"{root}/raw",
                              comment="Raw page-pair counts")
    prepared = prepare(raw_t)
    checked = apply_rules(prepared, PREPARED_RULES)
    raise_on_failures(checked.metrics, f"{prefix}_prepared")
    prepared_t = materialize_table(spark, prepared, f"{prefix}_prepared", f"{root}/prepared",
                                   comment="Typed page-pair counts")
    return materialize_table(spark, top_referrers(prepared_t, page, k), f"{prefix}_top",
                             f"{root}/top", comment=f"Top referrers of {page}")
