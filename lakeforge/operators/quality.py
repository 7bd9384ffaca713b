"""Row-level data-quality rules ("expectations").

A rule has a name, a SQL predicate and an action:

* ``warn``  - keep every row, only count violations;
* ``drop``  - keep rows that meet the rule;
* ``fail``  - abort the job if any row breaks it, before anything is written.

A predicate that evaluates to NULL counts as a violation.  Every rule is
evaluated on every row before anything is dropped, so for each rule
``passed + failed`` equals the input count, and a row that breaks two rules
is dropped once.  All rules of a dataset are evaluated once into one array of
broken rule names; the clean rows, the quarantined rows and the metrics are
all derived from that single column, so clean + quarantine is exactly the
input.  Metrics are one aggregate (partial per partition, then merged).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakeforge.sources.tables import written

ACTIONS = ("warn", "drop", "fail")
FAILED_RULES = "failed_rules"


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str = "warn"

    def __post_init__(self):
        if self.action not in ACTIONS:
            raise ValueError(f"unknown rule action {self.action!r}")

    def passed(self) -> Column:
        """True only when the predicate is true; NULL counts as a violation."""
        return F.coalesce(F.expr(self.predicate), F.lit(False))


class ExpectationFailed(RuntimeError):
    """Raised when a ``fail`` rule is broken by at least one row."""


def check_unique_names(rules: Sequence[Rule]) -> None:
    seen = set()
    for r in rules:
        if r.name in seen:
            raise ValueError(f"rule name {r.name!r} is defined twice")
        seen.add(r.name)


def broken_rules(rules: Sequence[Rule]) -> Column:
    """Array of the names of broken rules, in rule order (empty when clean)."""
    if not rules:
        return F.array().cast("array<string>")
    flagged = F.array(*[F.when(~r.passed(), F.lit(r.name)) for r in rules])
    return F.filter(flagged, lambda x: x.isNotNull())


def flag_rows(df: DataFrame, rules: Sequence[Rule],
              column: str = FAILED_RULES) -> DataFrame:
    """Adds the array of broken rule names to each row."""
    check_unique_names(rules)
    return df.withColumn(column, broken_rules(rules))


def _blocking(rules: Sequence[Rule], actions: Iterable[str]) -> list[str]:
    wanted = set(actions)
    return [r.name for r in rules if r.action in wanted]


def keeps(rules: Sequence[Rule], column: str = FAILED_RULES) -> Column:
    """True for a flagged row that meets every drop and fail rule."""
    blocking = _blocking(rules, ("drop", "fail"))
    if not blocking:
        return F.lit(True)
    names = F.array(*[F.lit(n) for n in blocking])
    return F.size(F.array_intersect(F.col(column), names)) == 0


METRICS_SCHEMA = "rule string, action string, passed_records long, failed_records long, output_records long"


def _counters(rules: Sequence[Rule], column: str) -> list[Column]:
    failed = [F.count_if(F.array_contains(F.col(column), r.name)).alias(f"f{i}") for i, r in enumerate(rules)]
    return [*failed, F.count(F.lit(1)).alias("n"), F.count_if(keeps(rules, column)).alias("out")]


def rule_metrics(flagged: DataFrame, rules: Sequence[Rule],
                 column: str = FAILED_RULES) -> DataFrame:
    """One row per rule: rule, action, passed_records, failed_records,
    output_records (rows meeting every drop and fail rule).

    A single aggregation over the flagged rows; its partial form runs per
    partition, so the result is a handful of counters however large the input.
    """
    rows = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                 (F.col("n") - F.col(f"f{i}")).alias("passed_records"),
                 F.col(f"f{i}").alias("failed_records"),
                 F.col("out").alias("output_records"))
        for i, r in enumerate(rules)])
    return flagged.agg(*_counters(rules, column)).select(F.inline(rows))


def stored_with_metrics(flagged: DataFrame, rules: Sequence[Rule], name: str,
                        column: str = FAILED_RULES) -> tuple[DataFrame, DataFrame]:
    """The flagged rows stored once, and their ``rule_metrics``, counted while they are written.

    Nothing is published yet: a caller can look at the metrics first and derive its tables from the stored rows.
    """
    seen = Observation()
    stored = written(flagged.observe(seen, *_counters(rules, column)), name)
    counts = seen.get
    rows = [(r.name, r.action, counts["n"] - counts[f"f{i}"], counts[f"f{i}"], counts["out"]) for i, r in enumerate(rules)]
    return stored, flagged.sparkSession.createDataFrame(rows, METRICS_SCHEMA)


def raise_on_failures(metrics: DataFrame, dataset: str = "dataset") -> None:
    """Fails the job when a ``fail`` rule has violations.

    ``metrics`` is the small per-rule table of ``rule_metrics``; only its
    handful of rows reach the driver.
    """
    broken = (metrics.where((F.col("action") == "fail") & (F.col("failed_records") > 0))
              .select("rule", "failed_records").collect())
    if broken:
        detail = ", ".join(f"{r['rule']} ({r['failed_records']} rows)" for r in broken)
        raise ExpectationFailed(f"{dataset}: fail rule broken: {detail}")


@dataclass
class QualityResult:
    """Outcome of applying rules to one dataset."""

    flagged: DataFrame
    clean: DataFrame
    quarantine: DataFrame
    metrics: DataFrame


def apply_rules(df: DataFrame, rules: Sequence[Rule],
                column: str = FAILED_RULES) -> QualityResult:
    """Evaluates all rules once and derives clean, quarantine and metrics.

    ``clean`` keeps the original columns of rows meeting every drop and fail
    rule; ``quarantine`` keeps rows breaking any rule (warn rules included),
    with the array of broken rule names.  Nothing is executed here.
    """
    flagged = flag_rows(df, rules, column)
    # The clean filter is the plain conjunction of the blocking predicates
    # (a NULL result drops the row, as the flags do), so Catalyst can push
    # its comparisons into the scan.
    clean = df.where(all_pass([r for r in rules if r.action in ("drop", "fail")]))
    quarantine = flagged.where(F.size(F.col(column)) > 0)
    return QualityResult(flagged, clean, quarantine, rule_metrics(flagged, rules, column))


def all_pass(rules: Sequence[Rule]) -> Column:
    """Filter condition true only when every rule's predicate is true."""
    cond = F.lit(True)
    for r in rules:
        cond = cond & F.expr(r.predicate)
    return cond


def expect_drop(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows meeting every drop rule (warn rules only count)."""
    drops = [r for r in rules if r.action == "drop"]
    return df.where(all_pass(drops)) if drops else df


def expect_fail(df: DataFrame, rules: Sequence[Rule], dataset: str = "dataset") -> DataFrame:
    """Returns ``df`` after proving no row breaks a fail rule; raises otherwise."""
    fails = [r for r in rules if r.action == "fail"]
    if fails:
        raise_on_failures(rule_metrics(flag_rows(df, fails), fails), dataset)
    return df


def rules_from_table(rule_table: DataFrame, tag: str, action: str = "drop") -> list[Rule]:
    """Rules carrying ``tag`` from a small (name, constraint, tag) table.

    Header names and values are trimmed (rule files often pad them), and a
    repeated rule name is an error rather than a silent replacement.  The
    rule table is configuration: a few rows, collected to the driver.
    """
    renamed = rule_table.toDF(*[c.strip() for c in rule_table.columns])
    rows = (renamed.select(F.trim("name").alias("name"),
                           F.trim("constraint").alias("constraint"),
                           F.trim("tag").alias("tag"))
            .collect())
    names = [r["name"] for r in rows]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"rule table defines {dupes} more than once")
    return [Rule(r["name"], r["constraint"], action) for r in rows if r["tag"] == tag]
