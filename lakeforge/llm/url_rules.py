"""Allowing and blocking URLs by rules on host and path, with a sort-merge range join.

A rule names a host and the beginning of a path.  It fits the host and all its subdomains; of several that
fit, the longest decides.

Keys are the host's labels from last to first, then the path: what a rule covers on its own host is one interval
of keys.  Subdomains lie outside that interval if the rule names a path, so a URL has one key
for itself and one for each parent domain that is no longer than the longest rule's host.
Keys and interval ends are sorted together.  Intervals are nested or apart, so the open ones form a
stack: its height is a running sum of starts less ends, and its top the last start at that height.

The sorted keys are stored in ranges; heights and open rules of earlier ranges reach the later ones
through a table with a row per range and height.  Equal URLs are judged once.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.sources.tables import written


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, A-Z in lower case, and the path up to ``?`` or ``#``; else both empty."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("/"), path).cast("binary")


def _labels(host: Column) -> Column:
    return F.split(host, r"\.", -1)


def _innermost(keys: DataFrame) -> DataFrame:
    """``keys(key, step, rule, site)`` with ``step`` 1 at starts, -1 at ends and 0 at sites: each site's key and innermost rule."""
    ranged = written(keys.repartitionByRange("key", F.abs("step").desc(), "site").withColumn("part", F.spark_partition_id()), "url-keys")
    # at equal keys a start comes before the sites, as a rule covers its own key; no end equals another key
    in_part = Window.partitionBy("part").orderBy("key", F.abs("step").desc()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("part").agg(F.sum("step").alias("steps"))
              .select("part", F.coalesce(F.sum("steps").over(earlier), F.lit(0)).alias("before")))
    high = (ranged.withColumn("height", F.sum("step").over(in_part)).join(before, "part")
            .withColumn("height", F.col("height") + F.col("before")))
    opened = F.when(F.col("step") == 1, F.col("rule"))
    lasts = (high.groupBy("part", "height").agg(F.max_by(opened, F.when(F.col("step") == 1, F.col("key"))).alias("opened"))
             .select("part", "height", F.last("opened", ignorenulls=True).over(
                 Window.partitionBy("height").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("open_before")))
    same_height = Window.partitionBy("part", "height").orderBy("key", F.abs("step").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (high.withColumn("opened", F.last(opened, ignorenulls=True).over(same_height))
            .where("step = 0 and height > 0").join(lasts, ["part", "height"])
            .select("site", F.coalesce("opened", "open_before").alias("rule")))


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url)``.

    ``rules(host, path, verdict)``: ``rule`` is the host and path of the longest one that fits, by
    characters, and of equally long ones that with the longer host.  URLs that no rule fits have a null rule and the
    ``default`` verdict.  Null URLs and those without ``://`` have an empty host and path.  Rules with a null
    or empty host fit nothing; a null path counts as empty, and of equal rules a ``block`` wins.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    lower = F.translate("host", ascii_uppercase, ascii_lowercase)
    known = (rules.where("host <> '' and host not rlike '[/?#]'")
             .groupBy(lower.alias("host"), F.coalesce("path", F.lit("")).alias("path"))
             .agg(F.max_by("verdict", F.struct(F.col("verdict") == "block", "verdict")).alias("verdict")))
    longest = known.agg(F.max(F.size(_labels(F.col("host"))))).first()[0] or 0
    start = _key(_labels(F.col("host")), F.col("path"))
    found = F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                     F.concat("host", "path").alias("rule"), "verdict")
    site = F.struct("host", "path")
    ends = known.select(F.explode(F.array(F.struct(start.alias("key"), F.lit(1).alias("step")),
                                          F.struct(F.concat(start, F.unhex(F.lit("FF"))).alias("key"), F.lit(-1).alias("step")))).alias("end"),
                        found.alias("rule"))
    labels = _labels(F.col("host"))
    parents = F.filter(F.sequence(F.lit(1), F.lit(max(1, longest))), lambda n: n <= F.size(labels))
    sites = (urls.where("host <> ''").select("host", "path").distinct()
             .select(site.alias("site"), F.explode(F.transform(parents, lambda n: _key(F.slice(labels, -n, n), F.col("path")))).alias("key")))
    keys = ends.select("end.key", "end.step", "rule").unionByName(
        sites.select("key", F.lit(0).alias("step"), "site"), allowMissingColumns=True)
    best = _innermost(keys).groupBy("site").agg(F.max("rule").alias("best")).select("site.host", "site.path", "best.rule", "best.verdict")
    return (urls.join(best, ["host", "path"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
