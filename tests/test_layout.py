import glob

from pyspark.sql import functions as F

from lakeforge.session import fresh_path
from lakeforge.sources.layout import cluster_rewrite, compact_rewrite


def _files(path):
    return glob.glob(f"{path}/*.parquet")


def test_compaction_keeps_rows_and_cuts_files(spark):
    rows = spark.range(20_000).select("id", (F.col("id") % 7).alias("g"),
                                      F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id"))
                                      .alias("maybe"))
    small = fresh_path(spark, "small-files")
    rows.union(rows.limit(50)).repartition(60).write.parquet(small)
    assert len(_files(small)) == 60
    out = fresh_path(spark, "compacted")
    compact_rewrite(spark.read.parquet(small), out, max_records_per_file=50_000)
    assert len(_files(out)) < 10
    assert spark.read.parquet(out).exceptAll(spark.read.parquet(small)).count() == 0
    assert spark.read.parquet(small).exceptAll(spark.read.parquet(out)).count() == 0


def test_numeric_clustering_narrows_file_ranges(spark):
    rows = spark.range(40_000).select(
        (F.xxhash64("id") % 1000).alias("a"), (F.xxhash64("id", F.lit(1)) % 1000).alias("b"))
    out = fresh_path(spark, "clustered")
    cluster_rewrite(rows, out, ["a", "b"], files=16)
    back = spark.read.parquet(out)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    spans = back.groupBy(F.input_file_name()).agg(
        (F.max("a") - F.min("a")).alias("sa"), (F.max("b") - F.min("b")).alias("sb"))
    avg = spans.agg(F.avg("sa"), F.avg("sb")).first()
    assert avg[0] < 0.75 * 1998 and avg[1] < 0.75 * 1998


def test_text_clusters_behind_a_common_prefix_and_a_frequent_value_spreads(spark):
    number = F.pmod(F.xxhash64("id"), F.lit(1000))
    rows = spark.range(40_000).select(
        "id", F.format_string("warehouse/region/shelf-%05d", number).alias("code"),
        F.when(F.col("id") % 4 == 0, "hot").otherwise(F.concat(F.lit("value-"), F.col("id") % 700)).alias("tag"),
        F.when(F.col("id") % 3 > 0, F.timestamp_seconds(F.col("id") * 60)).alias("at"))
    out = fresh_path(spark, "clustered-text")
    cluster_rewrite(rows, out, ["code", "tag"], files=16, sample_rows=5_000)
    back = spark.read.parquet(out)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    files = back.groupBy(F.input_file_name()).agg(
        F.count("*").alias("n"), F.countDistinct("code").alias("codes"), F.count_if(F.col("tag") == "hot").alias("hot")).collect()
    assert max(f["n"] for f in files) < 2 * 40_000 / 16
    assert sum(f["codes"] for f in files) / len(files) < 500
    assert 2 <= sum(f["hot"] > 0 for f in files) < len(files)
    single = fresh_path(spark, "clustered-time")
    cluster_rewrite(rows.withColumn("same", F.lit("x")), single, ["same", "at"], files=4)
    assert max(r["count"] for r in spark.read.parquet(single).groupBy(F.input_file_name()).count().collect()) < 20_000
