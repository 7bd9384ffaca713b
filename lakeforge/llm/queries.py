"""The corpus operators over the tables of a data folder: one query per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.decontamination import contamination
from lakeforge.llm.embedding_dedup import embedding_near_duplicates
from lakeforge.llm.language_id import language_guess, language_profiles
from lakeforge.llm.license_scan import license_passages
from lakeforge.llm.line_dedup import without_repeated_lines
from lakeforge.llm.lm_scoring import cross_entropy_difference
from lakeforge.llm.mixing import mix_sizes
from lakeforge.llm.periodic_runs import periodic_runs
from lakeforge.llm.simhash_dedup import simhash_near_duplicates
from lakeforge.llm.token_files import token_documents
from lakeforge.llm.url_rules import url_verdicts
from lakeforge.llm.warc import archived_pages
from lakeforge.llm.whitening import whitened_vectors
from lakeforge.sources.tables import read_table


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of nearly parallel vectors of one label, each group keeping its first vector."""
    return embedding_near_duplicates(read_table(spark, sf_dir, "embeddings"), min_cosine=0.93)


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over four-word shingles differ in at most four bits."""
    return simhash_near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of half as much again as the corpus takes of each document, sources weighing 3, 1, 2 in turn."""
    mix = mix_sizes(read_table(spark, sf_dir, "documents"), weights=(3, 1, 2), share=1.5, max_copies=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer's definition from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus as binary token files, and where each document lies in them."""
    return token_documents(read_table(spark, sf_dir, "documents"), tokenizer_json(), end_id=1, by_word=True)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat thirteen or more words of a benchmark item, and how much of each document that is."""
    found = contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), window=13)
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def held_out() -> Column:
    """True for the fifth of the documents that no language profile learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from the documents that are not held out."""
    docs = read_table(spark, sf_dir, "documents")
    guess = language_guess(language_profiles(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), guess("text").alias("guess")).select(
        "doc_id", "held_out", "guess.*")


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pages as WARC archives, equal pages stored once, and the records that the archives hold."""
    return archived_pages(read_table(spark, sf_dir, "pages"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, up to one word's difference."""
    return without_repeated_lines(read_table(spark, sf_dir, "documents"), min_words=5)


def lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much more like the documents labelled as good than like the whole corpus each document reads."""
    good = read_table(spark, sf_dir, "labels").where("quality = 1")
    return cross_entropy_difference(read_table(spark, sf_dir, "documents"), good)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices and texts found in the documents."""
    return license_passages(read_table(spark, sf_dir, "documents"))


def embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings along their first sixteen principal components, each with variance one: a row per vector and component."""
    found = whitened_vectors(read_table(spark, sf_dir, "embeddings"), components=16)
    return found.select("vec_id", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "at"), "n", "deviation", "identity_error").select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "at.whitened", "at.explained", "identity_error")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document of ``docs(doc_id, text)``: how many periodic runs it has, the one with most periods, and two digests.

    ``runs_sha256`` is taken over a line ``start,length,period`` for every run, ``collapsed_sha256`` over the text without repeats.
    """
    found = docs.select("doc_id", periodic_runs()("text").alias("found")).select("doc_id", "found.runs", "found.text")
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    line = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], F.concat(r["period"], F.lit("\n")))), "")
    return (found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(line, 256).alias("runs_sha256"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256")))


URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]

PAGE_VERDICTS_SQL = """
WITH parts AS (
    SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages
), urls AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts
), rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), best AS (
    SELECT u.host, u.path, arg_max(struct_pack(rule := r.host || r.path, verdict := r.verdict), length(r.host || r.path)) AS best
    FROM (SELECT DISTINCT host, path FROM urls) u
    JOIN rules r ON (u.host = r.host OR ends_with(u.host, '.' || r.host)) AND starts_with(u.path, r.path)
    GROUP BY u.host, u.path
)
SELECT page_id, host, path, best.rule AS rule, coalesce(best.verdict, 'allow') AS verdict
FROM urls LEFT JOIN best USING (host, path)
"""


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the URL rules allow and block; pages that no rule fits are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_verdicts(read_table(spark, sf_dir, "pages"), rules)
