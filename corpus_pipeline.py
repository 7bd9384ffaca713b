"""From raw documents to token files for training: five steps, each stored before the next one reads it.

Documents in no known language go, one document of each group of near-duplicates
stays, documents that repeat benchmark items go, sources are mixed to their target
weights, and the mix is written as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.llm.decontamination import decontaminated
from lakeforge.llm.language_id import UNKNOWN, language_guess, language_profiles
from lakeforge.llm.mixing import mixed_documents
from lakeforge.llm.queries import tokenizer_json
from lakeforge.llm.simhash_dedup import one_of_each_group
from lakeforge.llm.token_files import token_documents
from lakeforge.sources.tables import read_table, written


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects texts without letters and those that share no n-gram with any labelled language."""
    guess = language_guess(language_profiles(docs))("text")
    return docs.where((guess["lang_pred"] != UNKNOWN) & (guess["score"] > 0))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of nearly equal fingerprints."""
    return one_of_each_group(docs, shingle_words=4, max_bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents of which a twentieth or more is passages of benchmark items."""
    return decontaminated(docs, read_table(spark, sf_dir, "benchmark"), window=13, least_share=0.05)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops or repeats documents until every source has its target number of words."""
    return mixed_documents(docs, weights=(3, 1, 2), share=1.5, max_copies=2)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and lists the documents they hold."""
    return token_documents(docs, tokenizer_json(), end_id=1, by_word=True)


STAGES = [
    ("language_id", known_language),
    ("simhash_near_dedup", one_of_near_duplicates),
    ("benchmark_decontamination", without_benchmark),
    ("source_mix", mixed_sources),
    ("token_files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns what the token files hold."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
