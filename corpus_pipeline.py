"""Preparing a training corpus: clean, deduplicate, mix and encode documents.

Each stage takes the documents that the one before it kept, as a table read from the
shared working folder, and returns the next table.  All but the last keep the columns of
the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wager_analytics.llm import byte_bpe, jobs, line_dedup, line_rules, mixing, simhash
from wager_analytics.llm.stored import stored
from wager_analytics.sources.tables import open_tables


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failed lines of the others."""
    return line_rules.keep_good_documents(docs)


def line_runs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated passages."""
    return line_dedup.without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose as many documents as the target weights of crawl and curated sources allow;
    one epoch, so that none occurs twice."""
    return mixing.mixed_documents(docs, jobs.source_tree(docs), jobs.MIXTURE)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    coded = byte_bpe.encode_and_decode(docs, jobs.tokenizer_file(jobs.BPE_RANKS))
    return coded.select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_runs),
    ("near duplicates", near_duplicates),
    ("source mixture", mixture),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a dataset root."""
    docs = open_tables(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
