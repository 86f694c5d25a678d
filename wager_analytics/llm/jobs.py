"""Runnable corpus jobs over a dataset root: ``(spark, root) -> DataFrame``.

The root holds ``documents``, ``labels``, ``pages``, ``embeddings``, ``benchmark`` and
``conversations`` as ``<name>.parquet``.  Tokenizer files come from the folder that the environment variable
``TOKENIZER_DIR`` names, which every worker must be able to read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_analytics.llm import (
    byte_bpe,
    lexical_search,
    line_dedup,
    line_rules,
    mixing,
    neighbours,
    quality_model,
    simhash,
    token_files,
    url_filter,
)
from wager_analytics.sources.tables import open_tables

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
GOOD_SCORE = 0.3

# The large crawl is one domain, the curated sources are another and weigh more.
CRAWL = "src0"
MIXTURE = {("crawl",): 1.0, ("curated",): 2.0, ("crawl", "en"): 2.0, ("curated", "en"): 2.0}
MIXTURE_SHARE = 0.5


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_tree(docs: DataFrame) -> dict:
    """Domain, language and source of a document, from the root of the mixture's tree."""
    domain = F.when(docs["source"] == CRAWL, "crawl").otherwise("curated")
    return {"domain": domain, "lang": docs["lang"], "source": docs["source"]}


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's url."""
    return url_filter.judge_urls(open_tables(spark, root)["pages"], URL_RULES)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    tables = open_tables(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_model.learn(tables["documents"], tables["labels"].where(~held_out))
    return quality_model.score_documents(tables["documents"], model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and the line-first cleaning verdict of every document."""
    judged = line_rules.judge(open_tables(spark, root)["documents"])
    return judged.select(
        "row.doc_id",
        *(
            f"judged.{c}"
            for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
        ),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(open_tables(spark, root)["documents"])


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    coded = byte_bpe.encode_and_decode(open_tables(spark, root)["documents"], tokenizer_file(BPE_RANKS))
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def line_run_removal(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of every document are later copies, the runs that they form, and a
    digest of the text without them."""
    done = line_dedup.remove_repeated_lines(open_tables(spark, root)["documents"])
    return done.select(
        "row.doc_id",
        "deduplicated.n_lines",
        "deduplicated.n_removed",
        "deduplicated.n_runs",
        "deduplicated.longest_run",
        F.sha2(F.col("deduplicated.text").cast("binary"), 256).alias("text_sha256"),
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the training mixture, small sources up to four times."""
    docs = open_tables(spark, root)["documents"]
    mixed = mixing.mix(docs, source_tree(docs), MIXTURE, MIXTURE_SHARE, max_epochs=4)
    return mixed.select("row.doc_id", "mixed.leaf.*", "mixed.epoch", "mixed.tokens")


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to seekable files and report what they hold."""
    return token_files.token_file_report(open_tables(spark, root)["documents"], tokenizer_file(WORD_TOKENIZER), END_ID)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest vectors of every hundredth one."""
    return neighbours.nearest(open_tables(spark, root)["embeddings"], F.col("vec_id") % 100 == 0)


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, rare words first."""
    tables = open_tables(spark, root)
    return lexical_search.ranked_search(tables["documents"], tables["benchmark"])
