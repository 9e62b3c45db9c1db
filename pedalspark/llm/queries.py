"""The corpus operators with production settings over stored tables.

Every function takes a session and the folder that holds the tables, and covers them whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalspark.llm import (
    filter_audit,
    fingerprints,
    html_text,
    line_dedup,
    mixing,
    near_dedup,
    neighbours,
    packing,
    quality,
    spelling,
    substring_dedup,
    token_counts,
    url_rules,
)
from pedalspark.sources.tables import table_path

#: The source that delivers unselected web text; all others are chosen by hand.
CRAWL_SOURCE = "src0"

#: Share of each branch among its siblings; sources of one language count alike.
MIX_WEIGHTS = {
    "domain": {"crawl": 0.4, "curated": 0.6},
    "lang": {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15},
}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, for planning budgets and context windows."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document, to leave junk out of a training corpus."""
    return quality.judge_documents(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Edit-tolerant fingerprints of every document, with a measure of how well they work."""
    return fingerprints.fingerprint_documents(_table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their addresses, from kept rules and those mined from them."""
    return url_rules.judge_urls(_table(spark, folder, "pages"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every crawled page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of 1,024 tokens, alike documents side by side."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def mix(documents: DataFrame) -> DataFrame:
    """Documents weighted by domain, language and source, as many tokens as there are."""
    domain = F.when(F.col("source") == CRAWL_SOURCE, "crawl").otherwise("curated")
    levels = {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix_documents(documents, levels, MIX_WEIGHTS)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a training run sees, and in which epochs, to meet the target weights."""
    return mix(_table(spark, folder, "documents")).select("doc_id", "lang", "source", "epoch")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with earlier ones, to cut them from a training corpus."""
    return substring_dedup.shared_passages(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies on pairs of words, and the document of each group to keep."""
    return near_dedup.group_near_duplicates(_table(spark, folder, "documents"), words=2)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that repeat an earlier line of the corpus, to be removed from their documents."""
    return line_dedup.repeated_lines(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """How five common filters share their removals in every order, to choose and order them."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Rare spellings with the common word that they stand for, tried on words that lose letters by chance."""
    return spelling.group_spellings(spelling.misspelled_runs(_table(spark, folder, "documents")))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, to check what an embedding holds for alike."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(vectors, "vec_id % 100 = 0")
