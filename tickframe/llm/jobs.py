"""Corpus jobs with their usual parameters: functions of a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.cutting_stock import pack_by_patterns
from tickframe.llm.exact_dedup import exact_duplicates
from tickframe.llm.language import fit_languages, identified_language
from tickframe.llm.lexical_search import rank_documents
from tickframe.llm.line_dedup import drop_repeated_lines
from tickframe.llm.ngram_join import shingle_components
from tickframe.llm.prefix_trie import branched, conversation_trie, ordered_turns
from tickframe.llm.quality import fit_quality, quality_score
from tickframe.llm.repacking import pack_pieces, token_pieces
from tickframe.llm.sequences import packed_sequences
from tickframe.llm.source_mix import mix_sources
from tickframe.llm.storage import read_corpus
from tickframe.llm.token_ids import read_vocabulary
from tickframe.llm.url_rules import UrlRule, judge_urls
from tickframe.llm.vector_dedup import vector_components

SITE_RULES = (
    UrlRule("com/", "allow"),
    UrlRule("example.com/en/", "block"),
    UrlRule("www.example.com/en/", "allow"),
    UrlRule("net/es/", "block"),
    UrlRule("net/fr/", "block"),
)
# Names that junk sites go by, under any domain; they decide where no site rule does.
JUNK_SITES = (UrlRule("spam-farm.*/", "block"), UrlRule("cheap-pills.*/", "block"))


def _held_out(parts: int, part: int) -> Column:
    """Documents that no model learns from, by the checksum of their id; false without one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, with whether its label was held out from learning."""
    docs = read_corpus(spark, base_dir, "documents")
    held_out = _held_out(4, 2)
    model = fit_quality(docs.where(~held_out), read_corpus(spark, base_dir, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def text_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, with whether it was held out from learning."""
    docs = read_corpus(spark, base_dir, "documents")
    held_out = _held_out(5, 0)
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identified_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.entropy", "found.rejected")


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95, and the one that stays of each."""
    return vector_components(read_corpus(spark, base_dir, "embeddings"), 0.95)


def equal_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space, and the one that stays of each."""
    return exact_duplicates(read_corpus(spark, base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be used, by the site rules or else by names of junk sites."""
    pages = read_corpus(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES, JUNK_SITES).select("page_id", "judged.*")


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    docs = read_corpus(spark, base_dir, "documents")
    return pack_pieces(token_pieces(docs, read_vocabulary(), 2048, end_id=0), 2048)


def token_matrices(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids with segment bounds and positions."""
    return packed_sequences(read_corpus(spark, base_dir, "documents"), read_vocabulary(), 2048)


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines of each document other documents repeat, and a digest of what stays."""
    cleaned = drop_repeated_lines(read_corpus(spark, base_dir, "documents"), min_chars=20, min_docs=3)
    digest = F.sha2(F.col("document.text"), 256).alias("kept_sha256")
    return cleaned.select("document.doc_id", "n_lines", "n_dropped", digest)


def similar_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return shingle_components(read_corpus(spark, base_dir, "documents"), words=3, similarity=0.9)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    mixed = mix_sources(read_corpus(spark, base_dir, "documents"), weights=(5, 2, 1), total=1.5, most=2)
    return mixed.select("document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def conversation_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The beginnings that branched conversations share, and the text that sharing them saves."""
    return conversation_trie(branched(ordered_turns(read_corpus(spark, base_dir, "conversations"))))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_corpus(spark, base_dir, "documents"), read_corpus(spark, base_dir, "benchmark"), most=10)


def patterned_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every part of every document in sequences that need no padding."""
    return pack_by_patterns(read_corpus(spark, base_dir, "documents"), read_vocabulary(), 2048, end_id=1)
