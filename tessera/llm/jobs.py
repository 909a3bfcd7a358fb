"""The operators applied to the tables of a folder, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.document_rules import judge_documents
from tessera.llm.languages import LanguageModel, language_column, learn_languages
from tessera.llm.lengths import context_limits, length_histogram
from tessera.llm.lexical_search import index_documents, search
from tessera.llm.lines import dedup_lines
from tessera.llm.mixing import mix_sources
from tessera.llm.packing import pack
from tessera.llm.phrases import collocations
from tessera.llm.resampling import resample
from tessera.llm.simhash import near_duplicate_groups
from tessera.llm.top_scores import top_scores
from tessera.llm.vector_groups import near_duplicate_vectors
from tessera.sources.tables import read_table
from tessera.workspace import run_dir, write_and_reload

QUERY_STEP = 50
#: Documents labelled good that show what good text looks like, at most.
MOST_GOOD = 20_000


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, from which no model learns."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def language_model(docs: DataFrame) -> LanguageModel:
    """Learned from the labelled documents that are not held out."""
    return learn_languages(docs.where(~held_out(F.col("doc_id"))))


def closest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_scores(vectors, F.pmod("vec_id", F.lit(QUERY_STEP)) == 0, k=5, scale=256)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return dedup_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "removed_lines")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, predicted from its whole text."""
    docs = read_table(spark, tables_dir, "documents")
    identify = language_column(language_model(docs))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the corpus comes to under every context limit."""
    return context_limits(length_histogram(read_table(spark, tables_dir, "documents")))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document in a mixture that lifts small sources."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs).select("doc_id", "source", "mix_block", "mix_slot")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 1024 tokens."""
    return pack(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of each embedding."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), min_cosine=0.98)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good, as many as the labels say are good.

    Held-out documents are weighed and drawn like all others, but their labels are not used. At most
    ``MOST_GOOD`` good documents, chosen by a hash of the id, are looked at; their ids are few enough to copy
    to every task, so that no text is shuffled to find them.
    """
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where("quality is not null")
    labels = labels.where(~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = labels.agg(F.avg("quality")).first()[0]
    good = labels.where("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_GOOD)
    target = docs.join(F.broadcast(good), "doc_id", "left_semi")
    return resample(docs, target, 1.0 if share is None else share)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts of each document and whether it is good enough to train on."""
    judged = judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "quality")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    index = write_and_reload(index_documents(read_table(spark, tables_dir, "documents")), run_dir(spark, "term-index"))
    return search(index, read_table(spark, tables_dir, "benchmark"), k=50)


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, tables_dir, "documents"))
