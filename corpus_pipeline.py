"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is stored and read again as the
next stage's documents. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.llm.jobs import language_model
from tessera.llm.languages import language_column
from tessera.llm.lines import dedup_lines
from tessera.llm.mixing import mix_sources
from tessera.llm.packing import pack
from tessera.llm.simhash import near_duplicate_groups
from tessera.sources.tables import read_table
from tessera.workspace import run_dir, write_and_reload


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; documents with null text or without a letter go.

    If no document has a label to learn languages from, ``lang`` stays as it is.
    """
    model = language_model(docs)
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return lettered
    return lettered.withColumn("lang", language_column(model)(F.col("text"))["lang"]).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the lines that repeat an earlier one; documents of which nothing is left go."""
    left = dedup_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """(row, doc) of stored ``docs``: numbers in the order in which they were stored, the same in every step.

    They come from the numbered files and the rows' places in them, so no second copy of the texts is stored.
    """
    path, place = F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("place")
    order = Window.orderBy(F.length("path"), "path")  # file numbers get longer from 100,000 on
    files = docs.select(path).distinct().select("path", F.row_number().over(order).cast("long").alias("file"))
    rows = docs.select(path, place, F.struct(*docs.columns).alias("doc")).join(F.broadcast(files), "path")
    return rows.select((F.shiftleft("file", 40) + F.col("place")).alias("row"), "doc")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the first in ``docs``."""
    rows = numbered(docs)
    texts = rows.select("row", F.col("doc.text").alias("text"))
    groups = near_duplicate_groups(texts, shingle_words=4, max_bits=4, id_column="row")
    return rows.join(groups.where("row = component_id"), "row", "left_semi").select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents in the order of the mixture."""
    return mix_sources(docs).orderBy("mix_slot", "doc_id").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences, in the order in which ``docs`` was stored.

    Spark reads large files first, so the order comes from the numbered files and the rows' places in them.
    """
    path, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    return pack(docs.orderBy(F.length(path), path, row))  # file numbers get longer from 100,000 on


STAGES = [
    ("identify_languages", identify_languages),
    ("remove_repeated_lines", remove_repeated_lines),
    ("remove_near_duplicates", remove_near_duplicates),
    ("mix_to_weights", mix_to_weights),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored under the shared folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
