"""Language identification: backoff on a small model and accuracy on held-out documents."""

import pytest
from pyspark.sql import functions as F

from tessera.llm.jobs import document_languages
from tessera.llm.languages import language_column, learn_languages
from tessera.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string"


def test_held_out_accuracy(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents").select("doc_id", "lang")
    out = document_languages(spark, mid_dir)
    assert out.count() == docs.count()
    right = out.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, "the house and the garden", "en"), (2, "das Haus und der Garten", "de"), (3, None, "fr"), (4, "x", None)]
    return learn_languages(spark.createDataFrame(rows, SCHEMA))


def test_words_then_ngrams(model):
    assert model.languages == ["de", "en"]
    assert model.predict("THE garden")[0] == "en"
    assert model.predict("Gartenhaus")[0] == "de"  # an unseen word, known by its n-grams
    assert model.predict("中文")[0] in model.languages


def test_texts_without_letters(spark, model):
    rows = spark.createDataFrame([(1, None, ""), (2, "", ""), (3, "12 $$ _", ""), (4, "the " * 50_000, ""), (5, "½ ² ①", "")], SCHEMA)
    found = rows.select("doc_id", language_column(model)(F.col("text")).alias("x")).select("doc_id", "x.*").collect()
    assert [tuple(r) for r in found] == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0), (4, "en", 1.0), (5, "und", 0.0)]


def test_a_small_language_keeps_its_words(spark):
    common = " ".join(f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(500))
    rows = [(i, common, "en") for i in range(20)] + [(99, "huis tuin", "nl")]
    model = learn_languages(spark.createDataFrame(rows, SCHEMA), max_words=50)
    assert model.languages == ["en", "nl"] and model.predict("huis")[0] == "nl"


def test_nothing_to_learn_from(spark):
    assert learn_languages(spark.createDataFrame([], SCHEMA)).predict("text") == ("und", 0.0)
