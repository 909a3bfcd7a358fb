"""The pipeline's stages on odd documents and on a small table."""

import random
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from tessera.sources.tables import read_table
from tessera.workspace import run_dir, shared_dir, write_and_reload


def test_each_stage_keeps_columns_and_its_decisions_take_effect(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    odd = docs.limit(1).selectExpr("cast(null as long) doc_id", "cast(null as string) text", "lang", "source", "n_chars")
    # made up for the test: the same words in other lines, which only the comparison of documents can find
    words = [f"w{i}x{i * i}" for i in range(90)]
    texts = ["\n".join(" ".join(words[max(0, i - cut) : i - cut + 10]) for i in range(0, 90 + cut, 10)) for cut in (0, 5)]
    relined = spark.createDataFrame([(10**9 + i, text, "en", "src0", len(text)) for i, text in enumerate(texts)], docs.schema)
    before = docs.union(odd).union(docs.limit(3)).union(relined)
    folder, sizes = run_dir(spark, "test-pipeline"), []
    before = write_and_reload(before, f"{folder}/start")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = write_and_reload(stage(spark, before, small_dir), f"{folder}/{name}")
        assert after.columns == docs.columns
        sizes.append(after.count())
        before = after
    assert sizes[0] == docs.count() + 5  # only the row without text goes
    assert sizes[0] >= sizes[1] > sizes[2] == sizes[3]
    packed = corpus_pipeline.STAGES[-1][1](spark, before, small_dir)
    assert packed.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()


def test_empty_table(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0


def test_documents_without_labels_stay(spark):
    rows = [(i, text, None, "web", 9) for i, text in enumerate(["Some words.", "Других слов", "123 !", None, "x"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.identify_languages(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in kept) == [(0, None), (1, None), (4, None)]


def test_sequences_keep_the_mixture_of_files_of_unequal_size(spark):
    """Source b is half of the first 200 documents and has no more text; later files are larger."""
    rows = [(i, " ".join(str(i * j) for j in range(50 + i)), "en", "b" if i < 200 and i % 2 else "a", 0) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stored = write_and_reload(docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id"), run_dir(spark, "test-order"))
    assert len(stored.inputFiles()) == 4
    packed = corpus_pipeline.pack_sequences(spark, stored, "").join(docs.select("doc_id", "source"), "doc_id")
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("all"), F.sum(F.expr("if(source = 'b', length, 0)")).alias("b"))
    first = sequences.orderBy("sequence_id").limit(20).agg(F.sum("b") / F.sum("all")).first()[0]
    assert 0.4 < first < 0.6


def test_near_duplicates_are_found_without_a_second_copy_of_the_texts(spark):
    draw = random.Random(2)
    texts = [" ".join(f"{draw.getrandbits(40):x}" for _ in range(400)) for _ in range(300)]
    rows = [(i, text, "en", "a", len(text)) for i, text in enumerate(texts + texts[:50])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stored = write_and_reload(docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id"), run_dir(spark, "test-copies"))
    folder = Path(shared_dir(spark).removeprefix("file:"))

    def used() -> int:
        return sum(path.stat().st_size for path in folder.rglob("*.parquet") if path.is_file())

    before = used()
    kept = corpus_pipeline.remove_near_duplicates(spark, stored, "")
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == list(range(300))
    assert used() - before < sum(map(len, texts)) / 4
