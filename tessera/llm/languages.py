"""Language identification by words first, backing off to ever shorter character n-grams.

The model holds, for each frequent word and each frequent character n-gram, its log frequency in every
language. A word that the model knows speaks for itself. An unseen word speaks through its longest known
n-grams. A text's language is the one under which its words are likeliest together.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
LONGEST_GRAM = 4
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Log frequencies by word and by n-gram, one value for each of ``languages``."""

    languages: list[str]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]
    remembered: int = 400_000
    _rows: dict[str, int] = field(default_factory=dict)
    _table: np.ndarray | None = None

    def _scores(self, word: str) -> tuple[float, ...]:
        known = self.words.get(word)
        if known:
            return known
        for n in range(min(LONGEST_GRAM, len(word)), 0, -1):
            found = [g for i in range(len(word) - n + 1) if (g := self.grams.get(word[i : i + n]))]
            if found:
                return tuple(sum(x) / len(found) for x in zip(*found))
        return (0.0,) * len(self.languages)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for text without letters."""
        words = [x for x in _WORD.findall(text.lower()) if x.isalpha() or any(map(str.isalpha, x))] if text else []
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        if self._table is None or len(self._rows) + len(words) > len(self._table):
            self._rows.clear()
            self._table = np.zeros((max(self.remembered, len(words)), len(self.languages)), np.float32)
        rows, table = self._rows, self._table
        for word in set(words).difference(rows):
            table[len(rows)] = self._scores(word)
            rows[word] = len(rows)
        total = table[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))].sum(axis=0, dtype=float)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def _log_frequencies(counts: list, languages: list[str]) -> dict[str, tuple[float, ...]]:
    """From rows (item, counts by language): smoothed log frequency of each item in each language."""
    totals = {x: 1 + sum(row["counts"].get(x, 0) for row in counts) for x in languages}
    floor = 0.5
    return {
        row["item"]: tuple(math.log((row["counts"].get(x, 0) + floor) / totals[x]) for x in languages) for row in counts
    }


def learn_languages(
    labelled: DataFrame, max_documents: int = 20_000, max_words: int = 50_000, max_grams: int = 50_000
) -> LanguageModel:
    """Learn from ``labelled`` (text, lang) on a random sample of about ``max_documents`` rows.

    Rows with a null text or lang are ignored. ``max_words`` words and ``max_grams`` n-grams are kept, which
    bounds the model whatever the size of the corpus: those that take the largest share of any language, so
    that a language with few documents keeps its own.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    share = max_documents / max(1, labelled.count())
    if share < 1:
        labelled = labelled.sample(share, seed=42)
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    words = labelled.select("lang", word.alias("item")).groupBy("lang", "item").agg(F.count("item").alias("n"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(LONGEST_GRAM), F.length("item")))
    grams = words.withColumn("size", F.explode(sizes)).select(
        "lang",
        "n",
        F.explode(
            F.transform(F.sequence(F.lit(1), F.length("item") - F.col("size") + 1), lambda i: F.substring("item", i, F.col("size")))
        ).alias("item"),
    )

    def top(items: DataFrame, most: int) -> list:
        by_language = items.groupBy("item", "lang").agg(F.sum("n").alias("n"))
        sizes = by_language.groupBy("lang").agg(F.sum("n").alias("all"))
        together = by_language.join(sizes, "lang").groupBy("item").agg(
            F.max(F.col("n") / F.col("all")).alias("share"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("counts")
        )
        return together.orderBy(F.desc("share"), "item").limit(most).select("item", "counts").collect()

    top_words = top(words, max_words)
    languages = sorted({x for row in top_words for x in row["counts"]})
    return LanguageModel(languages, _log_frequencies(top_words, languages), _log_frequencies(top(grams, max_grams), languages))


def language_column(model: LanguageModel) -> Callable[[Column], Column]:
    """A function from a text column to (lang, score) structs; Arrow batches inside Spark's tasks."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [model.predict(text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["lang", "score"]
        )

    return identify.asNondeterministic()  # keeps Spark from running it again for each use of its result
