"""Quality rules: gradient-boosted trees over statistics of each document.

``text_statistics`` counts words, symbols, repeated lines and repeated word windows of whole texts.
``fit_trees`` learns from labelled rows which values mark poor text; for chosen features the score may only
fall (or rise) with the value, so that a text can never gain by more symbols or repetition. The trees are
kept as flat arrays of nodes, and all rows of a batch walk down a tree together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import joint_numbers, slices
from tessera.workspace import run_dir, write_and_reload

BLANK_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"
BLANKS, WORD = r"[\x20\x09-\x0D]+", r"[^\x20\x09-\x0D]"
SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals", "n_marks")
#: Features of the trees: a name, and whether the score may only fall (-1) or rise (1) with it, or move freely (0).
FEATURES = {
    "symbols_per_word": -1,
    "repeated_words": -1,
    "repeated_lines": -1,
    "capitals": -1,
    "marks_per_word": 0,
    "distinct_words": 0,
    "word_length": 0,
}
#: Bytes of text that are counted at once.
AT_ONCE = 1 << 22


def _split(texts: pa.Array, parts: pa.Array, is_real) -> tuple[np.ndarray, np.ndarray, int]:
    """Text number and value number of each real part, and how many values there are."""
    flat, rows = pc.list_flatten(parts), pc.list_parent_indices(parts)
    real = is_real(flat)
    coded = flat.filter(real).dictionary_encode()
    return rows.filter(real).to_numpy().astype(np.int64), coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)


def _distinct(rows: np.ndarray, values: np.ndarray, n_values: int, n: int) -> np.ndarray:
    """How many different values each text has."""
    return np.bincount(np.unique(rows * max(1, n_values) + values) // max(1, n_values), minlength=n)


def count_texts(texts: pa.Array) -> np.ndarray:
    """The ``COUNTS`` of each text, one row for each; null counts as empty."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    n, ends = len(texts), np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    held = np.flatnonzero(np.diff(ends))

    def bytes_in(wanted: np.ndarray) -> np.ndarray:
        out = np.zeros(n, np.int64)
        if len(held):
            out[held] = np.add.reduceat(wanted[data], ends[held] - ends[0], dtype=np.int64)
        return out

    byte = np.arange(256)
    blank, symbol = np.isin(byte, list(BLANK_BYTES)), np.isin(byte, list(SYMBOLS))
    capital, mark = (byte >= 65) & (byte <= 90), np.isin(byte, list(b"!?.,;:"))
    row, word, n_words = _split(texts, pc.split_pattern_regex(texts, BLANKS), lambda x: pc.not_equal(x, ""))
    line_row, line, n_lines = _split(texts, pc.split_pattern(texts, "\n"), lambda x: pc.match_substring_regex(x, WORD))

    same = row[2:] == row[:-2]
    windows, bound = joint_numbers(word[:-2][same], n_words, word[1:-1][same], n_words)
    windows, bound = joint_numbers(windows, bound, word[2:][same], n_words)
    windows, _ = joint_numbers(windows, bound, row[2:][same], n)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(same)[times[which] > 1]
    repeated = np.zeros(len(row), bool)
    for shift in range(3):
        repeated[starts + shift] = True

    lines = np.bincount(line_row, minlength=n)
    return np.stack(
        [
            np.bincount(row, minlength=n),
            bytes_in((byte & 0xC0 != 0x80) & ~blank),  # a code point has one byte that does not continue another
            bytes_in(symbol),
            lines - _distinct(line_row, line, n_lines, n),
            np.bincount(row[repeated], minlength=n),
            lines,
            _distinct(row, word, n_words, n),
            bytes_in(capital),
            bytes_in(mark),
        ],
        axis=1,
    )


def text_statistics(text: Column) -> Column:
    """A struct of the ``COUNTS`` of a text: words and their characters, symbols, lines equal to an earlier
    line, words in windows of three that the text repeats, lines, different words, capitals (A-Z) and marks."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        found = np.concatenate([count_texts(texts[rows]) for rows in slices(texts, AT_ONCE)])
        return pa.StructArray.from_arrays([pa.array(x) for x in found.T], names=list(COUNTS))

    return count(text)


def features_of(counts: dict[str, Column]) -> list[Column]:
    """The ``FEATURES`` of a document from its counts, none of which depends on its length alone."""

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(counts[part], counts[whole]), F.lit(0.0))

    return [
        share("n_symbols", "n_words"), share("n_repeat_words", "n_words"), share("n_dup_lines", "n_lines"),
        share("n_capitals", "word_chars"), share("n_marks", "n_words"), share("n_distinct_words", "n_words"),
        share("word_chars", "n_words"),
    ]


@dataclass
class Trees:
    """Complete trees of one depth as arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray  # trees x inner nodes
    limits: np.ndarray  # a value above the limit goes to the second child
    leaves: np.ndarray  # trees x leaves
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Log odds that each row is good."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(features):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += leaves[node - len(features)]
        return total


def fit_trees(
    rows: np.ndarray, good: np.ndarray, trends: tuple[int, ...], trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 64
) -> Trees:
    """Boosted trees for the log odds that a row is good.

    ``trends`` says for each feature whether the score may only fall (-1) or rise (1) with it, or move
    freely (0). Without rows of both kinds every row gets a score above 0.
    """
    inner, n_features = 2**depth - 1, rows.shape[1]
    if not len(good) or good.min() == good.max():
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), 1.0)
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T  # limits to choose from
    binned = np.stack([np.searchsorted(e, x, side="left") for e, x in zip(edges, rows.T)], axis=1)
    model = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(good.mean() / (1 - good.mean()))))
    total, every, trend = np.full(len(good), model.start), np.arange(len(good)), np.asarray(trends)[:, None]

    def best_value(slope, weight, low, high):
        return np.clip(slope / (weight + 1.0), low, high)

    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slopes, weights = good - chance, chance * (1 - chance)
        node, low, high = np.zeros(len(good), np.int64), np.full(2 * inner + 1, -4.0), np.full(2 * inner + 1, 4.0)
        for i in range(inner):
            here = np.flatnonzero(node == i)
            cell = (binned[here] + np.arange(n_features) * bins).ravel()
            slope, weight = (
                np.bincount(cell, np.repeat(x[here], n_features), n_features * bins).reshape(n_features, bins).cumsum(axis=1) for x in (slopes, weights)
            )
            sides = [(slope[:, :-1], weight[:, :-1]), (slope[:, -1:] - slope[:, :-1], weight[:, -1:] - weight[:, :-1])]
            values = [best_value(s, w, low[i], high[i]) for s, w in sides]
            gain = sum(s * v - (w + 1.0) * v * v / 2 for (s, w), v in zip(sides, values))
            allowed = (trend * (values[1] - values[0]) >= 0) & (sides[0][1] > 1e-3) & (sides[1][1] > 1e-3)
            feature, edge = np.unravel_index(np.argmax(np.where(allowed, gain, -np.inf)), gain.shape)
            children = slice(2 * i + 1, 2 * i + 3)
            low[children], high[children] = low[i], high[i]
            if allowed[feature, edge]:
                model.features[t, i], model.limits[t, i] = feature, edges[feature, edge]
                middle = (values[0][feature, edge] + values[1][feature, edge]) / 2
                if trends[feature]:  # keep the leaves of both sides apart, whatever is split further down
                    above, below = (2, 1) if trends[feature] > 0 else (1, 2)
                    low[2 * i + above] = high[2 * i + below] = middle
            node[here] = 2 * i + 1 + (rows[here, model.features[t, i]] > model.limits[t, i])
        leaf = node - inner
        slope, weight = (np.bincount(leaf, x, inner + 1) for x in (slopes, weights))
        model.leaves[t] = rate * best_value(slope, weight, low[inner:], high[inner:])
        total += model.leaves[t][leaf]
    return model


def judge_documents(docs: DataFrame, labels: DataFrame, max_labels: int = 50_000) -> DataFrame:
    """(doc_id, the counts of the text, base_failed, quality, kept) for each of ``docs`` (doc_id, text).

    A document fails the base rules with fewer than 50 words, or if more than half of its words lie in
    windows of three words that it repeats. The others are kept if the trees find them more likely good than
    poor; ``quality`` is that chance. The trees learn from at most ``max_labels`` rows of ``labels`` (doc_id,
    quality 1 or 0), chosen by a hash of the id; rows without an id or a quality teach nothing, and an id with
    both labels counts as poor. Without labels of both kinds, the base rules alone decide.
    """
    counted = docs.select("doc_id", text_statistics(F.col("text")).alias("counts")).select("doc_id", "counts.*")
    counted = write_and_reload(counted, run_dir(docs.sparkSession, "text-counts"))
    features = features_of({name: F.col(name) for name in COUNTS})

    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    taught = counted.join(labels, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS).limit(max_labels)
    taught = taught.select("good", *(x.alias(name) for x, name in zip(features, FEATURES))).toPandas()
    trees = fit_trees(taught[list(FEATURES)].to_numpy(float), taught["good"].to_numpy(float), tuple(FEATURES.values()))

    @F.arrow_udf("double")
    def quality(*columns: pa.Array) -> pa.Array:
        rows = np.stack([x.to_numpy(zero_copy_only=False) for x in columns], axis=1)
        return pa.array(1 / (1 + np.exp(-trees.score(rows))))

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = counted.withColumns({"base_failed": failed, "quality": quality(*features)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
