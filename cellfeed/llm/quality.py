"""Quality rules: decision lists over text statistics, learned from labelled documents.

Sequential covering learns one rule at a time: a conjunction of thresholds is
grown to single out poor documents, cut back on rows held apart, and kept if it
is precise there; the rows it covers are then set aside.  The result reads as a
short ordered list and runs as one Spark conditional expression.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from cellfeed.llm.batches import strings
from cellfeed.llm.samples import smallest_hashes
from cellfeed.workspace import stored

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
# Labelled rows that a list is learned from: those with the smallest hashes of their ids.
MAX_LABELLED = 20_000


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """The counts named in COUNTS; words are parted by blanks and the ASCII control white space.

    Repeated words are those in three-word windows found twice or more;
    repeated lines are those with a word that equal an earlier line.
    """
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    spaces = len(data) - sum(map(len, words))
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen = Counter(windows)
        marks = np.fromiter((seen[w] > 1 for w in windows), bool, len(windows))
        hit = np.zeros(len(words), bool)
        for k in range(3):
            hit[k : k + len(windows)] |= marks
        repeated = int(hit.sum())
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated


@F.arrow_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def counts_of(text: pa.Array) -> pa.Array:
    columns = zip(*(text_counts(t) for t in strings(text))) if len(text) else [[]] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)


def features() -> dict[str, Column]:
    """What the rules test: the text's length, and rates for each word."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    rates = {"chars_per_word": "word_chars", "symbols_per_word": "n_symbols",
             "repeated_lines_per_word": "n_dup_lines", "repeated_share": "n_repeat_words"}
    return {"words": F.col("n_words").cast("double")} | {k: F.col(v) / words for k, v in rates.items()}


@dataclass(frozen=True)
class Test:
    feature: str
    above: bool
    limit: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return rows[self.feature] > self.limit if self.above else rows[self.feature] <= self.limit

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.limit if self.above else value <= self.limit


def _covered(rule: list[Test], rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([t.holds(rows) for t in rule]) if rule else np.ones(n, bool)


def _best_test(rows: dict[str, np.ndarray], poor: np.ndarray) -> tuple[float, Test | None]:
    """The threshold with the greatest information gain times poor rows covered."""
    best, n, p = (0.0, None), len(poor), int(poor.sum())
    for name, values in rows.items():
        order = np.argsort(values, kind="stable")
        v, hits = values[order], np.cumsum(poor[order])
        ends = np.flatnonzero(v[:-1] < v[1:])
        for above in (False, True):
            p1 = p - hits[ends] if above else hits[ends]
            n1 = n - ends - 1 if above else ends + 1
            gain = p1 * (np.log2(np.maximum(p1, 1e-9) / n1) - np.log2(p / n))
            if len(gain) and gain.max() > best[0] + 1e-9:
                k = int(gain.argmax())
                best = (float(gain[k]), Test(name, above, float(v[ends[k]] + v[ends[k] + 1]) / 2))
    return best


def learn_rules(rows: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.9, most: int = 12, seed: int = 7) -> list[list[Test]]:
    """An ordered list of rules that single out ``poor`` rows; empty if none is precise enough."""
    rules, pick = [], np.random.default_rng(seed)
    while len(rules) < most and poor.sum() >= 6:
        grow = pick.random(len(poor)) < 2 / 3
        rule, own, left = [], {k: v[grow] for k, v in rows.items()}, poor[grow]
        while len(rule) < 4 and 0 < left.sum() < len(left):
            _, test = _best_test(own, left)
            if test is None:
                break
            rule.append(test)
            inside = test.holds(own)
            own, left = {k: v[inside] for k, v in own.items()}, left[inside]
        apart, truth = {k: v[~grow] for k, v in rows.items()}, poor[~grow]

        def worth(r: list[Test]) -> float:
            inside = _covered(r, apart, len(truth))
            return (truth[inside].sum() - (~truth[inside]).sum()) / max(inside.sum(), 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        inside = _covered(rule, apart, len(truth))
        if not rule or truth[inside].sum() < max(1, precision * inside.sum()):
            break
        rules.append(rule)
        rest = ~_covered(rule, rows, len(poor))
        rows, poor = {k: v[rest] for k, v in rows.items()}, poor[rest]
    return rules


def as_column(rules: list[list[Test]]) -> Column:
    """The list as an ordered conditional: false for the first rule that holds, true after the last."""
    out = F
    for rule in rules:
        holds = rule[0].column()
        for test in rule[1:]:
            holds = holds & test.column()
        out = out.when(holds, F.lit(False))
    return out.otherwise(F.lit(True)) if rules else F.lit(True)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the counts, base_failed and kept for each row of ``docs``.

    base_failed: fewer than 50 words, or over half of them repeated.  kept:
    false if base_failed, else what the learned list says.  The list is
    learned from labelled documents (``labels``: doc_id, quality 0 for poor)
    that pass the base rules.  A null text has no words.  With no labels, or
    with labels of one kind, only the base rules decide.
    """
    counted = stored(docs.select("doc_id", counts_of("text").alias("c")).select("doc_id", "c.*"), "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    known = labels.where("quality is not null").select("doc_id", (F.col("quality") == 0).alias("poor"))
    known = smallest_hashes(counted.where(~failed).join(known, "doc_id"), MAX_LABELLED, *COUNTS, "poor")
    named = features()
    rows = known.select(*(c.alias(k) for k, c in named.items()), "poor").toPandas()
    rules = learn_rules({k: rows[k].to_numpy() for k in named}, rows["poor"].to_numpy(bool))
    return counted.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & as_column(rules)).alias("kept"))
