"""Judge documents by an ordered list of readable rules learned from labels.

Statistics of the text (lengths, symbols, repetition) are plain columns. A
decision list is grown from labelled rows by sequential covering: each rule is
a conjunction of thresholds that covers almost only bad documents, is pruned on
rows held back for that, and takes what it covers out of the rest. The list
ends as one ``CASE WHEN`` expression that Spark evaluates row by row.
"""

from __future__ import annotations

import operator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.sources.tables import read_table

from .shared import BLANKS, blank_words, documents

# A text fails outright below so many words, or above such a share of words in
# windows of WINDOW words that occur twice or more.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
# Labelled documents the rules are learned from, chosen by the hash of their id.
LEARNING_ROWS = 4000
# Least share of bad documents among those a rule covers, and least cover.
MIN_PRECISION = 0.97
MIN_COVER = 8
MAX_CONDITIONS = 4

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_lines")

# What the rules may look at: a count, and the count it is a share of.
SIGNALS = {
    "symbols_per_char": ("n_symbols", "word_chars"),
    "marks_per_char": ("n_marks", "word_chars"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}

Condition = tuple[str, str, float]


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts named in ``COUNTS`` to every row of ``docs``.

    Words are runs of non-blanks, ``word_chars`` their code points,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside windows of ``WINDOW`` words that the
    text holds twice or more. A null text counts as empty. Input columns of
    these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    starts = F.when(F.size("_hashes") >= WINDOW, F.sequence(F.lit(0), F.size("_hashes") - WINDOW))
    windows = F.transform(starts, lambda at: F.xxhash64(*[F.get("_hashes", at + k) for k in range(WINDOW)]))
    # Few texts repeat a window. A hash set finds them, and only they sort their windows.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.array_sort(F.transform("_windows", lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
    twice = F.filter(
        "_ordered",
        lambda x, i: (x["h"] == F.get("_ordered", i + 1)["h"]) | ((i > 0) & (x["h"] == F.get("_ordered", i - 1)["h"])),
    )
    rows = (
        docs.drop(*COUNTS)
        .withColumn("_words", blank_words(F.col("text")))
        .withColumn("_lines", F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != ""))
        .withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
        .withColumn("_windows", windows)
        .withColumn("_ordered", F.when(repeats, ordered))
    )
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": _occurrences(text, r"[#*$%&|<>]"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(_union_length(F.transform(twice, lambda x: x["at"])), F.lit(0)),
        "n_marks": _occurrences(text, "[!?]"),
        "n_capitals": _occurrences(text, r"\p{Lu}"),
        "n_lines": F.size("_lines"),
    }
    return rows.select(*docs.drop(*COUNTS).columns, *[c.cast("long").alias(name) for name, c in counts.items()])


def _occurrences(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _union_length(starts: Column) -> Column:
    """Positions covered by the windows that begin at ``starts``."""
    return F.aggregate(
        F.array_sort(starts),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, at: F.struct(
            (at + WINDOW).alias("end"), (acc["n"] + at + WINDOW - F.greatest(acc["end"], at)).alias("n")
        ),
        lambda acc: acc["n"],
    )


def signal(name: str) -> Column:
    count, whole = SIGNALS[name]
    return F.coalesce(F.try_divide(F.col(count).cast("double"), F.col(whole)), F.lit(0.0))


def learn_rules(values: np.ndarray, bad: np.ndarray) -> list[list[Condition]]:
    """Grow a decision list that names bad rows.

    ``values`` has a row for each labelled document and a column for each of
    ``SIGNALS``. Every third row is held back to prune with. A rule that is not
    pure enough on all rows ends the list, so an unlearnable set gives no rule.
    """
    rules, left = [], np.ones(len(bad), bool)
    held = np.arange(len(bad)) % 3 == 2
    while (bad & left & ~held).sum() >= MIN_COVER:
        rule = _grow(values, bad, left & ~held)
        while len(rule) > 1 and _worth(values, bad, left & held, rule[:-1]) >= _worth(values, bad, left & held, rule):
            rule = rule[:-1]
        covered = left & _covers(values, rule)
        if not rule or covered.sum() < MIN_COVER or bad[covered].mean() < MIN_PRECISION:
            break
        rules.append([(list(SIGNALS)[k], sign, at) for k, sign, at in rule])
        left &= ~covered
    return rules


def _covers(values: np.ndarray, rule: list) -> np.ndarray:
    mask = np.ones(len(values), bool)
    for k, sign, at in rule:
        mask &= values[:, k] >= at if sign == ">=" else values[:, k] < at
    return mask


def _worth(values: np.ndarray, bad: np.ndarray, rows: np.ndarray, rule: list) -> float:
    covered = rows & _covers(values, rule)
    return (2 * bad[covered].sum() - covered.sum()) / max(1, covered.sum())


def _grow(values: np.ndarray, bad: np.ndarray, rows: np.ndarray) -> list:
    """Add the threshold with the highest information gain until the rule is pure."""
    rule: list = []
    while len(rule) < MAX_CONDITIONS and rows.any() and bad[rows].mean() < 1:
        base, best = np.log2(max(bad[rows].mean(), 1e-9)), (0.0, None)
        for k in range(values.shape[1]):
            order = np.argsort(values[rows, k], kind="stable")
            v, b = values[rows, k][order], bad[rows][order]
            below = np.concatenate([[0], np.cumsum(b)])
            cuts = np.flatnonzero(v[1:] > v[:-1]) + 1
            for sign, hits, size in ((">=", below[-1] - below[cuts], len(v) - cuts), ("<", below[cuts], cuts)):
                gain = hits * (np.log2(np.maximum(hits, 1e-9) / size) - base)
                if len(gain) and gain.max() > best[0]:
                    at = cuts[gain.argmax()]
                    best = (gain.max(), (k, sign, float(v[at - 1] + v[at]) / 2))
        if best[1] is None:
            break
        rule.append(best[1])
        rows = rows & _covers(values, rule)
    return rule


def rules_from_labels(docs: DataFrame, labels: DataFrame, rows: int = LEARNING_ROWS) -> list[list[Condition]]:
    """Learn the list from at most ``rows`` labelled documents (``quality`` 0 is bad).

    Rows without a usable label or without a document are left out; without any
    labelled document the list is empty and nothing is rejected by it.
    """
    sample = (
        labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    )
    learned = text_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    found = sorted(map(tuple, learned.select(F.xxhash64("doc_id"), "quality", *map(signal, SIGNALS)).collect()))
    if not found:
        return []
    table = np.array(found, dtype=object)
    return learn_rules(table[:, 2:].astype(float), table[:, 1].astype(int) == 0)


def first_rule(rules: list[list[Condition]]) -> Column:
    """Number of the first rule that a row meets, from 1; null if it meets none."""
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = reduce(operator.and_, [signal(s) >= at if sign == ">=" else signal(s) < at for s, sign, at in rule])
        verdict = F.when(met, F.lit(number)).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the statistics, ``base_failed``, ``rule`` and ``kept`` to every row.

    ``base_failed`` marks texts that are too short or repeat themselves too
    much; ``rule`` is the number of the learned rule that rejects the text.
    """
    rules = rules_from_labels(docs, labels)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        text_statistics(docs.drop("base_failed", "rule", "kept"))
        .withColumn("base_failed", failed)
        .withColumn("rule", first_rule(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its statistics, the basic verdict and that of the learned rules."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return judge(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id", *COUNTS[:5], "base_failed", "kept", "rule"
    )
