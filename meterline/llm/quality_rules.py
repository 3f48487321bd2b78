"""Rules that reject junk documents, run as a cascade that stops at the first rejection.

Rules differ in what they cost and in how many documents they reject. A sample
gives both, and the rules then run in order of rejections per second, so most
junk is gone before the dear rules are asked. A document is kept if no rule
rejects it, whatever the order.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.tables import read_table

WINDOW_WORDS = 5
SAMPLE_ROWS = 1000
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


class TextMeasures:
    """What the rules ask about one whole text; each figure is worked out when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        """Runs of anything but the six ASCII white-space characters, where ``bytes.split`` cuts."""
        return self.text.encode("utf-8", "surrogatepass").split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, SPACES))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        return [line for line in self.text.split("\n") if line.strip(SPACES)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a five-word window that the text holds twice or more."""
        import numpy as np

        if self.n_words <= WINDOW_WORDS:
            return 0
        hashed = np.fromiter(map(hash, self.words), np.int64, self.n_words).astype(np.uint64)
        windows = len(hashed) - WINDOW_WORDS + 1
        mixed = np.zeros(windows, np.uint64)
        for k in range(WINDOW_WORDS):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashed[k:k + windows]
        order = np.argsort(mixed, kind="stable")
        same = mixed[order][1:] == mixed[order][:-1]
        if not same.any():
            return 0
        repeated = np.zeros(windows, bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        covered = np.zeros(len(hashed), bool)
        for k in range(WINDOW_WORDS):
            covered[k:k + windows] |= repeated
        return int(covered.sum())


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextMeasures], bool]


def too_short(m: TextMeasures) -> bool:
    return m.n_words < 10


def repeats_itself(m: TextMeasures) -> bool:
    return 100 * m.n_repeat_words > 20 * m.n_words


def many_symbols(m: TextMeasures) -> bool:
    return 5 * m.n_symbols > m.n_words


def odd_word_length(m: TextMeasures) -> bool:
    return not 2 * m.n_words <= m.word_chars <= 20 * m.n_words


def many_repeated_lines(m: TextMeasures) -> bool:
    return len(m.lines) >= 4 and 2 * m.n_dup_lines > len(m.lines)


def stutters(m: TextMeasures) -> bool:
    """Over a third of the words repeat the word before them."""
    return 3 * sum(a == b for a, b in zip(m.words, m.words[1:])) > m.n_words


def mostly_capitals(m: TextMeasures) -> bool:
    """Over half of the words are written in capitals; scripts without capitals never are."""
    return 2 * sum(w.isupper() for w in m.text.split()) > m.n_words


BASE_RULES = (Rule("too_short", too_short), Rule("repeats_itself", repeats_itself))
RULES = (*BASE_RULES, Rule("many_symbols", many_symbols), Rule("odd_word_length", odd_word_length),
         Rule("many_repeated_lines", many_repeated_lines), Rule("stutters", stutters),
         Rule("mostly_capitals", mostly_capitals))


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """``rules`` by rejections per second on up to ``sample_rows`` rows, best first.

    The sample sets only the order. Without rows, the given order stays. Texts are tried where they are read, in as
    few partitions as hold enough of them; only the figures leave the tasks.
    """
    def trial(batches):
        import pandas as pd

        left = sample_rows
        for batch in batches:
            spent = []
            for text in batch["text"][:left]:
                for number, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected = rule.rejects(TextMeasures(text))
                    spent.append((number, int(rejected), time.perf_counter() - began))
            yield pd.DataFrame(spent, columns=["number", "rejected", "seconds"])
            left -= min(left, len(batch))
            if not left:
                return

    tried = (docs.select(F.col("text").cast("string")).mapInPandas(trial, "number int, rejected long, seconds double")
             .limit(sample_rows * len(rules)).collect())
    rejections, seconds = Counter(), Counter()
    for r in tried:
        rejections[r["number"]] += r["rejected"]
        seconds[r["number"]] += r["seconds"]
    gain = {number: rejections[number] / max(seconds[number], 1e-9) for number in seconds}
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain.get(k, 0)))


def keep_good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, all columns unchanged.

    Null and empty texts hold no words and are rejected as too short.
    """
    ordered = order_rules(docs, rules)

    def keep(batches):
        for batch in batches:
            verdicts = []
            for text in batch["text"]:
                measures = TextMeasures(text)
                verdicts.append(not any(rule.rejects(measures) for rule in ordered))
            yield batch[verdicts]

    return docs.mapInPandas(keep, docs.schema)


def measure_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's measures and verdict.

    Takes ``doc_id`` and ``text``. ``base_failed`` is the verdict of the two
    base rules (length and self-repetition), ``kept`` that of all ``rules``;
    rules past a document's first rejection are not asked.
    """
    ordered = order_rules(docs, tuple(r for r in rules if r not in BASE_RULES))
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measure(batches):
        import pandas as pd

        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].array, batch["text"]):
                m = TextMeasures(text)
                failed = any(rule.rejects(m) for rule in BASE_RULES)
                kept = not failed and not any(rule.rejects(m) for rule in ordered)
                rows.append((doc, *(getattr(m, f) for f in figures), failed, kept))
            yield pd.DataFrame(rows, columns=["doc_id", *figures, "base_failed", "kept"])

    columns = ", ".join(f"{f} long" for f in figures)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        measure, f"doc_id long, {columns}, base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document of the corpus."""
    return measure_documents(read_table(spark, root, "documents"))
