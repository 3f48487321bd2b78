"""Passages that repeat a few words over and over, found with an enhanced suffix array.

A run is a longest stretch of words in which every word equals the one a fixed number of
words (the period) before it. Its last two periods form a square whose next word breaks
the pattern, a *branching* square: its two halves follow each other in the text and lie
in different children of one interval of the suffix array, whose common prefix is as
long as the period. So the intervals are walked, and all suffixes but those of the largest
child ask the inverse suffix array whether the suffix one period before or after them lies in
the same interval but in another child. Rotating a square to the left as far as the words
repeat gives its run. Many documents share one suffix array, each sorted by itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

LEAST_WORDS = 6
LEAST_PERIODS = 4
WORDS_AT_ONCE = 200_000
RUNS = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def suffix_array(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted suffixes of documents set one after another, and the ranks that sorted them.

    ``words`` are word numbers and ``doc`` the document of each. Suffixes are sorted by document,
    then by words. Rank table k orders suffixes by their first 2**k words; it has one more entry for the
    end. Only suffixes that are not alone yet are sorted again, by twice as many words each time.
    """
    n = len(words)
    end = np.searchsorted(doc, doc, side="right")
    key = doc.astype(np.int64) * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(key, kind="stable")
    place = np.arange(n)
    rank = np.full(n + 1, -1)
    open_, keys, depth, ranks = place, key[order], 1, []
    while True:
        first = np.ones(len(open_), bool)
        first[1:] = keys[1:] != keys[:-1]
        rank[order[open_]] = np.maximum.accumulate(np.where(first, open_, 0))
        ranks.append(rank.copy())
        alone = first & np.append(first[1:], True)
        open_ = open_[~alone]
        if not len(open_):
            return order, ranks
        suffixes = order[open_]
        later = suffixes + depth
        keys = rank[suffixes] * (n + 1) + np.where(later < end[suffixes], rank[np.minimum(later, n)] + 1, 0)
        again = np.argsort(keys, kind="stable")
        order[open_], keys = suffixes[again], keys[again]
        depth *= 2


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many words each sorted suffix shares with the one before it; 0 across documents."""
    shared = np.zeros(len(order), np.int64)
    near = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]]) + 1
    a, b, length = order[near - 1].copy(), order[near].copy(), np.zeros(len(near), np.int64)
    for k in reversed(range(len(ranks))):
        step = (ranks[k][a] == ranks[k][b]).astype(np.int64) << k
        a, b, length = a + step, b + step, length + step
    shared[near] = length
    return shared


def children(shared: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """The children of all intervals of ``least`` suffixes or more, each interval's largest left out.

    Returns the ends of each child, the ends of its interval and the length of the prefix that
    the interval shares.
    """
    lengths = shared.tolist()
    before, after = [0] * len(lengths), [len(lengths)] * len(lengths)
    larger: list[int] = []
    for k, length in enumerate(lengths):  # the next cut that is no deeper, and the last one that is less deep
        while larger and lengths[larger[-1]] >= length:
            after[larger.pop()] = k
        if length:
            before[k] = larger[-1] if larger else 0
        larger.append(k)
    cut = np.flatnonzero(shared)
    low, until, depth = np.array(before)[cut], np.array(after)[cut], shared[cut]
    by_interval = np.lexsort((cut, depth, low))
    cut, low, until, depth = cut[by_interval], low[by_interval], until[by_interval], depth[by_interval]
    new = np.ones(len(cut), bool)
    new[1:] = (low[1:] != low[:-1]) | (depth[1:] != depth[:-1])
    number = np.cumsum(new) - 1
    last = np.append(np.flatnonzero(new)[1:] - 1, len(cut) - 1) if len(cut) else np.zeros(0, int)
    high = until[last]
    # Besides the child after each cut, an interval has one before its first cut.
    start, stop = np.concatenate([low[new], cut]), np.concatenate([cut[new], until])
    number = np.concatenate([np.arange(len(high)), number])
    low, depth, high = low[new][number], depth[new][number], high[number]
    by_size = np.lexsort((stop - start, number))
    largest = np.append(number[by_size][1:] != number[by_size][:-1], True)[:len(by_size)]
    small = by_size[~largest]
    small = small[(high - low)[small] >= least]
    return start[small], stop[small], low[small], high[small], depth[small]


def branching_squares(order: np.ndarray, place: np.ndarray, shared: np.ndarray, periods: int) -> np.ndarray:
    """Rows ``end, period`` of all branching squares that end ``periods`` equal blocks, sorted."""
    start, stop, low, high, depth = children(shared, periods)
    sizes = stop - start
    which = np.repeat(np.arange(len(sizes)), sizes)
    suffix = order[np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[which]]
    start, stop, low, high, depth = (x[which] for x in (start, stop, low, high, depth))

    def inside(position, low, high):
        found = place[np.clip(position, 0, len(place) - 1)]
        return (position >= 0) & (position < len(place)) & (low <= found) & (found < high)

    squares = []
    for other, first in ((suffix + depth, suffix), (suffix - depth, suffix - depth)):
        hit = inside(other, low, high) & ~inside(other, start, stop)
        for k in range(1, periods - 1):  # the blocks before the square
            hit[hit] = inside(first[hit] - k * depth[hit], low[hit], high[hit])
        squares.append(np.stack([first[hit] + 2 * depth[hit], depth[hit]], axis=1))
    return np.unique(np.concatenate(squares), axis=0)


def repeats_from(words: np.ndarray, start: int, period: int, least: int) -> int:
    """Where the stretch that reaches ``start`` begins, going left but not beyond ``least``."""
    step = 64
    while start > least:
        low = max(least, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 2 * step
    return start


def find_runs(words: np.ndarray, doc: np.ndarray, least_words: int = LEAST_WORDS,
              periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of at least ``periods`` periods and ``least_words`` words as ``(start, end, smallest period)``."""
    if not len(words):
        return []
    order, ranks = suffix_array(words, doc)
    begins = np.searchsorted(doc, doc)
    runs: list[tuple[int, int, int]] = []
    at_end: list[tuple[int, int]] = []
    last_end = -1
    for end, period in branching_squares(order, ranks[-1][:-1], common_prefixes(order, ranks), periods).tolist():
        if end != last_end:
            last_end, at_end = end, []
        known = end - periods * period
        # A multiple of a run's period finds the same run again.
        if any(period % smaller == 0 and start <= known for start, smaller in at_end):
            continue
        start = repeats_from(words, known, period, int(begins[known]))
        at_end.append((start, period))
        if end - start >= least_words:
            runs.append((start, end, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def some_at_once(texts: Iterable[str | None], limit: int) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in lists of texts with about ``limit`` words together."""
    held, n = [], 0
    for text in texts:
        held.append((text or "").encode().split())  # bytes are split at ASCII white space only
        n += len(held[-1])
        if n >= limit:
            yield held
            held, n = [], 0
    if held:
        yield held


def collapsed_texts(texts: Iterable[str | None], least_words: int = LEAST_WORDS,
                    periods: int = LEAST_PERIODS) -> Iterator[tuple[list[dict], str]]:
    """The runs of each text and what is left of it once each run keeps only its first period."""
    for some in some_at_once(texts, WORDS_AT_ONCE):
        sizes = np.array([len(words) for words in some])
        numbers = pd.factorize(np.array([word for words in some for word in words], dtype=object))[0]
        begins = np.cumsum(sizes) - sizes
        runs = [[] for _ in some]
        for start, end, period in find_runs(numbers, np.repeat(np.arange(len(some)), sizes), least_words, periods):
            k = int(np.searchsorted(begins, start, side="right")) - 1
            runs[k].append({"start": start - int(begins[k]), "length": end - start, "period": period})
        for words, found in zip(some, runs):
            if found:
                kept = np.ones(len(words), bool)
                for run in found:
                    kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
                words = [words[k] for k in np.flatnonzero(kept)]
            yield found, b" ".join(words).decode()


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> DataFrame:
    """``docs`` with ``runs``, and with ``text`` left with the first period of each run.

    Words are what white space of ASCII separates; the text's words are joined by single spaces. ``runs``
    are ``start, length, period`` in words, ordered by start, then period; a run has at least
    ``periods`` periods and ``least_words`` words, and overlapping runs are all listed. Null and empty
    texts have no runs and become empty. Rows are treated one by one, so repeated rows and ids do no harm;
    other columns stay, an earlier ``runs`` is replaced. No row is shuffled.
    """
    docs = docs.drop("runs")
    schema = StructType([*(StructField(f.name, StringType()) if f.name == "text" else f for f in docs.schema),
                         StructField("runs", RUNS)])

    def collapse(batches):
        for batch in batches:
            found = list(collapsed_texts(batch["text"], least_words, periods))
            yield batch.assign(text=[text for _, text in found],
                               runs=pd.Series([runs for runs, _ in found], index=batch.index, dtype=object))

    return docs.mapInPandas(collapse, schema)
