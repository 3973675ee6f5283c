"""Benchmark passages in training texts, found with an FM-index.

Each task cuts its documents into shards and builds an index over the words of
a shard: the suffix order gives the Burrows-Wheeler transform, a wavelet tree
over it answers how often a word occurs before a position, and a backward
search narrows the range of suffixes that start with a test phrase, one word
at a time from its end. Occurrences are located by walking back to the nearest
suffix whose position was kept, and overlapping ones merge into spans.

The test phrases are a query set that streams against all documents. They are
read and searched one block of bounded size after the other, and what one block
found is saved before the next is read. So neither a large benchmark nor a large
corpus has to fit anywhere.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusweave.llm.bpe import free_encoders
from corpusweave.session import saved

WINDOW = 13
#: Bytes of test phrases in a block, and words in a shard's index.
BLOCK_BYTES = 8 << 20
SHARD_WORDS = 1 << 18
#: Every suffix at a multiple of this position keeps its position.
KEEP_EVERY = 16
_GAP = 1

#: Bytes of words: digits, letters, anything beyond ASCII; A-Z becomes a-z.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class FMIndex:
    """Counts and locates phrases in a sequence of whole numbers from 1 up."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype("i8")
        n, step = len(text), 1
        # Prefix doubling: a suffix's rank is the place of the first one with the
        # same beginning. Only those that share theirs are sorted again, by what
        # follows it. None reaches the end, whose 0 occurs once.
        order, rank = np.argsort(text), np.empty(n, "i8")
        slots, key = np.arange(n), text[order]
        while len(slots):
            new = np.concatenate(([True], key[1:] != key[:-1]))
            rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
            slots = slots[~(new & np.append(new[1:], True))]
            key = rank[order[slots]] * n + rank[order[slots] + step] if len(slots) else key[:0]
            again = np.argsort(key)
            order[slots], key = order[slots][again], key[again]
            step *= 2
        self.last = text[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        kept = np.flatnonzero(order % KEEP_EVERY == 0)
        self.kept, self.places = kept, order[kept]
        # The wavelet tree, level by level from the highest bit: how many ones
        # come before each position, and where the ones start below.
        self.levels, level = [], self.last
        for bit in reversed(range(max(int(text.max()), 1).bit_length())):
            ones = (level >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones))).astype("i4"), int((~ones).sum())))
            level = np.concatenate((level[~ones], level[ones]))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            at = np.where(symbol >> bit & 1, zeros + ones[at], at - ones[at])
        return at

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The suffixes before ``at`` that ``symbol`` precedes, as a position
        in the range of suffixes that start with it."""
        return self.before[symbol] + self._down(symbol, at) - self._down(symbol, np.zeros_like(at))

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of phrases of one length (one in a row) as the phrase's
        row and the place of its first symbol. The symbol 0 occurs nowhere."""
        known = np.flatnonzero((phrases > 0).all(axis=1))
        low, high = np.zeros(len(known), "i8"), np.full(len(known), len(self.last), "i8")
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[known, column]
            low, high = self._step(symbol, low), self._step(symbol, high)
            some = high > low
            known, low, high = known[some], low[some], high[some]
        found = high - low
        row = np.repeat(known, found)
        at = np.repeat(low - np.concatenate(([0], np.cumsum(found)))[:-1], found) + np.arange(len(row))
        place, open_, steps = np.full(len(row), -1, "i8"), np.arange(len(row)), 0
        while len(open_):
            near = np.minimum(np.searchsorted(self.kept, at[open_]), len(self.kept) - 1)
            hit = self.kept[near] == at[open_]
            place[open_[hit]] = self.places[near[hit]] + steps
            open_ = open_[~hit]
            at[open_] = self._step(self.last[at[open_]], at[open_])
            steps += 1
        return row, place


class Phrases:
    """A block of test phrases: their word windows, and whose they are."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        codes: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            coded = [codes.setdefault(w, len(codes)) for w in words(text)]
            for at in range(max(1, len(coded) - window + 1) if coded else 0):
                owners.setdefault(tuple(coded[at : at + window]), set()).add(item)
        self.words = list(codes)
        self.by_length: dict[int, tuple[np.ndarray, list[set[str | None]]]] = {}
        for size in sorted({len(w) for w in owners}):
            same = [w for w in owners if len(w) == size]
            self.by_length[size] = np.array(same, "i8"), [owners[w] for w in same]

    def search(self, texts: list[list[bytes]]) -> Iterator[tuple[list[int], list[int], list[str | None]]]:
        """For each text the merged spans of words (starts and ends) that any
        window covers, and the items found."""
        codes: defaultdict[bytes, int] = defaultdict(lambda: len(codes) + _GAP + 1)
        lengths = np.fromiter(map(len, texts), "i8", len(texts))
        first = np.concatenate(([0], np.cumsum(lengths + 1)))
        # All texts, each with a symbol that no phrase has behind it.
        line = np.full(first[-1], _GAP, "i8")
        for at, text in zip(first, texts):
            line[at : at + len(text)] = np.fromiter(map(codes.__getitem__, text), "i8", len(text))
        covered, items = np.zeros(len(line) + 1, "i8"), [set() for _ in texts]
        if self.by_length:
            index = FMIndex(line)
            here = np.fromiter(map(codes.get, self.words, repeat(0)), "i8", len(self.words))
            for size, (phrases, owners) in self.by_length.items():
                row, place = index.find(here[phrases])
                np.add.at(covered, place, 1)
                np.add.at(covered, place + size, -1)
                where = np.searchsorted(first, place, side="right") - 1
                for text, phrase in set(zip(where.tolist(), row.tolist())):
                    items[text] |= owners[phrase]
        bounds = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(covered) > 0, [0]))))
        of = np.searchsorted(first, bounds[::2], side="right") - 1
        cut = np.searchsorted(of, np.arange(len(texts) + 1))
        for n in range(len(texts)):
            spans = bounds[2 * cut[n] : 2 * cut[n + 1]] - first[n]
            yield spans[::2].tolist(), spans[1::2].tolist(), sorted(i for i in items[n] if i is not None)


def _shards(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    shard, size = [], 0
    for text in texts:
        shard.append(words(text))
        size += len(shard[-1])
        if size >= SHARD_WORDS:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _blocks(phrases: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The phrases in blocks of bounded size; one empty block if there are none."""
    block, size, some = [], 0, False
    for row in phrases.toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size, some = [], 0, True
    if block or not some:
        yield block


def merged(starts: list[int], ends: list[int]) -> tuple[list[int], list[int]]:
    """The union of spans, as disjoint spans in order."""
    out: list[list[int]] = []
    for start, end in sorted(zip(starts, ends)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [s for s, _ in out], [e for _, e in out]


def find_passages(
    docs: DataFrame,
    phrases: DataFrame,
    text_col: str = "text",
    phrase_id: str = "item_id",
    phrase_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """The rows of ``docs`` with ``n_words``, ``span_starts``, ``span_ends`` and
    ``items``.

    A phrase is looked for by each of its runs of ``window`` words, or whole if
    it is shorter; one without words is never found. The spans count words from
    0, end before their end, don't overlap and cover every word of every
    occurrence; ``items`` holds the distinct ids found, as text, in order. A
    null text has no words; a phrase without an id marks spans only. Input
    columns named like a result column are replaced."""

    def searcher(block: list[tuple[str | None, str | None]]):
        wanted = Phrases(block, window)

        @F.pandas_udf("n_words long, starts array<int>, ends array<int>, items array<string>")
        def search(texts: pd.Series) -> pd.DataFrame:
            free_encoders()
            rows = [(len(t), *found) for shard in _shards(texts) for t, found in zip(shard, wanted.search(shard))]
            return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

        return search(F.col(text_col))

    @F.pandas_udf("starts array<int>, ends array<int>")
    def union(starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([merged(s, e) for s, e in zip(starts, ends)], columns=["starts", "ends"])

    out = None
    for block in _blocks(phrases.select(F.col(phrase_id).cast("string"), phrase_text)):
        if out is None:
            out = docs.withColumn("__found", searcher(block))
            continue
        out = saved(out).withColumn("__next", searcher(block))
        both = lambda field: F.concat(F.col("__found")[field], F.col("__next")[field])
        out = out.withColumn("__spans", union(both("starts"), both("ends")))
        found = F.struct("__found.n_words", "__spans.starts", "__spans.ends", F.array_distinct(both("items")).alias("items"))
        out = out.withColumn("__found", found).drop("__next", "__spans")
    return out.withColumns({
        "n_words": F.col("__found.n_words"),
        "span_starts": F.col("__found.starts"),
        "span_ends": F.col("__found.ends"),
        "items": F.array_sort("__found.items"),
    }).drop("__found")


def judged(found: DataFrame) -> DataFrame:
    """Adds ``n_hit`` (words in spans) and ``contaminated``: at least one word
    in twenty is part of a benchmark passage."""
    n_hit = F.aggregate(F.arrays_zip("span_starts", "span_ends"), F.lit(0).cast("bigint"), lambda n, s: n + s["span_ends"] - s["span_starts"])
    return found.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )
