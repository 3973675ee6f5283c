"""Phrases whose words stand together more strictly than others.

Runs of up to three words are counted in a HAT-trie: a shallow trie over word
ids whose leaves are hash tables. The root leads from a first word to a table of
what follows it, and a table that grows too large bursts into one for each
second word. A trie that is full hands out its subtrees whole, as sorted runs of
counts, and starts again. What begins with the same two words goes to one
prefix partition, where the runs of all tasks are merged.

Only runs of three words are counted, with blanks behind the end of a piece of
text. Shorter phrases are beginnings of these, so their counts are the totals
of subtrees.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusweave.session import saved

#: Entries of a hash table that bursts and of tries that are full, and bytes read at once.
BURST, FULL, AT_ONCE = 20_000, 1_000_000, 2 << 20
#: Prefix partitions in each of Spark's partitions, merged one after another.
PREFIXES = 8
_ID_BITS = 21
_RUNS = "prefix int, lang string, begins string, thirds string, times binary"
_COUNTS = "lang string, first string, second string, third string, n long"
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: A-Z in lower case, and every character that ends a piece as a full stop.
_CUT = bytes.maketrans(string.ascii_uppercase.encode() + b",;:!?\n\x0b\x0c\r", string.ascii_lowercase.encode() + b"." * 9)
UNDETERMINED = "und"
RESULT = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


class HatTrie:
    """Counts of three word ids in a row, the last two of which may be blank (0)."""

    def __init__(self):
        self.root: dict[int, dict] = {}
        self.burst: set[int] = set()
        self.size = 0

    def add(self, runs: np.ndarray) -> None:
        """Counts runs, each given as one number of three ids."""
        runs.sort()  # one hash table after another
        root, burst = self.root, self.burst
        for first, rest in zip((runs >> 2 * _ID_BITS).tolist(), (runs & (1 << 2 * _ID_BITS) - 1).tolist()):
            table = root.get(first)
            if table is None:
                table = root[first] = {}
            elif first in burst:
                table = table.setdefault(rest >> _ID_BITS, {})
            if rest in table:
                table[rest] += 1
                continue
            table[rest] = 1
            self.size += 1
            if len(table) > BURST and first not in burst:
                parts = defaultdict(dict)
                for key, n in table.items():
                    parts[key >> _ID_BITS][key] = n
                root[first] = dict(parts)
                burst.add(first)

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """All runs in order, subtree behind subtree, and how often they occur."""
        runs, times = [], []
        for first, table in self.root.items():
            for leaf in table.values() if first in self.burst else [table]:
                runs.append((first, len(leaf)))
                times += leaf.items()
        firsts, sizes = np.array(runs, "i8").reshape(-1, 2).T
        rest, n = np.array(times, "i8").reshape(-1, 2).T
        runs = np.repeat(firsts << 2 * _ID_BITS, sizes) | rest
        order = np.argsort(runs)
        return runs[order], n[order]


class PhraseCounter:
    """Counts the phrases of texts, in a trie for each language."""

    def __init__(self, prefixes: int):
        self.prefixes = prefixes
        self._start()

    def _start(self) -> None:
        self.tries: dict[str, HatTrie] = defaultdict(HatTrie)
        self.ids: dict[bytes, int] = defaultdict(count(1).__next__, {b".": 0})

    def add(self, lang: str, text: bytes) -> None:
        """Counts a text, whose pieces end at full stops."""
        words = text.replace(b".", b" . ").split()
        ids = np.zeros(len(words) + 2, "i8")
        ids[:-2] = np.fromiter(map(self.ids.__getitem__, words), "i8", len(words))
        first, second, third = ids[:-2], ids[1:-1], np.where(ids[1:-1], ids[2:], 0)
        self.tries[lang].add(((first << _ID_BITS | second) << _ID_BITS | third)[first > 0])

    def full(self) -> bool:
        return sum(t.size for t in self.tries.values()) >= FULL or len(self.ids) + AT_ONCE // 2 >= 1 << _ID_BITS

    def spilled(self) -> Iterator[pa.RecordBatch]:
        """All runs so far, with totals: of a first word alone, and of a language
        (no word at all)."""
        words = [b"", *list(self.ids)[1:]]
        names, hashes = pa.array(words, "binary").cast("string"), np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))
        for lang, trie in self.tries.items():
            if not trie.size:
                continue
            runs, n = trie.runs()
            first = runs >> 2 * _ID_BITS
            starts = np.flatnonzero(np.diff(first, prepend=-1))
            # A word before a blank is only part of its own total.
            inside = runs & (1 << 2 * _ID_BITS) - 1 > 0
            alone = first[starts] << 2 * _ID_BITS
            yield self._packed(lang, names, hashes, np.concatenate(([0], alone, runs[inside])), np.concatenate(([n.sum()], np.add.reduceat(n, starts), n[inside])))
        self._start()

    def _packed(self, lang: str, names: pa.Array, hashes: np.ndarray, runs: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        """A row for each prefix partition, with its runs one behind another."""
        first, second, third = (runs >> shift & (1 << _ID_BITS) - 1 for shift in (2 * _ID_BITS, _ID_BITS, 0))
        mixed = (hashes[first] * _MIX + hashes[second]) * _MIX + np.uint64(xxhash.xxh64_intdigest(lang))
        prefix = (mixed >> np.uint64(33)).astype("i8") % self.prefixes
        order = np.argsort(prefix, kind="stable")
        edges = np.flatnonzero(np.diff(prefix[order], prepend=-1, append=-1))
        word = lambda ids: names.take(pa.array(ids[order]))
        lines = lambda column: pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, "int32"), column), "\n")
        counts, bounds = times[order].astype("<u8"), edges.tolist()
        columns = [
            pa.array(prefix[order][edges[:-1]], "int32"),
            pa.array([lang] * (len(edges) - 1), "string"),
            lines(pc.binary_join_element_wise(word(first), word(second), " ")),
            lines(word(third)),
            pa.array([counts[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], "binary"),
        ]
        return pa.RecordBatch.from_arrays(columns, ["prefix", "lang", "begins", "thirds", "times"])


def _parts(text: bytes) -> Iterator[bytes]:
    """A long text cut behind ends of pieces."""
    at = 0
    while len(text) - at > AT_ONCE:
        stop = text.find(b".", at + AT_ONCE // 2) + 1 or len(text)
        yield text[at:stop]
        at = stop
    yield text[at:]


def _runs(batches: Iterator[pa.RecordBatch], prefixes: int) -> Iterator[pa.RecordBatch]:
    counter, waiting, size = PhraseCounter(prefixes), defaultdict(list), 0
    for rows in batches:
        for lang, text in zip(rows["lang"].to_pylist(), rows["text"].to_pylist()):
            for part in _parts((text or "").encode("utf-8", "replace").translate(_CUT)):
                waiting[lang].append(part)
                size += len(part)
                if size >= AT_ONCE:
                    for of, parts in waiting.items():
                        counter.add(of, b".".join(parts))
                    waiting, size = defaultdict(list), 0
                    if counter.full():
                        yield from counter.spilled()
    for of, parts in waiting.items():
        counter.add(of, b".".join(parts))
    yield from counter.spilled()


def _merged(runs: list[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """What occurs ``least`` times in the runs of one prefix partition."""
    rows = pa.Table.from_batches(runs)
    begins, thirds = (pc.split_pattern(rows[c].combine_chunks(), "\n") for c in ("begins", "thirds"))
    times = np.concatenate([np.frombuffer(t, "<u8") for t in rows["times"].to_pylist()]).astype("i8")
    langs = rows["lang"].combine_chunks().take(pc.list_parent_indices(begins))
    all_ = pa.table({"lang": langs, "begins": pc.list_flatten(begins), "third": pc.list_flatten(thirds), "n": times})
    triples = all_.group_by(["lang", "begins", "third"]).aggregate([("n", "sum")]).rename_columns(["lang", "begins", "third", "n"])
    shorter = triples.group_by(["lang", "begins"]).aggregate([("n", "sum")]).rename_columns(["lang", "begins", "n"])
    triples = triples.filter((pc.field("n") >= least) & (pc.field("third") != ""))
    # The number of a language's words stays however low it is.
    shorter = shorter.filter((pc.field("n") >= least) | (pc.field("begins") == " "))
    for found in (triples, shorter):
        words = [b.split(" ") for b in found["begins"].to_pylist()]
        third = found["third"] if "third" in found.column_names else pa.nulls(len(found), "string")
        out = pa.table({"lang": found["lang"], "first": pa.array([a or None for a, _ in words], "string"), "second": pa.array([b or None for _, b in words], "string"), "third": third, "n": found["n"]})
        yield from out.combine_chunks().to_batches()


def _by_prefix(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Merges the prefix partitions of a task in turn; their rows come in order."""
    runs, prefix = [], None
    for rows in batches:
        for at, now in enumerate(rows["prefix"].to_pylist()):
            if now != prefix and runs:
                yield from _merged(runs, least)
                runs = []
            prefix = now
            runs.append(rows.slice(at, 1))
    if runs:
        yield from _merged(runs, least)


def phrase_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10) -> DataFrame:
    """``lang, first, second, third, n`` for every run of up to three words that
    occurs at least ``least`` times in pieces of text. Shorter runs have null for
    the words they lack; one without any word is the language's number of words."""
    texts = docs.select(F.coalesce(lang_col, F.lit(UNDETERMINED)).alias("lang"), F.col(text_col).alias("text"))
    prefixes = PREFIXES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = texts.mapInArrow(lambda batches: _runs(batches, prefixes), _RUNS)
    together = runs.repartition("prefix").sortWithinPartitions("prefix")
    return together.mapInArrow(lambda batches: _by_prefix(batches, least), _COUNTS)


def _score(left: str, right: str) -> Column:
    """``1000000 * a * a / (left * right)`` without its fraction, exactly."""
    wide = lambda c: f"cast({c} as decimal(19, 0))"
    return F.expr(f"({wide('a')} * {wide('a')} * 1000000) div ({wide(left)} * {wide(right)})")


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, covered: int = 50, best: int = 2000
) -> DataFrame:
    """The ``best`` phrases of two or three words in each language: ``lang, rank,
    phrase, a, l, r, n, score``.

    ``a`` is how often a phrase occurs (``least`` times or more), ``l`` and ``r``
    how often the two parts do that it is cut into, and ``n`` the number of words
    of the language. ``score`` is a million times ``a * a / (l * r)``, without
    its fraction, at the cut where that is least. Phrases of which at least
    ``covered`` in a hundred lie in one longer phrase are left out.

    Words are separated by spaces and tabs and compared without the case of A-Z;
    phrases don't reach over punctuation or line breaks. Equal scores are ranked
    by ``a``, then in order of the phrase. Null texts count as empty, a null
    language as ``und``; other columns are ignored."""
    counts = saved(phrase_counts(docs, text_col, lang_col, least))
    sizes = counts.where("first is null").groupBy("lang").agg(F.sum("n").alias("n"))
    words = counts.where("first is not null and second is null")
    word = lambda name, total: words.select("lang", F.col("first").alias(name), F.col("n").alias(total))
    pairs = counts.where("second is not null and third is null").drop("third").withColumnRenamed("n", "a")
    pair = lambda first, second, total: pairs.select("lang", F.col("first").alias(first), F.col("second").alias(second), F.col("a").alias(total))
    triples = counts.where("third is not null").withColumnRenamed("n", "a")

    inside = triples.select("lang", "a", F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("of"))
    longest = inside.groupBy("lang", "of.first", "of.second").agg(F.max("a").alias("longest"))
    free = pairs.join(longest, ["lang", "first", "second"], "left").where(100 * F.coalesce("longest", F.lit(0)) < covered * F.col("a"))
    two = free.join(word("first", "l"), ["lang", "first"]).join(word("second", "r"), ["lang", "second"])
    two = two.select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", _score("l", "r").alias("score"))

    cut = triples.join(pair("second", "third", "end"), ["lang", "second", "third"]).join(pair("first", "second", "begin"), ["lang", "first", "second"])
    cut = cut.join(word("first", "one"), ["lang", "first"]).join(word("third", "last"), ["lang", "third"])
    cut = cut.withColumn("early", _score("one", "end")).withColumn("late", _score("begin", "last"))
    at_first = F.col("early") <= F.col("late")
    either = lambda a, b, name: F.when(at_first, F.col(a)).otherwise(F.col(b)).alias(name)
    three = cut.select(
        "lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", either("one", "begin", "l"), either("end", "last", "r"), either("early", "late", "score")
    )

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionByName(three).withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= best)
    return ranked.join(sizes, "lang").select(RESULT)
