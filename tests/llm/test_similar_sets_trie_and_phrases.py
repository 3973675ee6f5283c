"""Near-duplicate sets, conversation beginnings and phrases against plain
versions, on small rows that each test makes up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusweave.llm import minmax, phrases, turntrie


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def grouped(links, members):
    """The least member that each member reaches."""
    found = {m: m for m in members}

    def top(m):
        while found[m] != m:
            m = found[m]
        return m

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        found[b] = a
    return {m: top(m) for m in members}


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def families():
    """Invented texts: families of copies with a few words changed, at and
    around the limit, chains of changes, and odd rows."""
    draw, texts = random.Random(8), []
    for _ in range(6):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([6, 40, 200]))]
        texts += [" ".join(edited(draw, words, draw.randint(0, max(1, len(words) // 50)))) for _ in range(25)]
        for _ in range(10):  # each a little further from the first
            words = edited(draw, words, 1)
            texts.append("  ".join(words).upper())
    texts += ["", None, " \n\t", "one two", "ONE two", "two one", "one two three four five", "one two three four five six", "tail " * 60_000]
    return [(n, t) for n, t in enumerate(texts)] + [(3, texts[3])] * 3


def test_similar_sets(spark, families):
    sets = {}
    for n, text in families:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text)) if w]
        sets[n] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = grouped(links, sets)
    assert 10 < len(set(expected.values())) < len(sets) - 100
    docs = spark.createDataFrame([(n, t, "x", n) for n, t in families], "doc_id long, text string, component string, Row long").repartition(5)
    got = minmax.near_duplicates(docs)
    assert got.columns == ["doc_id", "Row", "n_shingles", "component", "component_id"]
    assert Counter((r.doc_id, r.Row, r.n_shingles, r.component_id) for r in got.collect()) == Counter((n, n, len(sets[n]), expected[n]) for n, _ in families)


def test_groups_that_only_later_comparisons_join(spark):
    """Sets 1 and 4 aren't like the rest of their bucket; 5 has another sketch."""
    sets = [(1, 1), (2, 2), (3, 2), (4, 4), (5, 5)]
    rows = [(b << 32, s, 10, c, 2, [-(s == 5)] * 32, [s] * 30 + [-7, 9]) for b in (-7, 9) for s, c in sets]
    met = spark.createDataFrame(rows, "bucket long, set long, n_shingles long, component long, main long, sketch array<long>, bands array<int>")
    # They share two buckets, but each pair is made once.
    assert sorted(tuple(sorted(p)) for p in minmax._between_groups(met, 85).collect()) == [(1, 2), (1, 3), (1, 4), (2, 4), (3, 4)]


def test_sketches_are_close_where_sets_are():
    draw = np.random.default_rng(1)
    apart = lambda a, b: int(np.bitwise_count(np.bitwise_xor(*[s.view("u8") for s in minmax._sketches([a, b])])).sum())
    for size in (200, 3000):
        whole, part = draw.integers(0, 1 << 63, size * 20, dtype="u8"), size * 8 // 100
        # Of all that either has, both have 85 in a hundred.
        assert all(apart(whole[at : at + size], whole[at + part : at + size + part]) <= minmax._most_bits(85) for at in range(0, size * 18, size))
        assert apart(whole[:size], whole[size : 2 * size]) > 900


def test_similar_sets_of_odd_tables(spark):
    odd = spark.createDataFrame([(None, "a b"), (None, None), (5, "a b"), (7, "A  b"), (7, None)], "doc_id long, text string")
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in minmax.near_duplicates(odd).collect()) == Counter([(None, 1, 5), (None, 0, None), (5, 1, 5), (7, 1, 5), (7, 0, 7)])
    assert minmax.near_duplicates(odd.limit(0)).count() == 0


def beginnings(conversations):
    """The trie's nodes by plain dictionaries."""
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                below[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in below[node]) or 1
        saved[node] = sum(saved[c] for c in below[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield min(convs), len(node), parent, len(convs), len(below[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()


@pytest.mark.parametrize("ids_at_once", [3, 50_000])
@pytest.mark.parametrize("ranges", ["1", "8"])
def test_conversation_trie(spark, monkeypatch, ids_at_once, ranges):
    monkeypatch.setattr(turntrie, "_IDS_AT_ONCE", ids_at_once)
    draw = random.Random(12)
    # Conversations made up for this test; a third of them are the same.
    said = [("user", "Hi"), ("user", ""), ("", "user"), ("assistant", "Hé!"), ("assistant", "Well, " * 50)]
    conversations = {c: [said[0], said[3], said[4]] if c % 3 == 0 else [draw.choice(said) for _ in range(draw.randint(0, 6))] for c in range(-5, 400)}
    conversations[1000] = [draw.choice(said) for _ in range(3000)]
    rows = [(c, n if n else None, role or None, text or None, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "y") for c in conversations] + [(None, 1, "user", "No conversation", "z")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        found = turntrie.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(3)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert Counter(map(tuple, found)) == Counter(beginnings(conversations))


def test_empty_trie(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turntrie.conversation_trie(none).count() == 0


def plain_collocations(docs, least, covered, best):
    times, sizes = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = [w for w in re.split(r"[\x20\x09]+", piece) if w]
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                times[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in times.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = [f[p] for p in f if len(p) == 3 > len(phrase) and f[p] >= least and phrase in (p[:2], p[1:])]
            if any(100 * n >= covered * a for n in longer):
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:best], 1):
            yield lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score


@pytest.mark.parametrize("limits", [(20_000, 1_500_000, 2 << 20), (2, 40, 300)])
def test_collocations(spark, monkeypatch, limits):
    for name, value in zip(("BURST", "FULL", "AT_ONCE"), limits):
        monkeypatch.setattr(phrases, name, value)
    draw = random.Random(13)
    # Invented texts over few words, so that phrases come back.
    words = ["a", "B", "b", "é", "É", "new york", "new york city", "x y", "\x1c", "|"]
    docs = [(draw.choice(["en", "de", None]), "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ". ", ",", "\r\n", "  "]) for _ in range(draw.randint(0, 80)))) for _ in range(200)]
    docs += [("en", None), (None, ""), ("xx", "..."), ("fr", "la la " * 3000), ("yy", "once only")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n long").repartition(4)
    got = phrases.collocations(frame, least=4, covered=50, best=30)
    assert Counter(map(tuple, got.collect())) == Counter(plain_collocations(docs, 4, 50, 30))


def test_scores_are_exact(spark):
    row = spark.createDataFrame([(3_000_000_019, 3_000_000_021, 3_000_000_023)], "a long, l long, r long")
    assert row.select(phrases._score("l", "r")).first()[0] == 10**6 * 3_000_000_019**2 // (3_000_000_021 * 3_000_000_023)


def test_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None), ("en", "one two")], "lang string, text string")).count() == 0
