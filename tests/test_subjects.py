"""Keywords, phrases, trends and clusters against plain Python, on invented lines."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest

from corpusweave.operators.association import phrases, trending_terms
from corpusweave.operators.weighting import keywords


def split(text):
    if text is None or (text and not text.strip(" ")):
        return []
    return text.rstrip(" ").split(" ")


def ratio(table):
    total = sum(map(sum, table))
    cells = [(o, sum(row), sum(r[c] for r in table)) for row in table for c, o in enumerate(row)]
    return round(2 * sum(o * math.log(o * total / (r * c)) for o, r, c in cells if o), 6)


def invented(seed, n):
    draw = random.Random(seed)
    words = ["the", "The", "of", "", *[f"w{i}" for i in range(30)]]
    chosen = lambda: draw.choices(words, [40, 5, 20, 3, *[30 / (i + 1) for i in range(30)]], k=draw.randint(1, 12))
    return [" ".join(chosen() + ["new", "york"] * draw.randint(0, 1)) for _ in range(n)] + ["", "   ", "the", "the  the", None]


def test_keywords(spark):
    texts = dict(enumerate(invented(1, 80)))
    counts = {k: Counter(split(t)) for k, t in texts.items()}
    df = Counter(t for c in counts.values() for t in c)
    want = {}
    for key, c in counts.items():
        scores = [((0.5 + 0.5 * n / max(c.values())) * math.log(len(texts) / df[t]), t) for t, n in c.items()]
        want |= {(key, rank): (t, s) for rank, (s, t) in enumerate(sorted(scores, key=lambda x: (-x[0], x[1]))[:10], 1)}
    docs = spark.createDataFrame(list(texts.items()), "key long, text string")
    for parts in (None, 11):
        found = keywords(docs, keys=["key"], parts=parts)
        got = {(r.key, r.rank): (r.term, r.tfidf) for r in found.collect()}
        assert got.keys() == want.keys()
        assert all(got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], abs_tol=1e-12) for k in want)
    assert found.rdd.getNumPartitions() == 11


def test_phrases(spark):
    texts = invented(2, 300)
    pairs = Counter(p for t in texts for p in zip(split(t), split(t)[1:]))
    total, firsts, seconds = sum(pairs.values()), Counter(), Counter()
    for (a, b), n in pairs.items():
        firsts[a] += n
        seconds[b] += n
    want = {}
    for (a, b), n in pairs.items():
        f, s = firsts[a], seconds[b]
        score = ratio([[n, f - n], [s - n, total - f - s + n]])
        if n >= 5 and n > f * s / total and score >= 10.83:
            want[a, b] = (n, f * s / total, score)
    got = {(r["first"], r["second"]): (r.n, r.expected, r.score) for r in phrases(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert ("new", "york") in want and got.keys() == want.keys()
    assert all(got[p] == pytest.approx(want[p], abs=2e-6) for p in want)


def test_trending_terms(spark):
    draw = random.Random(3)
    first = dt.date(2024, 2, 27)
    rows = [(t, first + dt.timedelta(days=draw.choice([0, 1, 2, 5]))) for t in invented(3, 300)] + [("the new", None)]
    rows += [("storm storm warning", first + dt.timedelta(days=5))] * 6
    held, sizes = defaultdict(Counter), Counter(d for _, d in rows if d)
    for text, day in rows:
        held[day].update(set(split(text)))
    want = []
    for day in sorted(sizes)[1:]:
        earlier = [d for d in sizes if d < day]
        a, b, ranked = sizes[day], sum(sizes[d] for d in earlier), []
        for term, n in held[day].items():
            before = sum(held[d][term] for d in earlier)
            if n / a > before / b:
                ranked.append((-ratio([[n, a - n], [before, b - before]]), term, n, before))
        want += [(day, rank, t, n, m) for rank, (_, t, n, m) in enumerate(sorted(ranked)[:10], 1)]
    got = trending_terms(spark.createDataFrame(rows, "text string, day date")).orderBy("day", "rank").collect()
    assert [tuple(r)[:5] for r in got] == want
    assert (first + dt.timedelta(days=5), "storm") in {(r[0], r[2]) for r in want}


def vectors(rows):
    out = defaultdict(dict)
    for key, term, weight in rows:
        if weight > 0:
            out[key][term] = weight
    return {k: {t: w / math.sqrt(sum(x * x for x in v.values())) for t, w in v.items()} for k, v in out.items()}
