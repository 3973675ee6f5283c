"""MinHash signatures of batches of set members."""

import tracemalloc

import numpy as np
import pandas as pd

from corpusweave.functions.hashing import HashFamily, merge_signatures, partial_signatures


def test_a_batch_is_not_hashed_with_all_functions_at_once():
    family = HashFamily.generated(256, "test")
    draw = np.random.default_rng(1)
    batches = [pd.DataFrame({"key": draw.integers(0, 50, 10_000), "code": draw.integers(0, 2**31 - 2, 10_000)}) for _ in range(2)]
    tracemalloc.start()
    partial = pd.concat(partial_signatures(family)(iter(batches))).sort_values("key", ignore_index=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10_000 * 256 * 8
    got = {k: s.tolist() for found in merge_signatures(iter([partial])) for k, s in zip(found["key"], found["signature"])}
    a, b, m = (np.array(v)[:, None] for v in (family.a, family.b, family.m))
    assert got == {k: ((a * codes.to_numpy() + b) % m).min(axis=1).tolist() for k, codes in pd.concat(batches).groupby("key")["code"]}


def test_partial_signatures_merge_across_batches():
    rows = pd.DataFrame({"key": np.arange(5000) // 3, "signature": [np.array([i % 7, -i]) for i in range(5000)]})
    got = [row for found in merge_signatures(iter([rows[:2500], rows[:0], rows[2500:]])) for row in zip(found["key"], found["signature"])]
    assert [(k, *s) for k, s in got] == [(k, min(i % 7 for i in own), -own[-1]) for k, own in ((k, range(3 * k, min(3 * k + 3, 5000))) for k in range(1667))]
