import itertools
import math
from fractions import Fraction

from pyspark.sql import functions as F

from corpusweave.functions.hashing import HashFamily, minhash_kernel
from corpusweave.operators import graph
from corpusweave.operators import similarity as sim

import numpy as np
import pandas as pd


def _members(spark, sets):
    rows = [(k, e) for k, es in sets.items() for e in es]
    return spark.createDataFrame(rows, "set_id string, element bigint")


def test_jaccard_pairs_worked_example(spark):
    sets = {"S1": [1, 2, 3, 4, 5, 6], "S2": [2, 3, 5, 6], "S3": [2, 4, 6]}
    got = {(r.key_a, r.key_b): r.jaccard for r in sim.jaccard_pairs(sim.set_elements(_members(spark, sets))).collect()}
    assert got == {("S1", "S2"): 2 / 3, ("S1", "S3"): 1 / 2, ("S2", "S3"): 2 / 5}


def test_pairs_in_blocks_match_brute_force(spark):
    # Element 0 is in every set, so with blocks of three rows it is cut into many.
    rng = np.random.default_rng(7)
    sets = {f"s{i:02d}": sorted({0, *rng.integers(1, 30, size=rng.integers(1, 8)).tolist()}) for i in range(40)}
    sets["dup"] = list(sets["s01"])
    members = _members(spark, sets).unionByName(spark.createDataFrame([("s02", None), ("s02", 0)], "set_id string, element bigint"))
    elements = sim.set_elements(members)
    plain = {(r.key_a, r.key_b): (r.n_common, r.n_union) for r in sim.jaccard_pairs(elements).collect()}
    blocks = {
        (r.key_a, r.key_b): (r.n_common, r.n_union)
        for r in sim.jaccard_pairs(elements, block=3).collect()
    }
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = set(sets[a]), set(sets[b])
        if sa & sb:
            want[(a, b)] = (len(sa & sb), len(sa | sb))
    assert plain == want and blocks == want
    assert plain[("dup", "s01")] == (len(sets["s01"]),) * 2


# Characteristic matrix of four sets over elements 0..5 and three hash functions.
MATRIX = {"S1": [2, 5], "S2": [0, 1], "S3": [3, 4], "S4": [0, 2, 4]}
FAMILY = HashFamily((2, 3, 5), (1, 2, 2), (6, 6, 6))


def test_minhash_signatures_and_estimates(spark):
    members = _members(spark, MATRIX)
    sigs = {r.set_id: list(r.signature) for r in sim.minhash_signatures(members, FAMILY).collect()}
    assert sigs == {"S1": [5, 2, 0], "S2": [1, 2, 1], "S3": [1, 2, 4], "S4": [1, 2, 0]}
    names = sorted(MATRIX)
    pairs = spark.createDataFrame(list(itertools.combinations(names, 2)), "key_a string, key_b string")
    exact = sim.jaccard_of_pairs(pairs, sim.set_elements(members)).select("key_a", "key_b", "jaccard")
    err = {(r.key_a, r.key_b): (r.jaccard, r.estimate, r.error) for r in sim.minhash_error(exact, spark.createDataFrame(
        [(k, v) for k, v in sigs.items()], "set_id string, signature array<bigint>")).collect()}
    want = {("S1", "S2"): (0, 1 / 3), ("S1", "S3"): (0, 1 / 3), ("S1", "S4"): (1 / 4, 2 / 3),
            ("S2", "S3"): (0, 2 / 3), ("S2", "S4"): (1 / 4, 2 / 3), ("S3", "S4"): (1 / 4, 2 / 3)}
    for k, (j, e) in want.items():
        assert math.isclose(err[k][0], j) and math.isclose(err[k][1], e)
        assert math.isclose(err[k][2], e - j)


def test_vectorized_kernel_matches_formula():
    rng = np.random.default_rng(3)
    fam = HashFamily.generated(17, "test")
    codes = pd.Series([rng.integers(0, 2**31 - 1, size=n) for n in (1, 5, 0, 40)], dtype=object)
    codes.iloc[2] = None
    got = minhash_kernel(codes, np.array(fam.a), np.array(fam.b), np.array(fam.m))
    assert got.iloc[2] is None
    for i in (0, 1, 3):
        want = [min((a * int(x) + b) % m for x in codes.iloc[i]) for a, b, m in zip(fam.a, fam.b, fam.m)]
        assert list(got.iloc[i]) == want


def test_permutation_check_by_gcd(spark):
    family = spark.createDataFrame([(0, 2, 1, 6), (1, 3, 2, 6), (2, 5, 2, 6)], "hash_id long, a long, b long, m long")
    got = {r.hash_id: (r.n_images, r.is_permutation) for r in sim.permutation_check(family, F.lit(6)).collect()}
    assert got == {0: (3, False), 1: (2, False), 2: (6, True)}
    # Against brute force for many moduli.
    rows = [(i, a, b, 1) for i, (a, b) in enumerate([(a, b) for a in range(0, 13) for b in (0, 5)])]
    family = spark.createDataFrame(rows, "hash_id long, a long, b long, m long")
    for n in (1, 7, 12):
        got = {r.hash_id: r.n_images for r in sim.permutation_check(family, F.lit(n)).collect()}
        for i, a, b, _ in rows:
            assert got[i] == len({(a * x + b) % n for x in range(n)})


def test_connected_components(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 7), (7, 8), (8, 6), (10, 9), (3, 11), (12, 11)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.component for r in graph.connected_components(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 11: 1, 12: 1, 4: 4, 5: 4, 6: 6, 7: 6, 8: 6, 9: 9, 10: 9}
