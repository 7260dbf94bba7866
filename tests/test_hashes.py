"""Hamming pairs, greedy dedup and hash components against brute force on small made-up hashes."""

import random

import pytest
from hypothesis import strategies as st
from logosift.operators.logo_hashes import hash_components


def _signed(u):
    return u - (1 << 64) if u >= (1 << 63) else u


def _flip(h, bits):
    u = h & ((1 << 64) - 1)
    for b in bits:
        u ^= 1 << b
    return _signed(u)


def _near(a, b, r=6):
    return bin((a ^ b) & ((1 << 64) - 1)).count("1") <= r


def _rows(seed, n=60):
    rng = random.Random(seed)
    rows = []
    base = [_signed(rng.getrandbits(64)) for _ in range(6)]
    hot = _signed(rng.getrandbits(64))
    for i in range(n):
        kind = rng.random()
        if kind < 0.3:
            h = hot  # one hash held by many rows, like a default favicon
        elif kind < 0.8:
            h = _flip(rng.choice(base), rng.sample(range(64), rng.randint(0, 8)))
        else:
            h = _signed(rng.getrandbits(64))
        rows.append((f"f{rng.randint(0, 10**6):07d}_{i}.png", h))
    # A chain a~b~c with a not near c: 4 bits between neighbours, 8 between ends.
    a = _signed(rng.getrandbits(64))
    b = _flip(a, range(4))
    c = _flip(a, range(8))
    rows += [("chain_a.png", a), ("chain_b.png", b), ("chain_c.png", c), ("zero.png", 0), ("min.png", -(1 << 63))]
    return rows


def test_hash_components_match_union_find(spark):
    rows = [(f, h, f"d{i % 7}") for i, (f, h) in enumerate(_rows(5))]
    df = spark.createDataFrame(rows, "filename string, phash long, domain string")
    got = {r.filename: (r.component, r.size) for r in hash_components(df).collect()}
    parent = {f: f for f, _, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for f1, h1, _ in rows:
        for f2, h2, _ in rows:
            if _near(h1, h2):
                r1, r2 = find(f1), find(f2)
                parent[max(r1, r2)] = min(r1, r2)
    groups = {}
    for f, _, _ in rows:
        groups.setdefault(find(f), []).append(f)
    want = {f: (min(g), len(g)) for g in groups.values() for f in g}
    assert got == want



@st.composite
def _hash_rows(draw):
    """Small families of hashes: a few bases, each copied with up to 8 flipped bits, plus repeats."""
    bases = draw(st.lists(st.integers(-(1 << 63), (1 << 63) - 1), min_size=1, max_size=4))
    rows = []
    for i in range(draw(st.integers(2, 25))):
        base = draw(st.sampled_from(bases))
        flips = draw(st.lists(st.integers(0, 63), max_size=8))
        rows.append((f"f{i:03d}.png", _flip(base, flips)))
    return rows
