"""Nearest vectors, repeated runs and spelling variants against plain versions.

All vectors and texts here are made up for the tests.
"""

import math
import random

import pytest
from pyspark.sql import functions as F

from tempest.llm import nearest, periodic, spelling

VECTORS = "vec_id long, embedding array<float>, rank int, row string"


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(4)
    rows = [(k, [rng.choice([-0.5, -0.01, 0.2, 0.7]) for _ in range(6)]) for k in range(700)]
    same = [(k, [0.5] * 6) for k in range(700, 900)]
    odd = [(40, [0.3] * 6), (None, [0.1] * 6), (920, None), (940, [0.1, None]), (960, [math.nan] * 6), (980, [math.inf] * 6), (1000, [1.0, 2.0]), (1001, [3.0, 4.0])]
    return rows + same + odd


def test_nearest_vectors_match_a_plain_search(spark, vectors, monkeypatch):
    # Small tiles, so that queries, vectors and lists are all cut.
    monkeypatch.setattr(nearest, "TILE_ROWS", 20)
    monkeypatch.setattr(nearest, "SHARD_ROWS", 20)
    table = spark.createDataFrame([(k, v, 1, "x") for k, v in vectors], VECTORS)
    got = nearest.top_k(table, F.col("vec_id") % 20 == 0, k=7).collect()
    whole = [(k, [math.floor(64 * x) for x in v]) for k, v in vectors if k is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for i, (query, a) in enumerate(whole):
        if query % 20 == 0:
            scores = [(-sum(x * y for x, y in zip(a, b)), k) for j, (k, b) in enumerate(whole) if j != i and len(a) == len(b)]
            want += [(query, rank, k, -s) for rank, (s, k) in enumerate(sorted(scores)[:7], 1)]
    key = lambda r: tuple(r)
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert nearest.top_k(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert nearest.top_k(table, F.lit(False)).count() == 0


def test_large_components_are_exact_or_refused(spark):
    table = spark.createDataFrame([(0, [2.0**20, 1.0]), (1, [2.0**20, 3.0]), (2, [2.0**20, 2.0])], "vec_id long, embedding array<double>")
    got = nearest.top_k(table, F.col("vec_id") == 0, scale=1)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 1, 2**40 + 3), (0, 2, 2, 2**40 + 2)]
    with pytest.raises(Exception, match="too large"):
        nearest.top_k(table, F.col("vec_id") == 0, scale=2.0**40).collect()


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            end = i
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            part = words[i : end + q]
            if end > i and len(part) >= max(6, 4 * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                found.append((i, len(part), q))
            i = max(end, i) + 1
    return sorted(found)


def test_runs_match_their_definition(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "x " * 9000]
    for _ in range(400):
        words = [rng.choice("ab") for _ in range(rng.randint(0, 90))]
        at, loop = rng.randint(0, 20), [rng.choice("abc") for _ in range(rng.randint(1, 17))]
        texts.append("\t".join(words[:at] + loop * rng.randint(0, 6) + loop[: rng.randint(0, len(loop))] + words[at:]))
    table = spark.createDataFrame([(t, k, 0) for k, t in enumerate(texts)], "text string, id long, runs int")
    rows = {r.id: r for r in periodic.periodic_runs(table, "id").collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words) if len(words) < 9000 else [(0, 9000, 1)]
        dropped = {i for start, n, q in runs for i in range(start + q, start + n)}
        assert (rows[k].n_words, [tuple(r) for r in rows[k].runs]) == (len(words), runs)
        assert rows[k].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic.periodic_runs(table.limit(0), "id").count() == 0


def one_apart(u, v):
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v)) == 1
    u, v = sorted((u, v), key=len)
    return len(v) - len(u) == 1 and any(v[:i] + v[i + 1 :] == u for i in range(len(v)))


def test_near_words_match_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(spelling, "INDEX_WORDS", 40)
    rng = random.Random(6)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(500)})
    got = spelling.near_words(spark.createDataFrame([(w, k) for k, w in enumerate(words)], "word string, n long")).collect()
    want = {(u, v, k) for u in words for k, v in enumerate(words) if one_apart(u, v)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_variants_lead_to_the_usual_spelling(spark):
    counts = {"flowers": 200, "flowrs": 30, "flowrz": 5, "flowerz": 40, "gardens": 50, "gardenz": 11, "Über": 90, "été": 9, "rareword": 4, "flöwers": 8}
    rows = [(k, " ".join([w] * (n // 2))) for k, (w, n) in enumerate(counts.items())] + [(k, w.upper() if w.isascii() else w) for w, n in counts.items() for k in range(n - n // 2)]
    table = spark.createDataFrame([*rows, (7, None), (8, "")], "word long, text string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(table).collect()}
    assert got == {
        "flowers": (None, "flowers", 200, 3, None),
        "flowrs": ("flowers", "flowers", 30, 2, 200),
        "flowrz": ("flowerz", "flowers", 5, 2, 40),
        "flowerz": ("flowers", "flowers", 40, 2, 200),
        "flöwers": ("flowers", "flowers", 8, 1, 200),
        "gardens": (None, "gardens", 50, 1, None),
        "gardenz": (None, "gardenz", 11, 1, None),
    }
    assert spelling.spelling_variants(table.limit(0)).count() == 0
