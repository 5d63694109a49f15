"""Near-duplicate components and repeated passages against brute force.

All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from salarium.llm.near_dedup import ROWS, SLOTS, band_count, least_matches, near_duplicates, rarest
from salarium.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, component_id string, hash string"


def _words(rng, n, vocabulary=4000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def _family(rng, base, copies, edits):
    for _ in range(copies):
        words = list(base)
        for _ in range(edits):
            words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
        yield " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Unrelated texts, edited families, exact copies and odd rows, with columns named like results."""
    rng = random.Random(5)
    texts = [" ".join(_words(rng, rng.randrange(3, 200))) for _ in range(40)]
    base = _words(rng, 150)
    texts += [" ".join(base), *_family(rng, base, 12, 2), *_family(rng, _words(rng, 90), 6, 4)]
    texts += [texts[0].upper(), texts[1], texts[1], "a b", "A  B", "", None, " \n ", " ".join(_words(rng, 30_000))]
    link = _words(rng, 120)
    for _ in range(25):
        link = next(_family(rng, link, 1, 1)).split()
        texts.append(" ".join(link))
    shared = " ".join(_words(rng, 45))
    texts += [f"{' '.join(_words(rng, 30))} {shared}\n{' '.join(_words(rng, 5))}" for _ in range(4)]
    texts += [f"{shared} {shared}"]
    out = [(i * 3 - 20, t, "x", "y") for i, t in enumerate(texts)]
    rng.shuffle(out)
    return out


def test_components_equal_those_of_all_pairs(spark, rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for i, text, *_ in rows:
        w = (text or "").translate(lower).split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), root(i), root(i) == i) for i, s in sets.items()
    }


def test_duplicates_of_odd_rows(spark):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (None, None)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in got) == [(0, True), (0, True), (1, True), (1, True), (2, False)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_corpus_keeps_one_of_texts_alike_by_four_fifths(spark):
    rng = random.Random(8)
    rows = []
    for i in range(0, 40, 2):
        words = _words(rng, 104)
        # 90 of 110 shingles are in both: 0.82.
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:-10] + _words(rng, 10)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 40, 2))


def test_pairs_at_the_threshold_share_a_band():
    assert band_count(85) == 24
    for percent in (50, 80, 85, 95, 100):
        assert (1 - (percent / 100) ** ROWS) ** band_count(percent) < 1e-6


def test_similar_signatures_are_not_pruned():
    for n, least in least_matches(0.85, 1e-6).items():
        assert 0 < least < 0.85 * n


def test_similar_sets_share_a_rare_shingle_early():
    rng = np.random.default_rng(3)
    counts = rng.integers(2, 6, SLOTS)
    checked = 0
    for size in (1, 6, 7, 40, 200):
        for _ in range(40):
            both = rng.integers(0, 1 << 60, size).astype(np.uint64)
            extra = rng.integers(0, 1 << 60, int(size * rng.uniform(0, 0.2))).astype(np.uint64)
            cut = rng.integers(0, len(extra) + 1)
            a, b = np.unique(np.append(both, extra[:cut])), np.unique(np.append(both, extra[cut:]))
            if 100 * len(both) < 85 * (size + len(extra)):
                continue
            (of_a, ranks_a), (of_b, ranks_b) = rarest(a, counts, 85), rarest(b, counts, 85)
            _, i, j = np.intersect1d(of_a, of_b, return_indices=True)
            assert min(len(a) - ranks_a[i].min(), len(b) - ranks_b[j].min()) * 185 >= 85 * (len(a) + len(b))
            checked += 1
    assert checked > 100


def test_removed_words_equal_brute_force(spark, rows):
    seen, want = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = (text or "").split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    assert sum(n for _, n, _ in want.values()) > 200
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want


def test_passages_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (5, text), (6, None)], "doc_id long, text string")
    got = remove_repeated_passages(docs, keep_layout=True).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (4, 0), (4, 0), (5, 25), (6, 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
