"""Fingerprints, rules, mixing and language models on small made-up texts."""

from __future__ import annotations

import random
import re
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from salarium.llm import fingerprints, mixing, ngram_model, quality_classifier, quality_rules, toxicity

VOWELS, CONSONANTS = "aeiou", "bdfgklmnprst"


def _word(rng):
    return "".join(rng.choice(CONSONANTS) + rng.choice(VOWELS) for _ in range(rng.randrange(1, 4)))


def _text(rng, n):
    return " ".join(_word(rng) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """240 clean texts, 60 of noise, and odd rows; `toxic` ones carry an insult invented for the test."""
    rng = random.Random(3)
    rows = []
    for i in range(300):
        text, toxic = _text(rng, rng.randrange(40, 120)), i % 4 == 0
        if i % 5 == 0:
            text = "".join(rng.choice("#$%&XQZ|<> ") for _ in range(400)) + " " + _text(rng, 12)
        elif toxic:
            text += " you zquxx vhwyck"
        rows.append((i, text, "en" if i % 2 else None, f"s{i % 3}", int(i % 5 != 0), int(toxic and i % 5 != 0)))
    rows += [(300, None, None, None, None, None), (301, "", "en", "s0", None, None), (None, "a b c", "en", None, None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, quality int, toxic int"
    ).repartition(4).cache()


def test_fingerprints_follow_edits(spark, docs):
    rng = random.Random(9)
    texts = [_text(rng, n) for n in (20, 100, 600, 3000)]
    rows = [(t, t.upper(), " ".join(t.split()[: int(0.9 * len(t.split()))]), _text(rng, len(t.split()))) for t in texts]
    rows += [("", None, "", "x")]
    lexicon = fingerprints.band_lexicon(docs)
    df = spark.createDataFrame(rows, "a string, same string, edited string, other string")
    for c in ("a", "same", "edited", "other"):
        df = fingerprints.with_fingerprint(df, lexicon, c, f"f_{c}")
    got = df.select("f_a", "f_same", *[fingerprints.likeness("f_a", f"f_{c}").alias(c) for c in ("same", "edited", "other")]).collect()
    for row in got[:-1]:
        assert row.f_a == row.f_same and row.same == 1.0
        assert row.edited > 0.4 > row.other
    assert got[-1].same == 1.0 and got[-1].other == 0.0
    assert fingerprints.fingerprints(docs.limit(0)).count() == 0


def test_binomial_bound_is_exact(spark):
    rows = spark.createDataFrame([(n,) for n in (0, 5, 100, 500, 2000)], "n long")
    for r in rows.select("n", quality_rules.allowed_rejections("n", 0.03, 0.05).alias("k")).collect():
        tail, k = 0.0, -1
        while r.n and (tail := tail + comb(r.n, k + 1) * 0.03 ** (k + 1) * 0.97 ** (r.n - k - 1)) <= 0.05:
            k += 1
        assert r.k == k


def test_rules_reject_noise_and_keep_clean_texts(docs):
    labels = docs.where("doc_id IS NOT NULL").select("doc_id", "quality")
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, labels, limit=0.2).collect()}
    assert len(got) == 303
    assert all(got[i].kept == bool(i % 5) for i in range(300))
    assert got[300].n_words == 0 and got[300].base_failed and not got[301].kept


def test_few_labels_suffice_for_a_guarantee(spark):
    """240 good texts in each of four languages; the bad ones are full of symbols made up for the test."""
    rng = random.Random(7)
    rows = [(i, _text(rng, 30) + ("" if i % 9 else " #a| |b# c#| |#d e|# |f# #g| h## ||i #j# |k|"), f"l{i % 4}", int(i % 9 != 0)) for i in range(1080)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    got = quality_rules.apply_quality_rules(docs, docs.select("doc_id", "quality")).collect()
    assert not any(r.base_failed for r in got) and all(r.kept == (r.doc_id % 9 != 0) for r in got)


def test_mixing_reaches_target_shares(spark, docs, scratch_dir):
    rows = docs.withColumn("n_tokens", mixing.count_words(F.col("text"))).withColumn("topic", F.lit("t"))
    targets = {
        "source": spark.createDataFrame([("s0", 0.5), ("s1", 0.25), ("s2", 0.25)], "source string, share double"),
        "lang": spark.createDataFrame([("en", 0.6), (mixing.NONE, 0.4)], "lang string, share double"),
        "topic": spark.createDataFrame([("t", 1.0)], "topic string, share double"),
    }
    got = mixing.mix_sources(rows, targets, keep=0.4).toPandas()
    weight = got.n_tokens * got.probability
    assert len(got) == 303 and got.probability.between(0, 1).all()
    assert weight.groupby(got.source).sum()["s0"] / weight.sum() == pytest.approx(0.5, abs=0.01)
    assert weight.groupby(got.lang).sum()["en"] / weight.sum() == pytest.approx(0.6, abs=0.01)
    assert weight.sum() / got.n_tokens.sum() == pytest.approx(0.4, abs=0.01)
    assert mixing.mix_sources(rows.limit(0)).count() == 0


def test_probabilities_sum_to_one(spark, docs, scratch_dir):
    """After a known context the probabilities of all 256 bytes sum to one."""
    path = f"{scratch_dir}/sums"
    grams = ngram_model.count_ngrams(docs.select("text", F.lit(1).alias("group")), False).cache()
    context = grams.agg(F.min(F.shiftright("gram", 8))).first()[0]
    every = spark.range(256).select((F.lit(context * 256) + F.col("id")).alias("gram"))
    wider = grams.join(every, "gram", "full").fillna(0)
    counts = grams.select("gram", F.col("n_1").alias("n"))
    model = ngram_model.interpolate(every, counts, ngram_model.shared_backoff(wider, path), ngram_model.ORDER)
    assert model.agg(F.sum("p")).first()[0] == pytest.approx(1.0, abs=1e-6)


def test_perplexity_rejects_noise(docs):
    trusted = docs.where("quality = 1").select("doc_id")
    got = {r.doc_id: r for r in quality_classifier.classify_quality(docs, trusted).collect()}
    assert len(got) == 303 and got[300].kept and got[300].perplexity == 1.0
    noise = [not got[i].kept for i in range(300) if i % 5 == 0]
    clean = [got[i].kept for i in range(300) if i % 5]
    assert np.mean(noise) > 0.95 and np.mean(clean) > 0.95


def test_threshold_is_a_perplexity_of_trusted_text(docs):
    trusted = docs.where("quality = 1").select("doc_id")
    got = quality_classifier.classify_quality(docs, trusted).join(trusted, "doc_id").toPandas()
    assert len(got) == 240 and all(np.isin(got.threshold, got.perplexity))


def test_perplexity_rejects_noise_in_a_small_language(spark):
    """The noise is made up for the test."""
    rng = random.Random(4)
    rows = [(i, _text(rng, 60), "fr" if i < 12 else "en", True) for i in range(200)]
    rows += [(i, "".join(rng.choice("#$%&XQZ|<> ") for _ in range(300)), "fr", False) for i in range(200, 206)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good boolean")
    got = quality_classifier.classify_quality(docs, docs.where("good")).where("lang = 'fr'").collect()
    assert not any(r.kept for r in got if r.doc_id >= 200) and sum(r.kept for r in got) >= 11


def test_toxicity_on_unseen_documents(docs):
    got = toxicity.score_toxicity(docs, docs.select("doc_id", "toxic")).toPandas().set_index("doc_id")
    unseen = got[got.held_out & (got.index < 300)]
    truth = [int(i % 4 == 0 and i % 5 != 0) for i in unseen.index]
    assert len(got) == 303 and got.score.between(0, 1).all() and len(unseen) > 30
    assert np.mean(unseen.predicted == truth) > 0.9


def test_toxic_words_of_ordinary_syllables(spark):
    """The toxic words, made up for the test, have no piece that clean texts lack."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(("ba", "de", "ki", "lo", "mu", "ta")) for _ in range(rng.randrange(2, 6)))
    text = lambda: " ".join(word() for _ in range(150))
    rows = [
        (i, f"{text()} {'lodekimubata takilobademu' if i % 4 == 0 else word()} {text()}", int(i % 4 == 0)) for i in range(300)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(docs, docs.select("doc_id", "toxic")).where("held_out").toPandas()
    assert np.mean(got.predicted == (got.doc_id % 4 == 0)) > 0.95


def test_distinct_words():
    texts = ["Der «Hut», der HUT\u2026", "", "\u4f60\u597d\u5417", "\u597d"]
    data = [t.encode() for t in texts]
    words, starts = toxicity.distinct_words(
        np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])
    )
    # Two words; none; the run of characters and its two pairs; one character.
    assert list(np.diff(starts)) == [2, 0, 3, 1] and len(set(words)) == 6


def test_cut_with_fewest_errors():
    assert toxicity.best_cut([(0, 0, 5), (2, 1, 3), (10, 4, 0)]) == 6
    assert toxicity.best_cut([(0, 0, 5)]) == 0.0


def _raked(cells: dict[tuple, int], targets: list[dict], keep: float) -> dict[tuple, float]:
    """Plain iterative proportional fitting with weights held to the tokens there are."""
    total, weights = sum(cells.values()), {c: n * keep for c, n in cells.items()}
    for _ in range(3000):
        for i, target in enumerate(targets):
            now = {v: sum(w for c, w in weights.items() if c[i] == v) for v in {c[i] for c in cells}}
            weights = {c: w * keep * total * target.get(c[i], 0) / now[c[i]] if now[c[i]] else 0.0 for c, w in weights.items()}
        weights = {c: min(w, cells[c]) for c, w in weights.items()}
    return weights


@pytest.mark.parametrize("scarce", [False, True])
def test_mixture_equals_plain_fitting(spark, scarce):
    """With scarce topic b there are too few tokens for its target, which the gap tells."""
    rng = random.Random(6)
    cells = {(s, lang, t): rng.randint(200, 900) for s in "xyz" for lang in ("en", "de") for t in "ab"}
    if scarce:
        cells = {c: n // 40 if c[2] == "b" else n for c, n in cells.items()}
    targets = [{"x": 0.5, "y": 0.3, "z": 0.2}, {"en": 0.6, "de": 0.4}, {"a": 0.7, "b": 0.3}]
    rows = [(10 * i + k, *c, n // 2 + k * (n % 2)) for i, (c, n) in enumerate(cells.items()) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, n_tokens long")
    shares = {m: spark.createDataFrame(list(t.items()), f"{m} string, share double") for m, t in zip(mixing.MARGINS, targets)}
    got = mixing.mix_sources(docs, shares, keep=0.4).collect()
    want, aim = _raked(cells, targets, 0.4), 0.4 * sum(cells.values())
    for r in got:
        cell = (r.source, r.lang, r.topic)
        assert r.probability == pytest.approx(want[cell] / cells[cell], abs=0.01)
        reached = sum(w for c, w in want.items() if c[2] == r.topic) / aim
        assert r.topic_gap == pytest.approx(reached - targets[2][r.topic], abs=2e-3)
        assert (r.topic_gap < -0.1) == (scarce and r.topic == "b")


def test_text_statistics_against_plain_counts(spark):
    rng = random.Random(8)
    texts = ["", None, "one", "a b c d e a b c d e", "x x x x x x x", "A|B\n\nA|B\n \t\nA|B\r\n", "É #$% \u00a0 w\u2003w"]
    texts += ["".join(rng.choice(["a ", "b ", "C# ", "d\n", "e\t", "|", "\U0001f600 "]) for _ in range(rng.randrange(5, 300))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.text_statistics(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
