"""Spelling variants against a comparison of every pair of words."""

from __future__ import annotations

import numpy as np
import pytest

from salarium.llm import spelling_variants
from salarium.llm.spelling_variants import count_words, group_spellings

SCHEMA = "word string, n long"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain_groups(counts: dict) -> dict:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def found(rows) -> dict:
    rows = rows.collect()
    result = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("block", [1 << 15, 20])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    """Made-up words over few letters, so that many are near and repeat letters; also in many blocks."""
    monkeypatch.setattr(spelling_variants, "INDEX_WORDS", block)
    rng = np.random.default_rng(2)
    words = {"".join(rng.choice(list("abÿ"), size=rng.integers(5, 9))) for _ in range(400)}
    words |= {"x" * 40 + "y" * i + "z" * 30 for i in range(5)} | {"straße", "strasse", "strase", "àéîõü", "aéîõü"}
    counts = {w: int(2 ** rng.integers(2, 12)) for w in sorted(words)}
    assert found(group_spellings(spark.createDataFrame(list(counts.items()), SCHEMA))) == plain_groups(counts)


def test_words_of_whole_texts(spark):
    texts = ["Hello hello HELLO, hell", None, "", "École École éCOLE", "ab" * 9000, "abcde1abcde_abcde", "abcde\u0142", "fghij", "klmno"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, n string")
    # Letters beyond ASCII keep their case, U+0142 ends a word, and two occurrences are too few.
    assert {r.word: r.n for r in count_words(rows).collect()} == {"hello": 6, "École": 4, "abcde": 8}


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], SCHEMA)).count() == 0
    assert found(group_spellings(spark.createDataFrame([("alone", 3)], SCHEMA))) == {"alone": (None, "alone", 3, 0, None)}
