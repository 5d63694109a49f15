"""Aligned tokens and corpus-wide pair counts against a plain comparison of both tokenizers."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salarium.llm import tokenizer_alignment
from salarium.llm.tokenizer_alignment import Aligner, PairIndex, align_tokenizers

COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts: dict) -> dict:
    """Whole texts through both tokenizers, links found token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tool = Aligner(*paths())
    a, b = Tokenizer.from_file(paths()[0]), SentencePieceProcessor(model_file=paths()[1])
    a.encode_special_tokens = True
    links, groups = {}, {}
    for key, text in texts.items():
        links[key], groups[key] = [], []
        if not text:
            continue
        whole = (" " + text).encode()
        x, y = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        if b"".join(tool.bytes_a[i] for i in x) != whole or b"".join(tool.bytes_b[i] for i in y) != whole:
            continue
        i = j = at_x = at_y = 0
        group = ([x[0]], [y[0]])
        while True:
            links[key].append((x[i], y[j]))
            end_x, end_y = at_x + len(tool.bytes_a[x[i]]), at_y + len(tool.bytes_b[y[j]])
            if end_x == end_y:
                groups[key].append(group)
                if end_x == len(whole):
                    break
                group = ([], [])
            if end_x <= end_y:
                i, at_x = i + 1, end_x
                group[0].append(x[i])
            if end_y <= end_x:
                j, at_y = j + 1, end_y
                group[1].append(y[j])
    counts = Counter(p for own in links.values() for p in own)
    best: dict = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    result = {}
    for key in texts:
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups[key])
        result[key] = (
            sum(len(g[0]) for g in groups[key]),
            sum(len(g[1]) for g in groups[key]),
            len(groups[key]),
            len(links[key]),
            sum(counts[p] == best[p[1]] for p in links[key]),
            sum(counts[p] for p in links[key]),
            hashlib.sha256(written.encode()).hexdigest() if written else "",
        )
    return result


def found(rows) -> dict:
    return {r.doc_id: tuple(r[c] for c in COLUMNS) for r in rows.collect()}


def odd_texts() -> dict:
    """Invented texts with white space, scripts and signs that the tokenizers treat differently."""
    rng = np.random.default_rng(3)
    parts = [" ", "  ", "\n", "\t", " ", " ", "　", " ", "\u0085", "'s", "don't", "<|endoftext|>", "<s>", "▁", "1234", "x" * 300]
    parts += ["the", "Über", "naïve", "слово", "言葉", "🙂", "é", "ß", "«", "”", "\x00", "\r\n", ".", "--", "ﬁ", "ก", "​", "﻿"]
    texts = {i: "".join(rng.choice(parts, size=rng.integers(1, 30))) for i in range(300)}
    texts |= {i + 300: " ".join(rng.choice(parts, size=rng.integers(1, 30))) for i in range(300)}
    return texts | {1000: None, 1001: "", 1002: " ", 1003: "a", 1004: "word " * 5000, 1005: "a", 1006: "<|endoftext|>"}


@pytest.mark.parametrize("small", [False, True])
def test_alignment_equals_whole_texts(spark, monkeypatch, small):
    if small:
        # Many shards and rounds.
        monkeypatch.setattr(tokenizer_alignment, "SHARD_KEYS", 64)
        monkeypatch.setattr(tokenizer_alignment, "KEYS_AT_ONCE", 512)
        monkeypatch.setattr(tokenizer_alignment, "FAN_IN", 2)
    texts = odd_texts()
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("n_a", F.lit("x"))
    assert found(align_tokenizers(rows.repartition(5), *paths())) == plain_alignment(texts)


def test_empty_tables(spark):
    rows = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert found(align_tokenizers(rows, *paths())) == {1: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 0, "")}
    assert align_tokenizers(rows.limit(0), *paths()).count() == 0


def test_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(0).integers(0, 1 << 40, 5000))
    index = PairIndex.build(keys)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert len(PairIndex.build(keys[:0]).find(keys[:3])) == 3
