"""Token ids, files and counts against the tokenizers library and brute force."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from salarium.llm import bpe, token_counts, token_files
from salarium.llm.queries import PIECES, WORD_BPE, vocabulary

# Made-up texts with what tokenizers treat specially.
TEXTS = [
    "Hello World, don't stop; it's 12.5% done!", "", None, " \t\n ", "ΣΑΣ İstanbul naïve étude 你好 世界",
    "<|endoftext|>x <|startoftext|> <|end", "a\x1cb\x85c d​e", "🙂🙃 ok", "x" * 3000, "the cat " * 4000, "Ǆ ﬁ ß Å",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 3 else 50 - i, t, 7) for i, t in enumerate(TEXTS)] + [(50, TEXTS[0], 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")


def test_ids_and_decoded_text_equal_the_library(docs):
    path = vocabulary(WORD_BPE)
    library = Tokenizer.from_file(path)
    want = []
    for row in docs.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        want.append((row.doc_id or 0, ids, library.decode(ids, skip_special_tokens=False)))
    got = [(r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist(), r.decoded_text) for r in bpe.decode(bpe.encode(docs, path), path).collect()]
    assert sorted(got) == sorted(want)


def test_files_hold_all_documents_in_order(spark, docs, scratch_dir):
    path, root = vocabulary(WORD_BPE), f"file://{scratch_dir}/token_files"
    library = Tokenizer.from_file(path)
    files = token_files.write_token_files(docs.repartition(4), path, 2, root, length=64)
    rows = sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id)
    got = sorted(token_files.read_token_files(files, root).collect(), key=lambda r: r.start)
    start = 0
    for row, r in zip(rows, got, strict=True):
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens) == (row.doc_id, start, len(ids))
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)
    batches = list(token_files.open_stream(root, files.first().sequences))
    assert sum(b.column("mask").flatten().to_numpy(zero_copy_only=False).sum() for b in batches) == files.first().n_tokens
    assert batches[0].column("ids").type.list_size == 64


def test_a_sequence_lies_in_the_mapped_file(spark, docs, scratch_dir):
    root = f"file://{scratch_dir}/sequence_views"
    files = token_files.write_token_files(docs.repartition(2), vocabulary(WORD_BPE), 2, root, length=8)
    file = max(files.collect(), key=lambda f: f.n_tokens)
    before = pa.total_allocated_bytes()
    sequences = token_files.Sequences(root, file.sequences)
    views = [sequences[i] for i in range(len(sequences))]
    assert len(sequences) > token_files.BATCH_SEQUENCES and pa.total_allocated_bytes() == before
    assert not any(ids.flags.owndata or ids.flags.writeable for ids, _ in views)
    assert sum(mask.true_count for _, mask in views) == file.n_tokens
    assert views[-1][0].shape == (8,)


def test_counts_equal_the_best_of_all_segmentations(docs):
    pieces = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.0, "ab": -3.5, "▁ab": -5.0, "ba": -2.2, "bab": -4.0}
    counter = token_counts.UnigramCounter(pieces, -9.0)

    @lru_cache(None)
    def best(text):
        """(score, tokens) of the best segmentation, fewest tokens at a tie."""
        if not text:
            return 0.0, 0
        size = len(text[0].encode())
        options = [(best(text[1:])[0] - 9.0 * size, best(text[1:])[1] - size)]
        for end in range(1, len(text) + 1):
            if text[:end] in pieces:
                score, count = best(text[end:])
                options.append((score + pieces[text[:end]], count - 1))
        return max(options)

    words = {w.encode() for w in ("a", "ab", "abba", "abab", "baba", "ünab", "aabbaabb", "b", "abc")}
    counter.add(words)
    for word in words:
        score, count = best("▁" + word.decode())
        assert counter.words[word] == (-count, pytest.approx(score))
    got = {(r.doc_id or 0): r for r in token_counts.count_tokens(docs.where("doc_id IS NULL OR doc_id != 50"), vocabulary(PIECES)).collect()}
    assert got[49].n_tokens == got[48].n_tokens == got[0].n_tokens == 0
    assert got[41].n_words == 8000 and got[41].n_tokens % 4000 == 0
