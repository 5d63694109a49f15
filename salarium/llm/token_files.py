"""Token ids as Arrow stream files of equal-length sequences.

The ids of all documents, each closed by an end id, run on in doc_id order and
are cut into sequences of `length` ids.  A sequence file is an Arrow stream whose
batches hold two fixed-size-list columns, `ids` and `mask` (false where the last
sequence of a file is padded).  Memory-mapped, sequence i is a slice of batch
i // BATCH_SEQUENCES without a copy.  Beside it lies a stream with doc_id, start
and n_tokens of each document in the file.

Every task writes its own range of doc_ids under names no other attempt uses, and
reports them as a row; files of failed attempts are in no row and are never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salarium.llm.text import byte_strings, ranges, runs_of, text_chunks
from salarium.sources.tables import write_table

BATCH_SEQUENCES = 256
CACHED_WORDS = 700_000


class _Tokenizer:
    """The library's ids per word; words are cut at ASCII white space, which no token crosses."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.type = np.dtype("<u2" if self.model.get_vocab_size() <= 1 << 16 else "<u4")
        self.clear()

    def clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.starts, self.sizes = np.empty(0, self.type), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a run of texts, each closed by the end id, and their number per text."""
        if len(self.known) > CACHED_WORDS:
            self.clear()
        inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
        starts, ends = runs_of(inside, offsets)
        bounds = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])]
        ).dictionary_encode()
        distinct = byte_strings(words.dictionary) if len(words) else []
        self._learn([w for w in distinct if w not in self.known])
        numbers = np.array([self.known[w] for w in distinct], np.int64)[words.indices.to_numpy()]
        sizes = self.sizes[numbers]
        ids = self.ids[ranges(self.starts[numbers], sizes)]
        closes = np.append(0, np.cumsum(sizes))[np.searchsorted(starts, offsets)]
        return np.insert(ids, closes[1:], end_id), np.diff(closes) + 1

    def _learn(self, new: list[bytes]) -> None:
        found = [e.ids for e in self.model.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)]
        sizes = np.array([len(ids) for ids in found], np.int64)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, np.fromiter((i for ids in found for i in ids), self.type, int(sizes.sum())))


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> _Tokenizer:
    return _Tokenizer(path)


def sequence_schema(kind: np.dtype, length: int) -> pa.Schema:
    """Columns of a sequence file."""
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])


DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _sequences(ids: np.ndarray, length: int, schema: pa.Schema) -> pa.RecordBatch:
    rows = -(-len(ids) // length)
    padded, mask = np.zeros(rows * length, ids.dtype), np.zeros(rows * length, bool)
    padded[: len(ids)], mask[: len(ids)] = ids, True
    columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (padded, mask)]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def write_token_files(docs: DataFrame, path: str, end_id: int, root: str, length: int = 2048) -> DataFrame:
    """Write the token files of all documents under `root` and return their list.

    `docs` needs doc_id and text (null: empty, only the end id); a null doc_id
    sorts first and repeated rows are all written.  `path` names the tokenizer file
    on every machine, `root` a folder that all machines share.  Returns one row per
    pair of files: part, sequences, documents, n_tokens, start.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        schema = sequence_schema(tokenizer.type, length)
        full = BATCH_SEQUENCES * length
        store, folder = pafs.FileSystem.from_uri(root)
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        store.create_dir(f"{folder}/files")
        names = [f"files/{part:06d}-{attempt}.{kind}.arrows" for kind in ("sequences", "documents")]
        total, waiting = 0, np.empty(0, tokenizer.type)
        with (
            store.open_output_stream(f"{folder}/{names[0]}") as a,
            store.open_output_stream(f"{folder}/{names[1]}") as b,
            pa.ipc.new_stream(a, schema) as sequences,
            pa.ipc.new_stream(b, DOCUMENT_SCHEMA) as documents,
        ):
            for batch in batches:
                for first, last, data, offsets in text_chunks(batch.column("text")):
                    ids, sizes = tokenizer.encode(data, offsets, end_id)
                    starts = total + np.cumsum(sizes) - sizes
                    total += len(ids)
                    doc_ids = batch.column("doc_id").slice(first, last - first)
                    documents.write_batch(
                        pa.RecordBatch.from_arrays([doc_ids, pa.array(starts), pa.array(sizes)], schema=DOCUMENT_SCHEMA)
                    )
                    waiting = np.concatenate([waiting, ids])
                    while len(waiting) >= full:
                        sequences.write_batch(_sequences(waiting[:full], length, schema))
                        waiting = waiting[full:]
            if len(waiting):
                sequences.write_batch(_sequences(waiting, length, schema))
        yield pa.RecordBatch.from_pydict(
            {"part": [part], "sequences": [names[0]], "documents": [names[1]], "n_tokens": [total]}
        )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(run, "part long, sequences string, documents string, n_tokens long")
    files = write_table(files, f"{root}/list")
    # One row per file; the tokens before a file are those of the files before it.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def open_stream(root: str, name: str) -> pa.RecordBatchStreamReader:
    """Open a token file, memory-mapped where the shared folder is a mounted one."""
    store, folder = pafs.FileSystem.from_uri(root)
    place = f"{folder}/{name}"
    return pa.ipc.open_stream(pa.memory_map(place) if isinstance(store, pafs.LocalFileSystem) else store.open_input_file(place))


class Sequences:
    """The equal-length sequences of one token file, each a view of the mapped file."""

    def __init__(self, root: str, name: str):
        self.batches = list(open_stream(root, name))

    def __len__(self) -> int:
        return sum(b.num_rows for b in self.batches)

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Ids and mask of sequence i."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        ids, mask = self.batches[i // BATCH_SEQUENCES].columns
        length, row = ids.type.list_size, i % BATCH_SEQUENCES
        return ids.values.slice(row * length, length).to_numpy(), mask.values.slice(row * length, length)


def read_token_files(files: DataFrame, root: str) -> DataFrame:
    """Every document of the listed files: doc_id, start (ids of all documents
    before it), n_tokens and ids (binary, little-endian unsigned 32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                blocks = [b.column("ids").flatten().to_numpy() for b in open_stream(root, file["sequences"])]
                ids = np.concatenate(blocks) if blocks else np.empty(0, np.uint16)
                for rows in open_stream(root, file["documents"]):
                    starts, sizes = (rows.column(c).to_numpy() for c in ("start", "n_tokens"))
                    own = [ids[s : s + n].astype("<u4").tobytes() for s, n in zip(starts, sizes)]
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id"), pa.array(starts + file["start"]), pa.array(sizes), pa.array(own, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    spread = files.repartitionByRange(max(1, files.count()), "part")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
