"""Token ids of a corpus as flat binary files that training jobs can map into memory.

Each task writes three files: ``.ids``, nothing but little-endian unsigned
integers (16 bits where the vocabulary fits, else 32); ``.offsets``, the
unsigned 64-bit place of each document's first id in there, then the end; and
``.docs``, an Arrow file with the documents' own ids.  Files follow each other
in ascending order of document id.  The list of files holds, as a prefix sum,
how many ids come before each file, so any id has one place in the whole corpus.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from logvane.llm.tables import stored
from logvane.session import work_path

END_ID = 0
MEMO = 600_000  # pieces of text whose ids a Python worker remembers
FILE_LIST = "file string, part int, width int, documents long, tokens long"

# Letters that no other letter follows, and the space before them: a token of their own, or several, in every text.
_LETTERS = r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7f])"
_WORD = re.compile(_LETTERS)
# Else a line break, or white space (Python's includes four separators that tokenizers take for signs) and what follows it.
_PIECE = re.compile(_LETTERS + r"|\n(?=\S)|[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")


class _Remembered(dict):
    """Results of a function by its argument."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self._find = find

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self._find(key)
        return found


class TokenIds:
    """Token ids of texts as bytes.

    Byte-level tokenizers that split texts before white space and behind words
    give each word, and each run of signs between words, the same ids in every
    text, so these are remembered.  Other tokenizers get whole texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._type = np.dtype(f"<u{self.width}")
        splitter = self._tokenizer.pre_tokenizer
        self._by_piece = (self._tokenizer.normalizer is None and isinstance(splitter, pre_tokenizers.ByteLevel)
                          and splitter.use_regex and not splitter.add_prefix_space
                          and all(re.fullmatch(r"<\|\S+\|>", t.content) and not (t.lstrip or t.rstrip)
                                  for t in self._tokenizer.get_added_tokens_decoder().values()))
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._spelling = str.maketrans({c: spell.pre_tokenize_str(c)[0][0]
                                        for c in [" ", *map(chr, range(0xC0, 0x100))]})
        self._pieces = _Remembered(self._piece)

    def _bytes(self, ids: list[int]) -> bytes:
        return np.array(ids, self._type).tobytes()

    def _piece(self, text: str) -> bytes:
        if not _WORD.fullmatch(text):
            return self._bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)
        spelled = text.replace(" ", self._spelling[32]) if text.isascii() else text.translate(self._spelling)
        return self._bytes([t.id for t in self._model.tokenize(spelled)])

    def encode(self, text: str) -> bytes:
        if not self._by_piece:
            return self._bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)
        ids = b"".join(map(self._pieces.__getitem__, _PIECE.findall(text)))
        if len(self._pieces) > MEMO:
            self._pieces.clear()
        return ids


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    return TokenIds(path)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, id_column: str = "doc_id",
                      text_column: str = "text", files: int | None = None) -> tuple[DataFrame, str]:
    """Write the ids of every text, each followed by the end id; returns the list of files and their folder.

    Files are about equal in documents; there are ``files`` of them, or as
    many as the session has shuffle partitions.  A null text counts as empty.
    Documents without an id come last, and rows that share an id follow each
    other, spread over several files if they are many.  An empty table gives
    an empty list.  Only files of tasks that ended well are listed.
    """
    folder = folder or work_path(docs.sparkSession, "token_files")
    if "://" not in folder:
        folder = re.sub(r"^(file:)?/+", "file:///", folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(tokenizer)
        end = encoder._bytes([END_ID])
        store, root = fs.FileSystem.from_uri(folder)
        part, place, documents, sinks = TaskContext.get().partitionId(), 0, 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            if sinks is None:
                store.create_dir(root, recursive=True)
                name = f"{root}/part-{part:06d}-{uuid.uuid4().hex}"
                sinks = [store.open_output_stream(f"{name}.{kind}") for kind in ("ids", "offsets", "docs")]
                keys = pa.ipc.new_file(sinks[2], pa.schema([("id", batch.schema.field("id").type)]))
            starts = np.empty(batch.num_rows, "<u8")
            for i, text in enumerate(batch.column("text")):
                ids = encoder.encode(text.as_py() or "") + end
                starts[i] = place
                place += len(ids) // encoder.width
                sinks[0].write(ids)
            sinks[1].write(starts.tobytes())
            keys.write_batch(batch.select(["id"]))
            documents += batch.num_rows
        if sinks:
            sinks[1].write(np.array([place], "<u8").tobytes())
            keys.close()
            for sink in sinks:
                sink.close()
            yield pa.RecordBatch.from_pydict(
                {"file": [name], "part": pa.array([part], pa.int32()), "width": pa.array([encoder.width], pa.int32()),
                 "documents": [documents], "tokens": [place]})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    order = [F.col("id").asc_nulls_last(), F.col("row")]
    ranges = rows.repartitionByRange(files, *order) if files else rows.repartitionByRange(*order)
    written = stored(ranges.sortWithinPartitions(*order).select("id", "text").mapInArrow(write, FILE_LIST),
                     "token_file_sizes")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return stored(written.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))), "token_file_list"), folder


class TokenFile:
    """One file of token ids; documents are read where they lie, from mapped memory if the disk allows."""

    def __init__(self, store: fs.FileSystem, name: str, width: int):
        if isinstance(store, fs.LocalFileSystem):
            store = fs.LocalFileSystem(use_mmap=True)
        with store.open_input_file(f"{name}.offsets") as offsets:
            self.offsets = np.frombuffer(offsets.read(), "<u8").astype(np.int64)
        self.width = width
        self._ids = store.open_input_file(f"{name}.ids")
        self._docs = store.open_input_file(f"{name}.docs")

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, i: int) -> np.ndarray:
        self._ids.seek(int(self.offsets[i]) * self.width)
        size = int(self.offsets[i + 1] - self.offsets[i]) * self.width
        return np.frombuffer(self._ids.read_buffer(size), f"<u{self.width}")

    def documents(self) -> Iterator[pa.Array]:
        """The documents' own ids, in blocks."""
        blocks = pa.ipc.open_file(self._docs)
        for k in range(blocks.num_record_batches):
            yield blocks.get_batch(k).column("id")


def read_token_files(files: DataFrame, folder: str, id_type: str = "long", tokens: bool = False) -> DataFrame:
    """One row per document of the listed files: ``id``, ``start``, ``n_tokens``, ``ids_crc32`` and, if asked, ``tokens``.

    ``start`` counts the ids of all documents before it.  The checksum is
    taken over the ids as little-endian unsigned 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                source, first = TokenFile(store, row["file"], row["width"]), 0
                for block in source.documents():
                    for at in range(0, len(block), 1000):
                        some = block.slice(at, 1000)
                        ids = [source[first + i].astype("<u4") for i in range(len(some))]
                        places = source.offsets[first:first + len(some) + 1]
                        columns = {"id": some, "start": pa.array(places[:-1] + row["base"]),
                                   "n_tokens": pa.array(np.diff(places)),
                                   "ids_crc32": pa.array([zlib.crc32(i) for i in ids], pa.int64())}
                        if tokens:
                            columns["tokens"] = pa.array([i.astype(np.int64) for i in ids], pa.list_(pa.int64()))
                        yield pa.RecordBatch.from_pydict(columns)
                        first += len(some)

    listed = files.select("file", "width", "base")
    count = max(1, files.count())
    schema = f"id {id_type}, start long, n_tokens long, ids_crc32 long" + (", tokens array<long>" if tokens else "")
    return listed.repartition(count, "file").mapInArrow(read, schema)
