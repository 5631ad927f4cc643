"""Token ids of a corpus in length-delimited binary files, in key order, with an index for shuffled reads.

Each record is framed as length (8 bytes), masked checksum of the length (4),
the ids as little-endian unsigned integers, and their masked checksum (4).
Ids take 2 bytes where the vocabulary has at most 65,536, else 4. Checksums are
CRC-32. A file's index beside it holds, for each record, its key, its offset,
its number of ids and the bytes of each id, as four 8-byte integers.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlens.llm.tables import fresh_folder, stored
from textlens.llm.wordgrid import Texts, slices, span_hash

CACHED_UNITS = 1_000_000
_encoders: dict[str, "CachedEncoder"] = {}


def _ends_in_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the UTF-8 character before each place is white space beyond ASCII."""
    a, b, c = (data[at - k] for k in (3, 2, 1))
    two = (b == 0xC2) & ((c == 0x85) | (c == 0xA0))  # next line, no-break space
    general = (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))  # U+2000 to 200A, 2028, 2029, 202F
    rest = (a == 0xE1) & (b == 0x9A) & (c == 0x80) | (a == 0xE2) & (b == 0x81) & (c == 0x9F) | (a == 0xE3) & (b == 0x80) & (c == 0x80)
    return two | general | rest


class CachedEncoder:
    """A byte-level BPE tokenizer that encodes each distinct piece of text once.

    Texts are cut before every blank that follows a character other than white
    space. The tokenizer's own pattern always cuts there, so the ids of the
    pieces, joined, are the ids of the text. New pieces are encoded in one
    string; the number of bytes that each id stands for tells them apart.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.bytes[i] = len(token)  # one printed character for each byte
        self._clear()

    def _clear(self) -> None:
        self.known: dict[int, int] = {}
        self.pool = np.zeros(1 << 20, np.uint32)
        self.begin = np.zeros(1, np.int64)  # begin[i] to begin[i + 1]: the ids of unit i

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin and end."""
        data, offsets = texts.data, texts.offsets
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        cut = data == 32
        cut[1:] &= ~blank[:-1]
        wide = np.flatnonzero(cut[3:] & (data[2:-1] >= 0x80)) + 3 if len(data) > 3 else np.zeros(0, np.int64)
        cut[wide[_ends_in_wide_space(data, wide)]] = False
        if len(data) > 2 and data[0] == 0xC2 and data[1] in (0x85, 0xA0):
            cut[2] = False
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        hashes, where, back = np.unique(span_hash(data, start, end), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_UNITS:
            self._clear()
        keys = hashes.tolist()
        fresh = [k for k, h in enumerate(keys) if h not in self.known]
        if fresh:
            self._add([keys[k] for k in fresh], data, start[where[fresh]], end[where[fresh]])
        unit = np.array([self.known[h] for h in keys])[back]
        size = self.begin[unit + 1] - self.begin[unit]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[np.repeat(self.begin[unit] - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.searchsorted(start, offsets)]

    def _add(self, keys: list[int], data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        raw = data.tobytes()
        # a unit that begins with a blank may follow another that does not end in one
        simple = (data[start] == 32) & ~np.isin(data[end - 1], (32, 9, 10, 11, 12, 13)) & (data[end - 1] < 128)
        ids, sizes = [], []
        joined = np.flatnonzero(simple)
        if len(joined):
            found = np.array(self.tokenizer.encode(b"".join(raw[a:b] for a, b in zip(start[joined], end[joined])).decode(), add_special_tokens=False).ids, np.uint32)
            at = np.searchsorted(np.cumsum(self.bytes[found]), np.cumsum(end[joined] - start[joined])) + 1
            ids.append(found)
            sizes.append(np.diff(at, prepend=0))
        single = np.flatnonzero(~simple)
        for e in self.tokenizer.encode_batch([raw[start[k]:end[k]].decode() for k in single], add_special_tokens=False):
            ids.append(np.array(e.ids, np.uint32))
            sizes.append(np.array([len(e.ids)]))
        new, size = np.concatenate(ids), np.concatenate(sizes)
        used = int(self.begin[-1])
        if used + len(new) > len(self.pool):
            self.pool = np.concatenate([self.pool[:used], np.zeros(max(len(self.pool), 2 * len(new)), np.uint32)])
        self.pool[used:used + len(new)] = new
        first = len(self.begin) - 1
        self.begin = np.concatenate([self.begin, used + np.cumsum(size)])
        for n, k in enumerate(np.concatenate([joined, single]).tolist()):
            self.known[keys[k]] = first + n


def encoder(path: str) -> CachedEncoder:
    """This process's encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = CachedEncoder(path)
    return _encoders[path]


def masked(data: bytes) -> int:
    """CRC-32, turned by 15 bits and shifted by a constant, so that a checksum of stored checksums stays useful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload))))


def read_frame(source) -> bytes:
    """The next record of an open file; raises if it is damaged."""
    head = source.read(12)
    length, check = struct.unpack("<QI", head)
    if check != masked(head[:8]):
        raise ValueError("damaged record length")
    payload = source.read(length)
    if len(payload) != length or struct.unpack("<I", source.read(4))[0] != masked(payload):
        raise ValueError("damaged record")
    return payload


def read_index(path: str) -> np.ndarray:
    """Rows of (key, offset, number of ids, bytes of an id) of a record file."""
    files, name = fs.FileSystem.from_uri(path)
    with files.open_input_stream(name + ".index") as f:
        return np.frombuffer(f.read(), "<i8").reshape(-1, 4)


def read_records(path: str, order: Iterable[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """(key, ids) of a file's records, in stored order or in the given order of record numbers."""
    index = read_index(path)
    files, name = fs.FileSystem.from_uri(path)
    with (files.open_input_stream(name) if order is None else files.open_input_file(name)) as f:
        for i in range(len(index)) if order is None else order:
            if order is not None:
                f.seek(int(index[i, 1]))
            yield int(index[i, 0]), np.frombuffer(read_frame(f), f"<u{index[i, 3]}").astype("<u4")


def write_token_records(docs: DataFrame, tokenizer: str, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 2) -> DataFrame:
    """Encode every text, write the ids in ascending key order and return one row per file: part, path, records, ids.

    Null is an empty text, and ``end_id`` follows every text. Keys are integers
    without null; rows of an equal key stay, in any order. ``folder`` is shared
    by all executors. A file appears under its name only when it is whole, so a
    task that runs twice leaves the same result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        width = 2 if max(len(encoder(tokenizer).bytes), end_id + 1) <= 1 << 16 else 4
        part = TaskContext.get().partitionId()
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        name, attempt = f"{root}/part-{part:06d}.records", uuid.uuid4().hex
        index, at, total = [], 0, 0
        with files.open_output_stream(f"{name}.{attempt}") as out:
            for batch in batches:
                for piece in slices(batch, "_text"):
                    ids, edge = encode(Texts(piece.column("_text")))
                    keys = piece.column("key").to_numpy()
                    records = []
                    for i in range(len(keys)):
                        payload = np.append(ids[edge[i]:edge[i + 1]], np.uint32(end_id)).astype(f"<u{width}").tobytes()
                        records.append(frame(payload))
                        index.append((keys[i], at, len(payload) // width, width))
                        at += len(payload) + 16
                        total += len(payload) // width
                    out.write(b"".join(records))
        with files.open_output_stream(f"{name}.index.{attempt}") as out:
            out.write(np.array(index, "<i8").tobytes())
        files.move(f"{name}.index.{attempt}", f"{name}.index")
        files.move(f"{name}.{attempt}", name)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/part-{part:06d}.records"], "records": [len(index)], "ids": [total]})

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("_text")).repartitionByRange("key").sortWithinPartitions("key")
    return stored(ordered.mapInArrow(run, "part long, path string, records long, ids long"), "token-files")


def read_token_records(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every record of the files that ``write_token_records`` returned: key, start, n_tokens, ids_crc32.

    ``start`` is the number of ids in all records before it.
    """
    before = F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))  # one row per file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, sizes, sums = [], [], []
                for k, ids in read_records(row["path"]):
                    keys.append(k)
                    sizes.append(len(ids))
                    sums.append(zlib.crc32(ids.tobytes()))
                start = np.cumsum([row["before"], *sizes[:-1]]) if keys else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(start, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                                                 ["key", "start", "n_tokens", "ids_crc32"])

    parts = files.sparkSession.sparkContext.defaultParallelism * 4
    return (files.select("path", before.cast("long").alias("before")).repartition(parts, "path")
            .mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", key))


def token_record_digest(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the records into a new shared folder and describe each one as it is read back."""
    return read_token_records(write_token_records(docs, tokenizer, fresh_folder(docs.sparkSession, "token-records"), key, text), key)
