"""Token-id files made of independent zstandard frames, with a seek table at the end.

Layout of a file, which any zstandard reader can decompress as a whole:

* one frame for each document, with its own checksum: its token ids as little-endian
  unsigned 32-bit integers;
* a skippable frame with the document ids as signed 64-bit integers;
* a skippable frame with the seek table: for every frame before it the compressed and
  decompressed size and a checksum, then the number of frames, a flag byte and a magic
  number (the public zstandard seekable format).

A reader fetches the seek table and the ids, then only the frames of the documents that
it needs.
"""

from __future__ import annotations

import re
import string
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_analytics.llm.stored import stored
from wager_analytics.llm.word_ids import ids_of_words
from wager_analytics.session import work_dir

SKIPPABLE_IDS = 0x184D2A50
SKIPPABLE_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")
HEADER = struct.Struct("<II")
CHECKSUMS = 0x80
MAX_CACHED_WORDS = 800_000
ROWS_AT_ONCE = 1000
DOCUMENTS_PER_FILE = 20_000
END = "\n"  # Stands for the end id: no word has a line break.

# A comma or full stop that belongs to the marks before it.
JOINED_MARKS = re.compile(r"[,.](?=[ \n])(?:(?<=[^\w \n].)|(?<=_.))")


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents to one open binary file, one frame each."""

    def __init__(self, out, level: int = 3):
        self.out = out
        self.pack = zstandard.ZstdCompressor(level=level, write_checksum=True).compress
        self.entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self.pack(ids)
        self.out.write(frame)
        self.entries.append((len(frame), len(ids), _checksum(ids)))
        self.doc_ids.append(doc_id)

    def close(self) -> None:
        known = np.array(self.doc_ids, "<i8").tobytes()
        self.out.write(HEADER.pack(SKIPPABLE_IDS, len(known)) + known)
        self.entries.append((HEADER.size + len(known), 0, _checksum(b"")))
        table = np.array(self.entries, ENTRY).tobytes()
        self.out.write(HEADER.pack(SKIPPABLE_TABLE, len(table) + FOOTER.size) + table)
        self.out.write(FOOTER.pack(len(self.entries), CHECKSUMS, SEEKABLE_MAGIC))


class TokenFileReader:
    """Reads single documents of an open, seekable binary file."""

    def __init__(self, source, size: int):
        self.source = source
        self.unpack = zstandard.ZstdDecompressor().decompress
        source.seek(size - FOOTER.size)
        frames, _, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("no seek table at the end of the file")
        source.seek(size - FOOTER.size - frames * ENTRY.itemsize)
        self.table = np.frombuffer(source.read(frames * ENTRY.itemsize), ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.table["packed"], dtype=np.int64)])
        source.seek(int(self.offsets[-2]) + HEADER.size)
        self.doc_ids = np.frombuffer(source.read(int(self.table["packed"][-1]) - HEADER.size), "<i8")

    def __len__(self) -> int:
        return len(self.doc_ids)

    def read(self, position: int) -> bytes:
        """Token ids of the document at ``position``; raises if they are damaged."""
        entry = self.table[position]
        self.source.seek(int(self.offsets[position]))
        ids = self.unpack(self.source.read(int(entry["packed"])), max_output_size=int(entry["plain"]))
        if len(ids) != entry["plain"] or _checksum(ids) != entry["checksum"]:
            raise ValueError(f"frame {position} is damaged")
        return ids


class WordEncoder(dict):
    """Ids of texts by a tokenizer that drops white space and ends every word with a token
    of its own.

    Words seen before are looked up.  A new word is taken apart into letters and the marks
    after them, which the tokenizer also keeps apart; new runs of letters are encoded
    many at a time and told apart by their last tokens.  Every text ends with ``end_id``.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        known = self.tokenizer.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.ends_word[[i for token, i in known.items() if token.endswith("</w>")]] = True
        self.end = struct.pack("<I", end_id)
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.update({"": b"", END: self.end})

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn_letters(self, stems: list[str]) -> None:
        ids = np.concatenate(self._encoded([" ".join(stems)]))
        cuts = np.flatnonzero(self.ends_word[ids]) + 1
        if len(cuts) != len(stems):  # a letter that the tokenizer takes for something else
            self.update(zip(stems, (e.tobytes() for e in self._encoded(stems))))
            return
        packed, starts = ids.tobytes(), [0, *(4 * cuts).tolist()]
        self.update((stem, packed[i:j]) for stem, i, j in zip(stems, starts, starts[1:]))

    def _learn(self, words: set[str]) -> None:
        parts, stems, others = [], set(), set()
        for word in words:
            if word.isalpha() and word.isascii():
                stems.add(word.lower())
                if not word.islower():
                    parts.append((word, word.lower(), ""))
                continue
            stem = word.rstrip(string.punctuation)
            if stem.lower().isalpha():  # not so for a letter that becomes a letter and an accent
                stems.add(stem)
                if stem != word:
                    marks = word[len(stem) :]
                    parts.append((word, stem, marks))
                    others.add(marks)
            else:
                others.add(word)
        new = list(stems.difference(self))
        for start in range(0, len(new), 500):
            self._learn_letters(new[start : start + 500])
        new = list(others.difference(self))
        for start in range(0, len(new), 5000):
            some = new[start : start + 5000]
            self.update(zip(some, (e.tobytes() for e in self._encoded(some))))
        for word, stem, marks in parts:
            self[word] = self[stem] + self[marks]

    def _spaced(self, text: str) -> str:
        """The text with spaces for line breaks and before the comma or full stop that ends
        a word, and the end mark."""
        if text.isascii() and "<|" not in text:  # which may begin a special token
            text = text.lower()
        text = text.replace("\n", " ")
        # The small form of İ ends in a mark of its own.
        if "İ" not in text and not JOINED_MARKS.search(text):
            text = text.replace(", ", " , ").replace(". ", " . ")
        return f"{text} {END}"

    def look_up(self, words: list[str]) -> list[bytes]:
        if len(self) > MAX_CACHED_WORDS:
            self._forget()
        self._learn(set(words).difference(self))
        return [self[word] for word in words]

    def encode(self, texts: list[str]) -> pa.BinaryArray:
        """Packed ids of each text and the end id."""
        return ids_of_words([self._spaced(text) for text in texts], self.look_up)


@lru_cache(maxsize=2)
def word_encoder(path: str, end_id: int) -> WordEncoder:
    return WordEncoder(path, end_id)


def _open_folder(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder on any store that the workers reach."""
    return pyarrow.fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> DataFrame:
    """Encode every text and write the ids to files in ascending ``doc_id`` order.

    Each document's ids are followed by ``end_id``.  Returns one row per file: ``file``
    (0, 1, ... in document order), ``name`` and ``tokens``.  A null text counts as empty.
    Rows without an id come first and are stored under the smallest signed 64-bit
    integer; rows that share an id are stored next to each other.
    """
    spark = docs.sparkSession
    missing = -(1 << 63)
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(missing)).alias("doc_id"), F.col("text").cast("string")
    )
    # Where each file begins: a few ids, found from the id column alone.
    files = max(1, -(-texts.count() // DOCUMENTS_PER_FILE))
    shares = [i / files for i in range(1, files)]
    bounds = sorted(set(texts.approxQuantile("doc_id", shares, 0.1 / files))) if shares else []
    if bounds:
        bounds = [int(b) for b in bounds]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path, end_id)
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            file = np.searchsorted(np.array(bounds, "<i8"), batch.column(0).to_numpy(), side="right")
            ids = encoder.encode([text or "" for text in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(file.astype("<i4")), batch.column(0), ids],
                ["file", "doc_id", "ids"],
            )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open_folder(folder)
        file, writer, tokens, name = None, None, 0, ""

        def finish() -> pa.RecordBatch:
            writer.close()
            writer.out.close()
            return pa.RecordBatch.from_pydict({"file": pa.array([file], pa.int32()), "name": [name], "tokens": [tokens]})

        for batch in batches:
            for number, doc_id, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if number != file:
                    if writer:
                        yield finish()
                    # A task that runs again writes a new file; only the reported one is read.
                    file, tokens, name = number, 0, f"tokens-{number:06d}-{uuid.uuid4().hex}.zst"
                    writer = TokenFileWriter(store.open_output_stream(f"{base}/{name}", compression=None))
                writer.add(doc_id, ids)
                tokens += len(ids) // 4
        if writer:
            yield finish()

    store, base = _open_folder(folder)
    store.create_dir(base, recursive=True)
    encoded = texts.mapInArrow(encode, "file int, doc_id long, ids binary")
    in_order = encoded.repartitionById(files, F.col("file")).sortWithinPartitions("file", "doc_id", "ids")
    return stored(in_order.mapInArrow(write, "file int, name string, tokens long"), "token_file_list")


def read_token_files(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids``."""
    listed = sorted((row["file"], row["name"], row["tokens"]) for row in files.collect())
    starts = np.concatenate([[0], np.cumsum([tokens for _, _, tokens in listed], dtype=np.int64)]).tolist()
    todo = [(name, start) for (_, name, _), start in zip(listed, starts)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open_folder(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                path = f"{base}/{name}"
                with store.open_input_file(path) as source:
                    reader = TokenFileReader(source, source.size())
                    for first in range(0, len(reader), 1000):
                        ids = [reader.read(i) for i in range(first, min(first + 1000, len(reader)))]
                        ends = np.cumsum([len(i) // 4 for i in ids], dtype=np.int64) + start
                        begins = np.concatenate([[start], ends[:-1]])
                        start = int(ends[-1])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(reader.doc_ids[first : first + len(ids)]), pa.array(begins), pa.array(ids, pa.binary())],
                            ["doc_id", "start", "ids"],
                        )

    names = spark.createDataFrame(todo, "name string, start long").repartition(max(1, len(todo)))
    missing = F.lit(-(1 << 63))
    return names.mapInArrow(read, "doc_id long, start long, ids binary").withColumn(
        "doc_id", F.when(F.col("doc_id") != missing, F.col("doc_id"))
    )


def token_file_report(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Write the token files of ``docs`` under the shared working folder, read them back
    and describe each document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    folder = work_dir(docs.sparkSession, "llm/token_files")
    files = write_token_files(docs, tokenizer_path, end_id, folder)
    return read_token_files(docs.sparkSession, files, folder).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
