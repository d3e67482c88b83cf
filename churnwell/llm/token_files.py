"""Token ids of a corpus as files that can be read at any place.

Each file holds the ids of consecutive documents as little-endian unsigned 32-bit numbers,
compressed in independent zstandard frames, with a seek table in the public seekable
format at the end: sizes of every frame and a checksum of its content.  A reader fetches
the table and then only the frames that hold the wanted ids; any zstandard tool can
also decompress the file as a whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnwell.llm.archives import open_store
from churnwell.llm.bpe import load
from churnwell.llm.tables import read, written
from churnwell.session import work_dir

# Id that ends a document.
END = 2
FRAME_BYTES = 1 << 20
# Of the seekable format: magic numbers of the frame that holds the table and of the file's end, and the flag for checksums.
TABLE_MAGIC, END_MAGIC, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
# The word pattern of the vocabulary.  Words are encoded each for itself.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
# Characters that Unicode versions may class or lower-case in other ways, and marks that join the letter before.
RARE = "[Σ\u0300-\u036f\u0528-\U0010ffff]"
# Blanks for Python's split alone.
CONTROLS = re.compile("[\x1c-\x1f]")
CACHED_PIECES = 500_000
PLACE = "doc_id long, file string, first long, n_tokens long"


class WordEncoder:
    """Ids by the tokenizers library, which sees each distinct piece of text between blanks once."""

    def __init__(self, content: str):
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        vocab, suffix = self.library.get_vocab(with_added_tokens=False), json.loads(content)["model"]["end_of_word_suffix"]
        self.ends = np.zeros(max(vocab.values()) + 1, bool)  # tokens that end a word
        self.ends[[i for token, i in vocab.items() if token.endswith(suffix)]] = True
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.words, self.rare = regex.compile(WORDS), re.compile(RARE)
        self.cache: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces as one text, whose ids fall apart at the ends of words."""
        ids = np.frombuffer(self.ids(" ".join(pieces)), "<u4")
        ends = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])
        words = np.cumsum([0] + [len(self.words.findall(piece)) for piece in pieces])
        if words[-1] != len(ends) - 1:  # the library splits some piece in another way
            self.cache |= {piece: self.ids(piece) for piece in pieces}
        else:
            data, cuts = ids.tobytes(), (4 * ends[words]).tolist()
            self.cache |= {piece: data[a:b] for piece, a, b in zip(pieces, cuts, cuts[1:])}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian 32-bit numbers; texts with rare characters or special tokens go to the library whole."""
        split = [None if any(s in t for s in self.special) or not t.isascii() and self.rare.search(t) or CONTROLS.search(t)
                 else t.lower().split() for t in texts]
        new = [*set().union(*filter(None, split)).difference(self.cache)]
        if new:
            self.learn(new)
        for text, pieces in zip(texts, split):
            yield self.ids(text) if pieces is None else b"".join(map(self.cache.__getitem__, pieces))
        if len(self.cache) > CACHED_PIECES:  # by then the frequent ones are in
            for piece in new:
                del self.cache[piece]


class FrameWriter:
    """Writes bytes as independent frames, then the seek table."""

    def __init__(self, out: pa.NativeFile, frame_bytes: int = FRAME_BYTES):
        self.out, self.frame_bytes, self.held, self.table = out, frame_bytes, bytearray(), []
        self.compressor = zstandard.ZstdCompressor()

    def write(self, data: bytes) -> None:
        self.held += data
        full = len(self.held) - len(self.held) % self.frame_bytes
        for at in range(0, full, self.frame_bytes):
            self.frame(bytes(self.held[at:at + self.frame_bytes]))
        del self.held[:full]

    def frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.out.write(packed)
        self.table.append(struct.pack("<3I", len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        if self.held:
            self.frame(bytes(self.held))
        end = struct.pack("<IBI", len(self.table), CHECKSUMS, END_MAGIC)
        self.out.write(struct.pack("<2I", TABLE_MAGIC, 12 * len(self.table) + len(end)) + b"".join(self.table) + end)
        self.out.close()


class FrameReader:
    """Reads any range of the bytes that a FrameWriter was given, decompressing only the frames it touches."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        count, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != END_MAGIC or flags != CHECKSUMS:
            raise ValueError("the file has no seek table with checksums")
        entries = [*struct.iter_unpack("<3I", file.read_at(12 * count, size - 9 - 12 * count))]
        packed, sizes, self.sums = zip(*entries) if entries else ((), (), ())
        self.places, self.starts = ([*accumulate(lengths, initial=0)] for lengths in (packed, sizes))
        self.decompressor, self.last = zstandard.ZstdDecompressor(), (-1, b"")
        self.frames_read = 0

    def frame(self, number: int) -> bytes:
        if self.last[0] != number:
            at, end = self.places[number:number + 2]
            data = self.decompressor.decompress(self.file.read_at(end - at, at))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.sums[number]:
                raise ValueError(f"frame {number} doesn't match its checksum")
            self.last, self.frames_read = (number, data), self.frames_read + 1
        return self.last[1]

    def read(self, start: int, length: int) -> bytes:
        parts, end, number = [], start + length, bisect_right(self.starts, start) - 1
        while start < end:
            at = self.starts[number]
            parts.append(self.frame(number)[start - at:end - at])
            number += 1
            start = self.starts[number]
        return b"".join(parts)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write the ids of all documents under ``path`` in ascending order of doc_id and return their places.

    Places (doc_id, file, first, n_tokens, start) count ids: ``first`` is the document's position in its
    file, ``start`` in the whole corpus.  Every document ends with the id END; a null or empty text
    has no other id.  Rows with a null id come first, repeated ids stay side by side, each with its own place.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"content": load(tokenizer)})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        encoder = held.setdefault("encoder", None) or WordEncoder(held["content"])
        held["encoder"] = encoder  # one for each Python worker: the words it knows serve later tasks too
        store, folder = open_store(path)
        store.create_dir(folder, recursive=True)
        name, at, out = f"{uuid.uuid4().hex}.zst", 0, None  # a repeated task writes a file of its own
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch.slice(low, 256)
                out = out or FrameWriter(store.open_output_stream(f"{folder}/{name}", compression=None), frame_bytes)
                sizes = []
                for ids in encoder.encode([t.as_py() or "" for t in part.column(1)]):
                    out.write(ids + END.to_bytes(4, "little"))
                    sizes.append(len(ids) // 4 + 1)
                firsts = [*accumulate(sizes, initial=at)]
                at = firsts.pop()
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([name] * len(part)), pa.array(firsts, pa.int64()),
                                                  pa.array(sizes, pa.int64())], ["doc_id", "file", "first", "n_tokens"])
        if out:
            out.close()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    places = written(ordered.mapInArrow(write, PLACE), "token-places")
    files = sorted(places.groupBy("file").agg(F.min(F.struct("doc_id", "first")).alias("least"), F.sum("n_tokens").alias("n"))
                   .select("least.doc_id", "file", "n").collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    before = accumulate((r["n"] for r in files), initial=0)  # one row for each file
    starts = docs.sparkSession.createDataFrame([(r["file"], b) for r, b in zip(files, before)], "file string, before long")
    return places.join(F.broadcast(starts), "file").select("*", (F.col("before") + F.col("first")).alias("start")).drop("before")


def read_tokens(places: DataFrame, path: str) -> DataFrame:
    """(doc_id, start, ids) of the documents at these places; ``ids`` are the bytes as stored, with the end id."""
    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        name, reader = None, None
        for batch in batches:
            for low in range(0, len(batch), 256):
                part, out = batch.slice(low, 256), []
                for file, first, n in zip(*(part.column(i).to_pylist() for i in (2, 3, 4))):
                    if file != name:
                        name, reader = file, FrameReader(store.open_input_file(f"{folder}/{file}"))
                    out.append(reader.read(4 * first, 4 * n))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(out, pa.binary())],
                                                 ["doc_id", "start", "ids"])

    return places.select("doc_id", "start", "file", "first", "n_tokens").repartition("file").sortWithinPartitions(
        "file", "first").mapInArrow(fetch, "doc_id long, start long, ids binary")


def token_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read every one back, and report its place and a checksum of its ids."""
    path = work_dir(spark, "tokens")
    places = write_tokens(read(spark, data_dir, "documents"), path, default_tokenizer())
    return read_tokens(places, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
