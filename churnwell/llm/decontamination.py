"""Benchmark passages in documents, found by shared q-grams in diagonal bands and banded alignment."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell.llm.tables import read

Q = 8
EDIT_SHARE = 0.1
BLOCK_BYTES = 4 << 20
TABLE_BITS = 20
MIX = np.uint64(0x9E3779B97F4A7C15)
BLANKS = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def plain(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text with ASCII letters in lower case and each white-space byte as a blank."""
    return np.frombuffer((text or "").encode().lower().translate(BLANKS), np.uint8)


def grams(data: np.ndarray) -> np.ndarray:
    """The Q bytes from each place on, as one number."""
    return np.ndarray(max(len(data) - Q + 1, 0), "<u8", data, strides=(1,)) if len(data) >= Q else np.empty(0, "<u8")


class Passages:
    """Benchmark passages with an index of their q-grams.

    A passage of n bytes found with at most k edits shares at least n - Q + 1 - k * Q
    q-grams with its place in the text, on diagonals that lie within k of each other.
    k is EDIT_SHARE of n, or less where that bound would fall below one.  Passages
    shorter than Q bytes can't be told from chance and never match.
    """

    def __init__(self, items: list[tuple[int, str]]):
        kept = [(i, data) for i, text in items if len(data := plain(text)) >= Q]
        self.ids, self.data = [i for i, _ in kept], [data for _, data in kept]
        sizes = np.array([len(d) for d in self.data], np.int64)
        self.budget = np.minimum((sizes * EDIT_SHARE).astype(np.int64), (sizes - Q) // Q)
        self.least = sizes - Q + 1 - self.budget * Q
        codes = np.concatenate([grams(d) for d in self.data] or [np.empty(0, "<u8")])
        order = np.argsort(codes, kind="stable")
        self.item = np.repeat(np.arange(len(kept)), sizes - Q + 1)[order]
        self.place = np.concatenate([np.arange(n - Q + 1) for n in sizes] or [np.empty(0, np.int64)])[order]
        self.codes, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.code = np.repeat(np.arange(len(self.codes)), self.count)
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[(self.codes * MIX) >> np.uint64(64 - TABLE_BITS)] = True

    def align(self, item: int, data: np.ndarray, diagonal: int, width: int) -> int:
        """Fewest edits between a passage and the text on ``width`` diagonals from ``diagonal`` on."""
        passage, steps = self.data[item], np.arange(width)
        text = np.zeros(len(passage) + width, np.int16) - 1
        low, high = max(diagonal, 0), min(diagonal + len(text), len(data))
        text[low - diagonal:high - diagonal] = data[low:high]
        row = np.zeros(width, np.int64)
        for i, letter in enumerate(passage):
            new = row + (text[i:i + width] != letter)
            new[:-1] = np.minimum(new[:-1], row[1:] + 1)
            row = np.minimum.accumulate(new - steps) + steps
        return int(row.min())

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item id, edits, first and end byte of the shared q-grams) of the best place of each passage in a text."""
        data = plain(text)
        codes = grams(data)
        at = np.flatnonzero(self.table[(codes * MIX) >> np.uint64(64 - TABLE_BITS)])
        if not len(self.ids) or len(at) < self.least.min():
            return []
        spot = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        same = self.codes[spot] == codes[at]
        at, spot = at[same], spot[same]
        present = np.zeros(len(self.codes), bool)
        present[spot] = True
        shared = np.bincount(self.item[present[self.code]], minlength=len(self.ids))
        wanted = shared >= self.least  # only these have enough q-grams anywhere in the text
        if not wanted.any():
            return []
        present[:] = False
        present[self.code[wanted[self.item]]] = True
        at, spot = at[present[spot]], spot[present[spot]]
        count = self.count[spot]
        entry = np.repeat(self.first[spot] - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, at = self.item[entry], np.repeat(at, count)
        kept = wanted[item]
        item, at, entry = item[kept], at[kept], entry[kept]
        step = self.budget[item] + 1
        band = (at - self.place[entry]) // step
        keys, counts = np.unique(item * (1 << 40) + band + (1 << 39), return_counts=True)
        hits = dict(zip(keys.tolist(), counts.tolist()))
        found: dict[int, tuple[int, int, int, int]] = {}
        for key in sorted(hits.keys() | {k - 1 for k in hits}):  # bands are two steps wide and one step apart
            i, b = key >> 40, (key & ((1 << 40) - 1)) - (1 << 39)
            if hits.get(key, 0) + hits.get(key + 1, 0) < self.least[i]:
                continue
            width = 2 * (int(self.budget[i]) + 1)
            edits = self.align(i, data, b * width // 2, width)
            if edits <= self.budget[i] and (i not in found or edits < found[i][1]):
                own = at[(item == i) & ((band == b) | (band == b + 1))]
                found[i] = self.ids[i], edits, int(own.min()), int(own.max()) + Q
        return list(found.values())


def blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's passages in blocks of about ``block_bytes``, so that any number of them can be searched for."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    parts = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    for part in range(parts):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
               .orderBy("item_id", "text").collect()]


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, edits, start, end) for every document and benchmark passage in it.

    ``start`` and ``end`` are bytes of the UTF-8 text.  Null and empty texts on either side
    never match.
    """
    def search(shared: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(shared.value)
            for batch in batches:
                found = [(doc, *hit) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                         for hit in passages.find(text)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * len(names))],
                                                names)
        return run

    names = ["doc_id", "item_id", "edits", "start", "end"]
    rows, context = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), docs.sparkSession.sparkContext
    return reduce(DataFrame.union, [rows.mapInArrow(search(context.broadcast(items)), ", ".join(f"{n} long" for n in names))
                                    for items in blocks(benchmark)])


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents whose ``text`` holds a benchmark passage."""
    def leaked(shared: Broadcast):
        @F.pandas_udf("boolean")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            passages = Passages(shared.value)
            for texts in batches:
                yield pd.Series([bool(passages.find(t)) for t in texts], dtype=bool)
        return run("text")

    for items in blocks(benchmark):
        docs = docs.where(~leaked(docs.sparkSession.sparkContext.broadcast(items)))
    return docs


def leaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
