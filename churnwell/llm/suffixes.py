"""Removing long passages that occur more than once in a corpus.

A passage is a run of LENGTH bytes.  Two equal runs hold the same *anchor*: the
place whose next GRAM bytes have the smallest hash in the run.  Anchors are few, so
they find the places worth comparing: where the bytes around an anchor are the same in
two places, every run between its first and last one repeats; where only the anchor
itself is shared, the runs around it are compared one by one.  That comparison keeps a
logarithmic family of sorted arrays of suffixes, each cut to LENGTH bytes.  The suffixes
around an anchor that very many texts share are dealt over several families by ranges of
their hashes, so equal ones still meet and no family grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell.llm.tables import read, written

LENGTH = 400
GRAM = 32
FACTOR = 0x9E3779B97F4A7C15
LETTERS = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
PLACE_BITS = 32
PART_ROWS = 2_000
GROUP_RUNS = 1 << 16


def powers(base: int, n: int) -> np.ndarray:
    """base^0 to base^(n - 1), modulo 2^64."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), base, np.uint64)]))[:n]


class Hashes:
    """Hashes of all substrings of a text, from sums of letters times powers."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(LETTERS[data] * powers(FACTOR, len(data)))])
        self.back = powers(pow(FACTOR, -1, 1 << 64), len(data) + 1)

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.back[start]
        value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(29))

    def runs(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each place on."""
        start = np.arange(max(len(self.sums) - length, 0))
        return self.between(start, start + length)


def anchors(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """(gram hash, hash of all bytes that its runs cover, first run, number of runs) of each anchor."""
    if len(data) < length:
        return np.empty((0, 4), np.int64)
    gram = min(GRAM, length)
    hashes, width = Hashes(data), length - gram + 1
    grams = hashes.runs(gram)
    low = np.uint64((1 << PLACE_BITS) - 1)
    keys = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)  # of equal hashes, the first place is smallest
    parts = np.concatenate([keys, np.full(-len(keys) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(parts, 1).ravel()
    behind = np.minimum.accumulate(parts[:, ::-1], 1)[:, ::-1].ravel()
    n = len(data) - length + 1
    chosen = np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & low
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    count = np.diff(np.append(first, n))
    around = hashes.between(first, first + count - 1 + length)
    return np.column_stack([grams[chosen[first].astype(np.int64)].view(np.int64), around.view(np.int64), first, count])


class SuffixFamily:
    """Sorted arrays of suffixes, each at least twice as long as the next.

    A new batch is sorted and scanned against every array; equal suffixes are marked
    on both sides.  Then arrays of like size merge, so each suffix moves only a
    logarithmic number of times.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(0, bool)

    def add(self, suffixes: np.ndarray) -> None:
        """Add the hashes of new suffixes, which are numbered on from those before."""
        numbers = np.arange(len(self.repeated), len(self.repeated) + len(suffixes))
        self.repeated = np.concatenate([self.repeated, np.zeros(len(suffixes), bool)])
        order = np.argsort(suffixes, kind="stable")
        new, numbers = suffixes[order], numbers[order]
        same = np.flatnonzero(new[1:] == new[:-1])
        self.repeated[numbers[same]] = self.repeated[numbers[same + 1]] = True
        for old, owners in self.levels:
            at = np.searchsorted(old, new)
            met = old[np.minimum(at, len(old) - 1)] == new
            self.repeated[numbers[met]] = True
            self.repeated[owners[at[met]]] = True
        self.levels.append((new, numbers))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, x), (b, y) = self.levels[-2:]
            merged = np.concatenate([a, b])
            order = np.argsort(merged, kind="stable")  # two sorted runs, merged in one sweep
            self.levels[-2:] = [(merged[order], np.concatenate([x, y])[order])]


def joined(spans: np.ndarray) -> np.ndarray:
    """Sorted spans (start, end) with overlapping and touching ones made one."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.column_stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]])


def pieces(docs: DataFrame, places: DataFrame, length: int, group_runs: int) -> DataFrame:
    """What surrounds the anchors of ``places`` (gram, one) that have different surroundings.

    Equal runs get the same (gram, part), and each such group about ``group_runs`` different runs at most.  ``data``
    holds the text of a piece or, where an anchor has several parts, the hashes of those runs that belong to the part,
    with their ``offsets`` from ``first``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, data, asked in zip(*(c.to_pylist() for c in batch.columns)):
                for gram, parts, first, runs in (a.values() for a in asked):
                    piece = data[first:first + runs - 1 + length]
                    if parts == 1:
                        rows.append((gram, 0, doc, first, piece, None))
                        continue
                    hashes = Hashes(np.frombuffer(piece, np.uint8)).runs(length)
                    part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                    order = np.argsort(part, kind="stable").astype(np.int32)
                    for at in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                        rows.append((gram, int(part[at[0]]), doc, first, hashes[at].tobytes(), at.tobytes()))
            types = [pa.int64()] * 4 + [pa.binary()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)],
                                             ["gram", "part", "doc_id", "first", "data", "offsets"])

    mixed = places.groupBy("gram").agg(F.count("*").alias("n"), F.ceil(F.sum("one.runs") / group_runs).alias("parts"))
    asked = places.join(mixed.where("n > 1").select("gram", "parts"), "gram").select("one.*", "gram", "parts").groupBy(
        "doc_id").agg(F.collect_list(F.struct("gram", "parts", "first", "runs")).alias("asked"))  # a document's own anchors
    return docs.join(asked, "doc_id").select("doc_id", "data", "asked").mapInArrow(
        cut, "gram long, part long, doc_id long, first long, data binary, offsets binary")


def repeated_spans(docs: DataFrame, length: int = LENGTH, group_runs: int = GROUP_RUNS) -> DataFrame:
    """(doc_id, spans) of the documents (doc_id, data) with bytes in a run of ``length`` that also starts elsewhere."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(np.frombuffer(d.as_py(), np.uint8), length) for d in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(), list(map(len, found)))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, np.vstack(found or [np.empty((0, 4), np.int64)]).T)],
                                             ["doc_id", "gram", "around", "first", "runs"])

    def runs_of(data: bytes, offsets: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        if offsets is not None:
            return np.frombuffer(data, np.uint64), np.frombuffer(offsets, np.int32)
        hashes = Hashes(np.frombuffer(data, np.uint8)).runs(length)
        return hashes, np.arange(len(hashes))

    def spans(family: SuffixFamily, ids: list[np.ndarray], starts: list[np.ndarray]) -> pa.RecordBatch:
        doc, start = (np.concatenate([np.zeros(0, np.int64), *parts])[family.repeated] for parts in (ids, starts))
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)])) if len(doc) else order
        last = np.append(new[1:] - 1, len(doc) - 1) if len(doc) else order
        return pa.RecordBatch.from_arrays(list(map(pa.array, (doc[new], start[new], start[last] + length))),
                                          ["doc_id", "start", "end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family, ids, starts, last = SuffixFamily(), [], [], None
        for batch in filter(len, batches):
            keys = np.column_stack([c.to_numpy() for c in batch.columns[:2]])
            fresh = np.append(last is None or (keys[0] != last).any(), (keys[1:] != keys[:-1]).any(1))
            last, at = keys[-1], 0
            while at < len(batch):
                if fresh[at] and len(family.repeated) >= group_runs:  # no later group has runs equal to these
                    yield spans(family, ids, starts)
                    family, ids, starts = SuffixFamily(), [], []
                borders = np.flatnonzero(fresh[at + 1:at + PART_ROWS + 1])
                part = batch.slice(at, int(borders[-1]) + 1 if len(borders) else PART_ROWS)
                hashes, offsets = zip(*map(runs_of, *(c.to_pylist() for c in part.columns[4:])))
                family.add(np.concatenate(hashes))
                ids.append(np.repeat(part.column(2).to_numpy(), list(map(len, hashes))))
                starts.append(np.concatenate([f + o for f, o in zip(part.column(3).to_pylist(), offsets)]))
                at += len(part)
        yield spans(family, ids, starts)

    found = written(docs.mapInArrow(find, "doc_id long, gram long, around long, first long, runs long"), "anchors")
    # Written on its own, so that the join can split the rows of a very common passage over tasks.
    shared = written(found.groupBy("gram").count().where("count > 1").select("gram"), "shared-grams")
    found = written(found.join(shared, "gram"), "shared-anchors")
    places = found.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "runs")).alias("one"))
    places = written(places, "places")
    sure = found.join(places.where("n > 1").select("gram", "around"), ["gram", "around"]).select(
        "doc_id", F.col("first").alias("start"), (F.col("first") + F.col("runs") - 1 + length).alias("end"))
    near = pieces(docs, places, length, group_runs).repartition("gram", "part").sortWithinPartitions(
        "gram", "part").mapInArrow(compare, "doc_id long, start long, end long")
    return sure.union(near).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                    group_runs: int = GROUP_RUNS) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every document: what is left without repeated passages.

    Each byte of a run of ``length`` bytes that also starts at another place, in the same or
    another document, goes; ``spans`` are the removed stretches and ``kept`` the other bytes
    of the UTF-8 text.  Null and empty texts have none.  Ids must be unique and not null.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                cuts = joined(np.array([(s["start"], s["end"]) for s in spans or []], np.int64)).tolist()
                edges = [0, *(x for span in cuts for x in span), len(data)]
                rows.append((len(data), [{"start": a, "end": b} for a, b in cuts],
                             b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            item = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 3,
                                                                   [pa.int64(), item, pa.binary()]))],
                ["doc_id", "n_bytes", "spans", "kept"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("data"))
    return rows.join(repeated_spans(rows, length, group_runs), "doc_id", "left").select("doc_id", "data", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary")


def without_repeats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when repeated passages go, a digest of what it keeps, and the kept text itself.

    A cut can go through a letter of several bytes; in ``text`` what is left of it is a replacement character.
    """
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return without_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
