"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell.llm.components import components
from churnwell.llm.tables import read, written

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # on bytes, only ASCII letters and white space count
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fp) for every document; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], ["id", "fp"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "id long, fp long")


def block_masks(max_distance: int, values: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_distance`` agree on at least one.

    The bits are cut into m blocks; at most ``max_distance`` of them can differ,
    so some m - max_distance blocks agree.  m is the smallest number for which a
    mask has enough bits to tell ``values`` fingerprints apart, which keeps the
    expected size of a join group constant as the corpus grows.
    """
    need = min(math.log2(max(values, 2)), BITS / 2)
    blocks = max_distance + 1
    while (blocks - max_distance) * (BITS // blocks) < need:
        blocks += 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_distance)]


def close_pairs(values: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """All pairs (a, b) of ids in ``values`` (id, fp; fp distinct) at most ``max_distance`` bits apart."""
    masks = block_masks(max_distance, values.count())
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("block"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(signed)])
    rows = values.select("id", "fp", F.explode(keys).alias("k")).select("id", "fp", "k.block", "k.key")
    left, right = rows.alias("l"), rows.alias("r")
    near = F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= max_distance
    same = (F.col("l.block") == F.col("r.block")) & (F.col("l.key") == F.col("r.key"))
    return left.join(right, same & (F.col("l.id") > F.col("r.id")) & near).select(
        F.col("l.id").alias("a"), F.col("r.id").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fp, component_id) for every document with an id.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked, and ``component_id`` is the smallest id reachable over links.  Equal
    fingerprints are joined as one value, so copies never form pairs.  Texts
    without words (null and empty ones too) share the fingerprint 0.  Repeated ids
    give one row each.  An empty table gives an empty result.
    """
    fps = written(fingerprints(docs, id_col, text_col, shingle_words).where("id is not null"), "fingerprints")
    values = written(fps.groupBy("fp").agg(F.min("id").alias("id")), "fingerprint-values")
    found = components(close_pairs(values, max_distance))
    named = values.join(found, values.id == found.node, "left").select(
        "fp", F.coalesce("component", "id").alias("component_id"))
    return fps.join(named, "fp").select(F.col("id").alias("doc_id"), "fp", "component_id")


def first_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, of each group of near duplicates."""
    found = near_duplicates(docs, shingle_words=shingle_words, max_distance=max_distance)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
