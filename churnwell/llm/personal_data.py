"""Personal data in texts: fixed patterns, and boosted trees that judge looser candidates."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell.llm.tables import read
from churnwell.llm.trees import from_spark, values
from churnwell.operators.ordering import running_sum, value_buckets

KINDS = ["email", "ip", "card", "phone"]
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")

# Loose forms that may be personal data: (kind, pattern).
CANDIDATES = [
    ("email", re.compile(r"(?<![\w.])[\w.+-]{1,64} ?(?:@|\[at\]|\(at\)) ?[\w-]{1,63}(?: ?(?:\.|\[dot\]|\(dot\)) ?[\w-]{1,63}){0,4}")),
    ("ip", re.compile(r"(?<![0-9])[0-9]{1,4}(?:[.,][0-9]{1,4}){3,5}")),
    ("card", re.compile(r"[0-9]{3,5}(?:[ ./-]?[0-9]{2,5}){2,5}")),
    ("phone", re.compile(r"(?:\+|\(|00)?[0-9]{1,4}[)]?(?:[ ./()-]{1,2}[0-9]{2,5}){2,5}")),
]
CONTEXT = re.compile(r"(?i)mail|phone|tel|call|mobile|fax|card|visa|host|addr|contact|server|ip\b")
PRECISION = 0.95
PART_ROWS = 500


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, by kind and start: leftmost matches that pass the kind's check."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        blank = max(text.rfind(" ", free, at) + 1, free)
        start = blank + len(text[blank:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            out.append(("email", start, free))
        at = text.find("@", max(free, at + 1))
    if not DIGITS.search(text):
        return out
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256
                                                                 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37:
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGITS.findall(m.group())) <= 15]


def candidates(text: str) -> list[tuple[str, int, int]]:
    """Spans of the loose patterns; they may overlap."""
    if "@" not in text and not DIGITS.search(text) and "at" + "]" not in text and "at)" not in text:
        return []
    return [(kind, *m.span()) for kind, pattern in CANDIDATES for m in pattern.finditer(text)]


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format of a span and what stands around it."""
    span, before, after = text[start:end], text[max(0, start - 24):start], text[end:end + 1]
    digits = len(DIGITS.findall(span))
    return [KINDS.index(kind), end - start, digits, span.count(" "), span.count("."), span.count("-"), "@" in span,
            span[:1] in "+(", len(re.split(r"[^0-9]+", span)), before[-1:].isalnum(), before[-1:].isspace() or not before,
            before[-1:] in "\"'=:#", after.isalnum(), after in "\"'%$", bool(CONTEXT.search(before))]


def mark(taken: bytearray, start: int, end: int) -> None:
    """Note that a span covers these letters; ``1 in taken[a:b]`` then tells whether another span meets it."""
    taken[start:end] = b"\1" * (end - start)


def altered(kind: str, span: str, way: int) -> str:
    """A confirmed span as people mistype or disguise it, so that its fixed pattern no longer finds it."""
    if kind == "email":
        at, dot = [(" [at] ", "."), ("(at)", "."), ("[at]", " [dot] "), (" @ ", ".")][way % 4]
        return span.replace("@", at).replace(".", dot)
    if kind == "ip":
        return span.replace(".", ",", 1 + way % 3)
    if kind == "card":
        return span[:-1] + str((int(span[-1]) + 1 + way % 9) % 10)
    return span[1:] if way % 2 else "00" + span[1:]


def examples(text: str) -> list[tuple[list[float], float]]:
    """(features, label) of what a model learns from: altered copies of fixed spans (1), other candidates (0)."""
    fixed, loose, out = fixed_spans(text), candidates(text), []
    taken = bytearray(len(text))
    for _, start, end in fixed:
        mark(taken, start, end)
    out += [(features(text, *c), 0.0) for c in loose if 1 not in taken[c[1]:c[2]]]
    for kind, start, end in fixed:
        before, changed = text[max(0, start - 30):start], altered(kind, text[start:end], start)
        copy, a, b = before + changed + text[end:end + 5], len(before), len(before) + len(changed)
        if not any(x < b and a < y for _, x, y in fixed_spans(copy)):
            out += [(features(copy, k, x, y), 1.0) for k, x, y in candidates(copy) if k == kind and x < b and a < y]
    return out


def _judged(docs: DataFrame) -> DataFrame:
    """(values, label) of every example in the documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for text in batch.column(0).to_pylist() for e in examples(text or "")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([[float(x) for x in f] for f, _ in found], pa.list_(pa.float64())),
                 pa.array([label for _, label in found], pa.float64())], ["values", "label"])

    return docs.select("text").mapInArrow(run, "values array<double>, label double")


def fit(docs: DataFrame, seed: int = 11) -> dict:
    """Boosted trees and a threshold for each kind, from the candidates in all documents.

    Positive examples are copies of confirmed spans with a typing error or in a disguised form;
    negative ones are the candidates that no fixed pattern meets.  A kind's threshold is the
    lowest that keeps PRECISION among all examples not trained on.  With examples of one side
    only, nothing is ever added.
    """
    found = _judged(docs).withColumn("part", F.pmod(F.xxhash64("values"), F.lit(4))).persist(StorageLevel.MEMORY_AND_DISK)
    train = found.where("part > 0").select(array_to_vector("values").alias("features"), "label")
    if train.agg(F.count_distinct("label")).first()[0] < 2:
        found.unpersist()
        return {"trees": [], "limits": [np.inf] * len(KINDS)}
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=seed).fit(train)
    trees = [(w, from_spark(t._java_obj.rootNode()))
             for w, t in zip(model.treeWeights, model.trees)]
    limits = thresholds(found.where("part = 0").select("values", "label"), trees)
    found.unpersist()
    return {"trees": trees, "limits": limits}


def thresholds(held: DataFrame, trees: list[tuple[float, tuple]]) -> list[float]:
    """For each kind the lowest score from which at least PRECISION of the examples (values, label) are good."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = np.array(batch.column(0).to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(x[:, 0].astype(int)), pa.array(-boosted(trees, x)), batch.column(1)],
                                                 ["kind", "below", "good"])

    scores = held.mapInArrow(run, "kind long, below double, good double").groupBy("kind", "below").agg(
        F.count("*").alias("n"), F.sum("good").alias("good")).persist(StorageLevel.MEMORY_AND_DISK)
    sums = running_sum(scores, "below", ["n", "good"], value_buckets(scores, "below"), partition_by=["kind"])
    last = sums.where(F.col("cum_good") / F.col("cum_n") >= PRECISION).groupBy("kind").agg(F.max("below")).collect()  # one for each kind
    scores.unpersist()
    found = {kind: -below for kind, below in last}
    return [found.get(kind, np.inf) for kind in range(len(KINDS))]


def boosted(trees: list[tuple[float, tuple]], rows: np.ndarray) -> np.ndarray:
    return sum((w * values(tree, rows) for w, tree in trees), np.zeros(len(rows)))


def find(texts: list[str], model: dict) -> list[tuple[list, list]]:
    """Fixed spans and added spans of each text.

    Added spans are the candidates over their kind's threshold, best first, that overlap no
    span taken before them.
    """
    fixed, loose = [fixed_spans(t) for t in texts], [candidates(t) for t in texts]
    taken = [bytearray(len(t)) if own and model["trees"] else None for t, own in zip(texts, loose)]
    for covered, spans in zip(taken, fixed):
        for _, start, end in spans if covered is not None else []:
            mark(covered, start, end)
    rows = [(i, *c) for i, own in enumerate(loose) for c in own if taken[i] is not None and 1 not in taken[i][c[1]:c[2]]]
    added = [[] for _ in texts]
    if rows:
        scores = boosted(model["trees"], np.array([features(texts[i], *c) for i, *c in rows], float))
        for j in np.argsort(-scores, kind="stable"):
            i, kind, start, end = rows[j]
            if scores[j] >= model["limits"][KINDS.index(kind)] and 1 not in taken[i][start:end]:
                added[i].append((kind, start, end))
                mark(taken[i], start, end)
    return list(zip(fixed, added))


def detect(docs: DataFrame, model: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, fixed, added) for every document; spans are (kind, start, end) in code points.

    Null texts stay null and, like empty ones, have no spans.
    """
    item = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PART_ROWS):
                part = batch.slice(at, PART_ROWS)
                found = find([t or "" for t in part.column(1).to_pylist()], model)
                columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in side], item)
                           for side in zip(*found)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], ["doc_id", "text", "fixed", "added"])

    spans = "array<struct<kind string, start long, end long>>"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, f"doc_id long, text string, fixed {spans}, added {spans}")


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, end = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"[{kind.upper()}]"]
        end = max(end, b)
    return "".join(out) + text[end:]


def redacted(docs: DataFrame, model: dict) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and ``n_chars``, if there, counted anew."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PART_ROWS):
                part = batch.slice(at, PART_ROWS)
                texts = part.column("text").to_pylist()
                found = find([t or "" for t in texts], model)
                texts = [t and redact(t, a + b) for t, (a, b) in zip(texts, found)]
                new = {"text": pa.array(texts, pa.string()), "n_chars": pa.array([None if t is None else len(t) for t in texts], pa.int64())}
                yield pa.RecordBatch.from_arrays([new.get(n, c) for n, c in zip(part.schema.names, part.columns)],
                                                 part.schema.names)

    return docs.mapInArrow(run, docs.schema)


def _listed(spans: list[dict]) -> str:
    order = sorted((KINDS.index(s[0]), s[1], s[2]) for s in spans)
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in order)


def report(docs: DataFrame, model: dict) -> DataFrame:
    """Counts of fixed finds by kind, a digest of their places, and all spans as text, for every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PART_ROWS):
                part = batch.slice(at, PART_ROWS)
                found = find([t or "" for t in part.column(1).to_pylist()], model)
                counts = [pa.array([sum(s[0] == kind for s in a) for a, _ in found], pa.int64()) for kind in KINDS]
                digest = [hashlib.sha256(_listed(a).encode()).hexdigest() for a, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *counts, pa.array(digest), pa.array([_listed(a + b) for a, b in found])],
                    ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, " + "".join(f"n_{k} long, " for k in KINDS) + "base_sha256 string, spans string")


def report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    docs = read(spark, data_dir, "documents")
    return report(docs, fit(docs))
