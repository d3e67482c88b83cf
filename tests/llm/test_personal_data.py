import random
import re

import pytest
from pyspark.sql import functions as F
from rows import ODD, documents

from churnwell.llm import personal_data as pd

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def plain_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": all(int(p) < 256 for p in m.group().split(".")) if kind == "ip" else False,
                    "card": 13 <= len(digits) <= 19 and pd.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                yield kind, *m.span()


def test_fixed_spans_equal_plain_patterns():
    rng = random.Random(3)
    parts = ["1", "23", "4485", ".", "-", " ", "+", "@", "a", "b.", "0", "%", "\n", "é", "255", "("]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 40)))
        assert sorted(pd.fixed_spans(text)) == sorted(plain_spans(text))


def test_trees_add_what_looks_alike_and_odd_texts_stand(spark):
    # Invented phone numbers; every tenth lacks a digit that the fixed pattern needs.
    texts = [f"call me at +1 (555) 555-{i:04d} soon or token a{i}b{i}9{i * 7919}" for i in range(400)] + ODD
    docs = documents(spark, texts)
    model = pd.fit(docs)
    rows = {r["doc_id"]: r for r in pd.detect(docs, model).collect()}
    assert len(rows) == len(texts)
    assert all(any(s["kind"] == "phone" for s in rows[i]["fixed"]) for i in range(400))
    assert not any(rows[400 + i]["fixed"] for i in range(len(ODD)))
    clean = {r["doc_id"]: r["text"] for r in pd.redacted(docs, model).collect()}
    assert clean[400] is None and "[PHONE]" in clean[0] and "555-" not in clean[0]


def test_trees_find_disguised_and_mistyped_data(spark):
    # Invented addresses and numbers, and part numbers that resemble phone numbers but aren't any.
    texts = [f"mail ann{i}@shop{i % 7}.example or call +1 555 {i:03d} {i * 37 % 10000:04d} now, part 12/{i:03d}/77/{i % 90 + 10} fits"
             for i in range(600)]
    model = pd.fit(documents(spark, texts))
    (fixed, added), (_, none) = pd.find(
        ["mail bob [at] firm.example or call 1 555 010 4477 now", "part 12/345/77/31 fits"], model)
    assert not fixed and {k for k, _, _ in added} == {"email", "phone"} and not none


def test_the_model_learns_from_every_document(spark):
    # Invented part numbers in 30,000 documents.
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("part 12/345/77/"), F.col("id") % 90 + 10).alias("text"))
    seen = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pd, "_judged", lambda docs, judged=pd._judged: seen.append(docs.count()) or judged(docs))
        pd.fit(docs)
    assert seen == [30_000]


def test_a_threshold_is_the_lowest_of_enough_precision(spark):
    # 20 good examples score 3, 19 good and 1 bad one 2, and 5 bad ones 1.
    tree = [(1.0, (1, 1.5, (1.0,), (1, 2.5, (2.0,), (3.0,))))]
    rows = [([0.0, 3.0], 1.0)] * 20 + [([0.0, 2.0], 1.0)] * 19 + [([0.0, 2.0], 0.0)] + [([0.0, 1.0], 0.0)] * 5
    assert pd.thresholds(spark.createDataFrame(rows, "values array<double>, label double"), tree) == [2.0] + [float("inf")] * 3


def test_no_candidates_and_no_rows(spark):
    for texts in ([], ["nothing here"]):
        docs = documents(spark, texts)
        assert pd.report(docs, pd.fit(docs)).count() == len(texts)


def test_added_spans_never_meet_others_even_in_a_very_long_text():
    text = "write to ann@mail.example.org or +1 555 010 9999 or 555 010 9999 or bob [at] mail.example\n" * 8_000  # invented
    (fixed, added), = pd.find([text], {"trees": [(1.0, (0.5,))], "limits": [0.0] * 4})
    spans = sorted((a, b) for _, a, b in fixed + added)
    assert len(fixed) == 16_000 and len(added) >= 8_000
    assert all(b <= c for (_, b), (c, _) in zip(spans, spans[1:]))
