"""License scan: ordered signature rules, each tried where a word occurs that all its finds hold."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell.llm.tables import read

# Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# License families: label, then a pattern of the names it goes by (words in lower case, one space between).
NAMES = {
    "agpl": r"(?:gnu )?(?:affero general public license|agpl)",
    "lgpl": r"(?:gnu )?(?:lesser|library) general public license|(?:gnu )?lgpl",
    "gpl": r"(?:gnu )?general public license|(?:gnu )?gpl|gnu public license",
    "mit": r"mit(?: x11| expat)?",
    "apache": r"apache(?: software)?(?: license)?",
    "bsd": r"(?:[234] clause |new |modified |simplified )?bsd(?: [234] clause)?",
    "mpl": r"mozilla public license|mpl",
    "epl": r"eclipse public license|epl",
    "cddl": r"common development and distribution license|cddl",
    "cpl": r"common public license",
    "isc": r"isc",
    "zlib": r"zlib(?: libpng)?",
    "boost": r"boost software license|bsl 1 0",
    "artistic": r"artistic license|perl artistic",
    "unlicense": r"unlicense",
    "wtfpl": r"do what the fuck you want to public license|wtfpl",
    "cc0": r"cc0|creative commons zero",
    "cc-by-sa": r"creative commons attribution share ?alike|cc by sa",
    "cc-by-nc": r"creative commons attribution non ?commercial|cc by nc",
    "cc-by": r"creative commons attribution|cc by",
    "eupl": r"european union public licen[cs]e|eupl",
    "ofl": r"sil open font license|ofl",
    "python": r"python software foundation license|psf license",
    "postgresql": r"postgresql license",
    "openssl": r"openssl license",
    "ms-pl": r"microsoft public license|ms pl",
    "unicode": r"unicode license",
    "vim": r"vim license",
}
# Ways to name a license, most specific first; {} is the name.
FORMS = [
    r"spdx license identifier (?:{})(?: \d+)*(?: only| or later)?",
    r"(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?(?:{})"
    r"(?: licen[cs]e)?(?: v(?:ersion)? ?\d+(?: \d+)*)?",
    r"subject to (?:the )?(?:terms of )?(?:the )?(?:{})(?: licen[cs]e)?",
    r"(?:{}) v(?:ersion)? ?\d+(?: \d+)*(?: only| or (?:any )?later(?: version)?)?",
    r"under (?:the )?(?:{}) licen[cs]e",
    r"(?:see|read) the (?:{}) licen[cs]e",
    r"(?:{}) licen[cs]e(?: \d+(?: \d+)*)?",
    r"licen[cs]e (?:is |type )?(?:{})",
]
# Sentences of license texts and of notices that name no license.
TEXTS = [
    (r"permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    (r"permission to use copy modify and or distribute this software for any purpose", "isc"),
    (r"redistribution and use in source and binary forms with or without modification", "bsd"),
    (r"you may not use this file except in compliance with the license", "apache"),
    (r"this program is free software you can redistribute it and or modify", "gpl"),
    (r"this is free and unencumbered software released into the public domain", "unlicense"),
    (r"released (?:in|into|to) the public domain", "public-domain"),
    (r"all rights reserved", "proprietary"),
    (r"copyright (?:c |© )?(?:19|20)\d\d", "copyright"),
]
# For each family, words of which each of its names holds at least one.
NAME_WORDS = {
    "agpl": "agpl affero", "lgpl": "lgpl license", "gpl": "gpl license", "mit": "mit", "apache": "apache", "bsd": "bsd",
    "mpl": "mpl license", "epl": "epl license", "cddl": "cddl license", "cpl": "license", "isc": "isc", "zlib": "zlib",
    "boost": "bsl license", "artistic": "artistic", "unlicense": "unlicense", "wtfpl": "wtfpl license",
    "cc0": "cc0 commons", "cc-by-sa": "cc commons", "cc-by-nc": "cc commons", "cc-by": "cc commons",
    "eupl": "eupl european", "ofl": "ofl sil", "python": "license", "postgresql": "postgresql", "openssl": "openssl",
    "ms-pl": "ms microsoft", "unicode": "license", "vim": "license",
}
# For each of TEXTS, a word in it.
TEXT_WORDS = ["permission", "permission", "redistribution", "compliance", "redistribute", "unencumbered", "domain",
              "reserved", "copyright"]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WHOLE = r"(?<!\S)(?:{})(?!\S)"
GATES = [(re.compile(WHOLE.format(name)), label) for label, name in NAMES.items()]
RULES = [(re.compile(WHOLE.format(form.format(name))), label) for form in FORMS for label, name in NAMES.items()]
RULES += [(re.compile(WHOLE.format(text)), label) for text, label in TEXTS]
NEEDS = [set(NAME_WORDS[label].split()) for _ in FORMS for label in NAMES] + [{word} for word in TEXT_WORDS]
KEYWORDS = set().union(*NEEDS, ["license"])
IS_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def detections(words: list[str]) -> list[tuple[int, int, str]]:
    """(first word, end word, label) of the signatures found in lower-case ``words``.

    A rule runs only if one of its words occurs, and one about a named license only if the name does.
    Rules apply in order.  A find that lies inside an earlier rule's find is dropped,
    so a specific notice wins over the bare name within it.
    """
    text = " ".join(words)
    present = KEYWORDS.intersection(words)
    absent = {label for gate, label in GATES if present.isdisjoint(NAME_WORDS[label].split()) or not gate.search(text)}
    kept: list[tuple[int, int, str]] = []
    starts, reach = [], []  # of earlier rules' finds in order of their starts: the start, and the farthest end so far
    for i, (rule, label) in enumerate(RULES):
        if present.isdisjoint(NEEDS[i]) or label in absent and i < len(FORMS) * len(NAMES):
            continue
        spans = ((*m.span(), bisect_right(starts, m.start())) for m in rule.finditer(text))  # these never overlap
        new = [(a, b, label) for a, b, before in spans if not before or reach[before - 1] < b]
        if new:
            kept = sorted(kept + new)
            starts, reach = [a for a, _, _ in kept], [*accumulate((b for _, b, _ in kept), max)]
    places = [*accumulate((len(word) + 1 for word in words), initial=0)]
    return [(bisect_left(places, a), bisect_left(places, b), label) for a, b, label in kept]


def scan_text(text: str | None) -> dict:
    """Word count, fixed phrases and detections of one text."""
    data = (text or "").encode().lower()  # on bytes, only A-Z change
    inside = IS_WORD[np.frombuffer(data, np.uint8)]
    n_words = int(inside[:1].sum() + (inside[1:] & ~inside[:-1]).sum())
    out = {"n_words": n_words, "n_base": 0, "first_word": None, "last_word": None, "base_labels": "", "labels": "",
           "score": 0.0, "detections": []}
    words = WORD.findall(data.decode())
    if KEYWORDS.isdisjoint(words):
        return out
    found = detections(words)
    places = [(i - len(p) + 1, label) for phrase, label in PHRASES.items() for p in [phrase.split()]
              for i, w in enumerate(words) if w == "license" and words[max(0, i - len(p) + 1):i + 1] == p]
    starts, base = [i for i, _ in places], {label for _, label in places}
    out |= {"n_base": len(places), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {x[2] for x in found})),
            "score": 1.0 - 0.5 ** (2 * len(places) + len(found)),
            "detections": [{"start": a, "end": b, "label": x} for a, b, x in found]}
    return out


SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, detections array<struct<start long, end long, label string>>")


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License phrases and notices of every document, one row each (columns as in SCHEMA).

    ``score`` grows from 0 to 1 with the number of finds.  Null and empty texts have no
    words and no labels.  Long texts are searched whole.
    """
    items = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())]))
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan_text(t.as_py()) for t in batch.column(1)]
            names = list(scan_text(None))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[c] for r in found], t) for c, t in zip(names, types))],
                ["doc_id", *names])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, SCHEMA)


def scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan(read(spark, data_dir, "documents")).drop("detections")
