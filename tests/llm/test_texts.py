"""License scan, quality rules, benchmark passages, near duplicates and shards."""

import time
import zlib
from itertools import combinations

import numpy as np
import xxhash
from rows import ODD, documents, prose

from churnwell.llm import decontamination, licenses, sharding, simhash, text_quality


def test_license_phrases_and_notices():
    got = licenses.scan_text("Under the MIT License. See the Apache-License, version 2.0; GNU general public license v3")
    assert (got["n_base"], got["first_word"], got["last_word"], got["base_labels"]) == (3, 2, 12, "apache,gpl,mit")
    assert set(got["base_labels"].split(",")) <= set(got["labels"].split(","))
    assert licenses.scan_text("permit license")["n_base"] == 0 and licenses.scan_text(None)["n_words"] == 0


def test_notices_without_the_word_license():
    for text, label in [("This program is under GPL version 3", "gpl"), ("published under the MPL", "mpl"),
                        ("distributed\nunder the GPL", "gpl"), ("Subject\tto the terms of the Apache", "apache")]:
        assert licenses.scan_text(text)["labels"] == label


def test_every_license_name_and_notice_passes_the_word_filter():
    for (rule, label), needs in zip(licenses.RULES, licenses.NEEDS, strict=True):
        pattern = rule.pattern.removeprefix(r"(?<!\S)(?:").removesuffix(r")(?!\S)")
        assert needs <= licenses.KEYWORDS and any(word in pattern for word in needs), label
    names = ["affero general public license", "gnu agpl", "library general public license", "gnu lgpl", "gnu public license",
             "mit x11", "apache software", "3 clause bsd", "mozilla public license", "mpl", "eclipse public license", "epl",
             "common development and distribution license", "cddl", "common public license", "isc", "zlib libpng",
             "boost software license", "bsl 1 0", "artistic license", "perl artistic", "unlicense", "wtfpl",
             "do what the fuck you want to public license", "cc0", "creative commons zero", "cc by sa", "cc by nc", "cc by",
             "creative commons attribution share alike", "creative commons attribution noncommercial",
             "creative commons attribution", "european union public licence", "eupl", "sil open font license", "ofl",
             "python software foundation license", "psf license", "postgresql license", "openssl license",
             "microsoft public license", "ms pl", "unicode license", "vim license"]
    for name in names:
        assert licenses.scan_text(f"published under the {name}")["labels"], name


def test_license_scan_keeps_every_row(spark):
    rows = {r["doc_id"]: r for r in licenses.scan(documents(spark, ODD)).collect()}
    assert len(rows) == len(ODD) and rows[len(ODD) - 1]["n_words"] == 30_000
    assert licenses.scan(documents(spark, [])).count() == 0


def test_repeated_three_word_windows():
    for text in ["a b c a b c", "a a a a a", "a b c d", "x a b c y a b c z", "", "a b"]:
        words = text.encode().split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert text_quality.repeated_words(words) == len(covered)


def test_odd_statistics_are_rejected_and_good_rows_kept(spark):
    texts = [prose(i, 120) for i in range(300)] + [prose(i, 60).upper().replace(" ", " ### ") for i in range(10)] + ODD
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 310, 2)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in text_quality.judge(documents(spark, texts), labels).collect()}
    assert len(rows) == len(texts)
    assert sum(rows[i]["kept"] for i in range(300)) > 285 and not any(rows[i]["kept"] for i in range(300, 310))
    assert all(rows[310 + i]["base_failed"] for i in range(len(ODD)))


def test_common_junk_is_rejected_where_labels_were_not_seen(spark):
    # A quarter of the made-up texts has a symbol after every third word.
    texts = [prose(i, 90) if i % 4 else " ".join(w + " |" * (k % 3 == 0) for k, w in enumerate(prose(i, 90).split()))
             for i in range(1200)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in text_quality.judge(documents(spark, texts), labels).collect()}
    unseen = range(600, 1200)
    assert sum(not kept[i] for i in unseen if i % 4 == 0) > 140 and sum(kept[i] for i in unseen if i % 4) > 435


def test_a_few_labels_in_a_large_corpus_set_the_threshold(spark):
    docs = documents(spark, [prose(i, 60) for i in range(400)])
    labels = spark.createDataFrame([(7, 1), (90, 1), (200, 0)], "doc_id long, quality int")
    assert text_quality.fit(docs, labels, rows=20)[1] < 1


def test_every_labelled_document_counts_for_the_threshold(spark):
    texts = [prose(i, 60 + i % 90) + " |" * (i % 7 == 0) * (i % 11) for i in range(400)]
    quality = [int(i % 7 > 0 or i % 5 == 0) for i in range(400)]
    labels = spark.createDataFrame(list(enumerate(quality)), "doc_id long, quality int")
    forest, limit = text_quality.fit(documents(spark, texts), labels, rows=40)
    scores = text_quality.anomaly(forest, text_quality.ratios(np.array([text_quality.statistics(t) for t in texts])))
    good, bad = (scores[np.array(quality) == side] for side in (1, 0))
    gains = [((bad >= cut).mean() - (good >= cut).mean(), cut) for cut in scores if (good >= cut).mean() <= text_quality.GOOD_LOSS]
    assert limit == max(gains)[1]


def test_benchmark_passages_with_edits(spark):
    items = [(i, prose(1000 + i, 40)) for i in range(5)] + [(9, None), (10, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = items[2][1].replace("stone", "stones", 1).replace("wool", "wol", 1)
    texts = [prose(1, 80), prose(2, 30) + " " + items[0][1], edited + " " + prose(3, 30), items[1][1][:60]] + ODD
    docs = documents(spark, texts)
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, benchmark).collect()} == {(1, 0), (2, 2)}
    assert decontamination.clean(docs, benchmark).count() == len(texts) - 2
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    base = prose(5, 300)
    texts = [prose(i, 200) for i in range(20)] + [base, base + " end", "New " + base, base.upper()] + ODD
    prints = [simhash.fingerprint(t) % (1 << 64) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == group
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
    words = "one two three four".encode()
    assert simhash.fingerprint("One two\nthree  FOUR") % (1 << 64) == xxhash.xxh64_intdigest(words, 42)


def test_shards_are_whole_shuffled_and_grow_into_the_new_one(spark, scratch):
    texts = [prose(i, 5) for i in range(400)] + ODD
    rows = sharding.slots(sharding.shuffled_shards(documents(spark, texts), f"{scratch}/out", shards=7, bucket_bytes=2000))
    rows = rows.withColumn("grown", sharding.shard_of("doc_id", 8)).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for shard in range(7):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert all(r["grown"] in (r["shard"], 7) for r in rows) and any(r["grown"] == 7 for r in rows)
    assert all(zlib.crc32((r["text"] or "").encode()) == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)


def test_license_places_in_a_very_long_text_take_linear_time():
    began = time.monotonic()
    found = licenses.scan_text("under the mit license or the apache license " * 20_000)  # hours if each find met all others
    assert found["n_base"] == 40_000 and time.monotonic() - began < 60
    assert found["detections"] == sorted(found["detections"], key=lambda x: (x["start"], x["end"]))
