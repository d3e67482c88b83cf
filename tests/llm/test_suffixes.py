from collections import Counter

import pytest
from rows import ODD, documents, prose

from churnwell.llm import suffixes


def expected(texts, length):
    data = [(t or "").encode() for t in texts]
    runs = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if runs[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        yield bytes(b for i, b in enumerate(d) if i not in gone)


@pytest.mark.parametrize("length", [40, 90])
def test_equals_brute_force(spark, length):
    base = prose(1, 120)
    texts = [prose(i, 60) for i in range(2, 12)] + [base, base, base[:150] + "X" + base[150:], prose(50, 9) + base[77:260],
             "ab" * 100, "z" * 95] + ODD[:-1] + ["word " * 100]
    got = {r["doc_id"]: bytes(r["kept"]) for r in suffixes.without_repeats(documents(spark, texts), length=length).collect()}
    assert [got[i] for i in range(len(texts))] == list(expected(texts, length))


def test_a_passage_in_many_texts_is_compared_in_bounded_groups(spark, monkeypatch):
    made, pieces = [], suffixes.pieces
    monkeypatch.setattr(suffixes, "pieces", lambda *args: made.append(pieces(*args)) or made[-1])
    common = prose(1, 12)
    texts = [f"{prose(2 * i + 10, 12)} {i} {common} {i} {prose(2 * i + 11, 12)}" for i in range(300)]
    docs = documents(spark, texts)
    got = {r["doc_id"]: bytes(r["kept"]) for r in suffixes.without_repeats(docs, length=40, group_runs=200).collect()}
    assert [got[i] for i in range(len(texts))] == list(expected(texts, 40))
    runs = Counter()
    for row in made[0].collect():
        if row["offsets"] is None:
            runs[row["gram"], row["part"]] += len(row["data"]) - 39
        else:
            runs[row["gram"], row["part"]] += len(set(row["data"][i:i + 8] for i in range(0, len(row["data"]), 8)))
    sizes = Counter(gram for gram, _ in runs)
    assert max(sizes.values()) > 10 and max(runs.values()) < 1000


def test_an_empty_table_gives_no_rows(spark):
    assert suffixes.without_repeats(documents(spark, [])).count() == 0


def test_the_query_returns_what_is_left_of_each_text(spark, scratch):
    shared = "é" * 250
    documents(spark, ["a" + shared + "1", "b" + shared + "2", None, "short"]).write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r for r in suffixes.without_repeats_query(spark, scratch).collect()}
    assert [got[i]["text"] for i in range(4)] == ["a1", "b2", "", "short"] and got[0]["n_removed"] == 500
