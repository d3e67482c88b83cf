"""Vector codes and clusters against plain versions that compare everything with everything."""

import hashlib
import math

import numpy as np
import pytest

from churnwell.llm import centroids, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, cluster int, v int"


def table(spark, vectors, labels=None):
    labels = labels or [i % 3 or None for i in range(len(vectors))]
    return spark.createDataFrame([(i, v, l, "x", 1, 2) for i, (v, l) in enumerate(zip(vectors, labels))], SCHEMA)


def some_vectors(n, size, seed=3):
    rng = np.random.default_rng(seed)
    rows = rng.normal(scale=0.1, size=(n, size)).astype(np.float32).round(2).tolist()
    return rows[:n - n // 5] + rows[:n // 5]  # repeated vectors


def with_odd(vectors):
    size = len(vectors[0])
    return [None, [math.nan] * size, [None] * size, [math.inf] * size, [1e30] * size, [], [0.5], *vectors]


def plain_round(x, centers):
    found = ((x[:, None] - centers[None]) ** 2).sum(2)
    return found.argmin(1), found.min(1)


def moved(x, number, centers):
    return np.array([x[number == i].sum(0) // (number == i).sum() if (number == i).any() else c for i, c in enumerate(centers)])


@pytest.mark.parametrize("n", [9, 500])
def test_codes_equal_those_of_plain_comparison(spark, n):
    rows = with_odd(some_vectors(n, 8))
    found = vector_codes.encode(table(spark, rows), parts=2, entries=40, rounds=3)
    keep = range(7, len(rows))
    x = np.floor(np.array([rows[i] for i in keep], np.float32).astype(float) * 1024).astype(np.int64)
    codes, errors, books = [], 0, []
    for part in np.split(x, 2, 1):
        book = part[:40]
        for _ in range(3):
            book = moved(part, plain_round(part, book)[0], book)
        number, error = plain_round(part, book)
        codes.append(number)
        books.append(book)
        errors = errors + error
    assert np.array_equal(found.codebooks, np.stack(books))
    got = {r["vec_id"]: (r["code"], r["error"], r["label"]) for r in found.rows.collect()}
    assert got == {i: (f"{a:02x}{b:02x}", e, i % 3 or None) for i, a, b, e in zip(keep, *codes, errors)}


@pytest.mark.parametrize("n", [3, 700])
def test_clusters_equal_those_of_plain_comparison(spark, n):
    rows = with_odd(some_vectors(n, 9))
    found = centroids.cluster(table(spark, rows), dimensions=9, centroids=5)
    keep = range(7, len(rows))
    x = {i: np.floor(np.array(rows[i], np.float32).astype(float) * 64).astype(np.int64) for i in keep}
    first = sorted(keep, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:5]
    centers, all_x = np.array([x[i] for i in first]), np.array([*x.values()])
    for _ in range(3):
        centers = moved(all_x, plain_round(all_x, centers)[0], centers)
    number, distance = plain_round(all_x, centers)
    assert np.array_equal(found.centroids, centers)
    assert {(r["vec_id"], r["cluster"], r["distance"]) for r in found.rows.collect()} == set(zip(keep, number, distance))


def test_vectors_are_fetched_only_where_intervals_overlap():
    low, high = np.array([[0, 5, 90]]), np.array([[4, 9, 99]])
    tables = centroids.distance_tables(low, high, np.array([[2], [95]]))
    assert centroids.nearest(np.array([[0], [2], [1]]), None, np.array([[2], [95]]), tables).tolist() == [0, 1, 0]


@pytest.mark.parametrize("job", [vector_codes.encode, centroids.cluster])
@pytest.mark.parametrize("rows", [[], [None], [[], [math.nan] * 64]])
def test_nothing_usable_gives_no_rows(spark, job, rows):
    assert job(table(spark, rows)).rows.collect() == []
