import numpy as np
import pytest

from loom.llm.codes import compress, nearest_entries


def plain_nearest(parts, entries):
    gaps = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    return gaps.argmin(axis=1), gaps.min(axis=1)


def brute_force(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by comparing every part with every entry in every round."""
    x = np.array(vectors, np.int64).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for number in range(rounds + 1):
        found = [plain_nearest(x[:, p], books[p]) for p in range(parts)]
        if number < rounds:
            for p, (codes, _) in enumerate(found):
                for e in set(codes.tolist()):
                    own = x[codes == e, p]
                    books[p, e] = own.sum(axis=0) // len(own)
    return np.stack([c for c, _ in found], axis=1), sum(g for _, g in found), books


@pytest.mark.parametrize("spread", [2, 50, 5000])
def test_nearest_entries_from_any_start(spread):
    draw = np.random.default_rng(spread)
    parts, entries = draw.integers(-spread, spread, (3000, 4)), draw.integers(-spread, spread, (16, 4))
    entries[5] = entries[11]
    for start in (np.zeros(3000, np.int64), draw.integers(0, 16, 3000), plain_nearest(parts, entries)[0]):
        for found, expected in zip(nearest_entries(parts, entries, start), plain_nearest(parts, entries)):
            assert (found == expected).all()


def test_equals_plain_k_means(spark):
    draw = np.random.default_rng(4)
    centres = draw.integers(-900, 900, (20, 32))
    vectors = [(centres[i % 20] + draw.integers(-200, 200, 32)).tolist() for i in range(700)]
    vectors[40:60] = [vectors[3]] * 20
    rows = spark.createDataFrame([(i, v, "own") for i, v in enumerate(vectors)], "vec_id long, vector array<long>, error string")
    found, books = compress(rows.drop("error").repartition(5))
    codes, errors, expected = brute_force(vectors)
    assert (books == expected).all()
    result = {r.vec_id: (bytes(r.codes), r.error) for r in found.collect()}
    assert result == {i: (codes[i].astype(np.uint8).tobytes(), errors[i]) for i in range(len(vectors))}


def test_odd_vectors(spark):
    rows = [(1, [1, 2, 3]), (2, None), (3, [None, 1]), (4, []), (None, [5] * 9), (1, [1, 2, 3]), (6, [1 << 40])]
    found, books = compress(spark.createDataFrame(rows, "vec_id long, vector array<long>"))
    assert sorted((r.vec_id or 0, r.error) for r in found.collect()) == [(0, 0), (1, 0), (1, 0), (4, 0)]
    assert books.shape == (8, 4, 2)
    found, books = compress(spark.createDataFrame([], "vec_id long, vector array<long>"))
    assert found.collect() == [] and books.size == 0
