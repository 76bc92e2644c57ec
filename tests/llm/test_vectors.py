"""Vector codes and neighbour search against full comparisons on invented vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from reelhouse.llm import neighbours, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, `id` string, vector int"


def _table(spark, vectors, labels=None):
    """Rows with two more columns, whose names the operators use themselves."""
    rows = [(i, v, labels[i] if labels else i % 3 or None, "x", i) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _vectors(n, length=32):
    rnd = np.random.default_rng(4)
    return (rnd.normal(size=(n, length)) * 0.2).astype(np.float32).tolist()


ODD = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0] * 31]


def _codes(vectors):
    """Codes, errors and codebooks of a comparison with every entry."""
    cuts = np.floor(256 * np.array(vectors, np.float64)).astype(np.int64).reshape(len(vectors), 16, -1)
    books = cuts[:64].swapaxes(0, 1).copy()
    for fitted in range(3):
        apart = ((cuts[:, :, None] - books[None]) ** 2).sum(-1)
        code = apart.argmin(2)
        for part, entry in np.ndindex(books.shape[:2]) if fitted < 2 else ():
            if (code[:, part] == entry).any():
                books[part, entry] = cuts[code[:, part] == entry, part].sum(0) // (code[:, part] == entry).sum()
    return code, apart.min(2).sum(1), books


@pytest.mark.parametrize("n", [1, 20, 300])
def test_codes_equal_those_of_a_full_comparison(spark, n):
    vectors = _vectors(n) + [_vectors(1)[0]] * 5
    code, error, books = _codes(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    got = {r.vec_id: r for r in vector_codes.compressed(_table(spark, vectors + ODD)).collect()}
    labels = [i % 3 or None for i in range(len(vectors))]
    assert len(got) == len(vectors)
    for i, label in enumerate(labels):
        total = sum(e for e, other in zip(error, labels) if other == label)
        assert tuple(got[i])[1:] == (bytes(code[i].tolist()).hex(), error[i], total, digest)


def test_forgotten_cells_are_worked_out_again(monkeypatch):
    cuts = np.random.default_rng(2).integers(-200, 200, (500, 4, 3))
    whole = vector_codes.Coder(cuts[:20].swapaxes(0, 1)).nearest(cuts)
    monkeypatch.setattr(vector_codes, "MOST_CELLS", 10)
    coder = vector_codes.Coder(cuts[:20].swapaxes(0, 1))
    pieces = [coder.nearest(cuts[i:i + 50]) for i in range(0, 500, 50)]
    assert all((np.concatenate(p) == w).all() for p, w in zip(zip(*pieces), whole))


def test_no_vectors_give_no_rows(spark):
    for table in (_table(spark, ODD), _table(spark, ODD).limit(0)):
        assert vector_codes.compressed(table).count() == 0
        assert neighbours.nearest_neighbours(table, table).count() == 0


def _nearest(vectors, query, k=5):
    unit = {i: np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64)) for i, v in vectors.items()}
    return sorted((-round(float(unit[i] @ unit[query]), 12), i) for i in vectors if i != query)[:k]


def test_search_finds_most_neighbours_with_exact_scores(spark):
    vectors = _vectors(2000)
    got = neighbours.nearest_neighbours(*[t := _table(spark, vectors + ODD), t.where("vec_id % 20 = 0")]).collect()
    found = 0
    for query in range(0, 2000, 20):
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        best = _nearest(dict(enumerate(vectors)), query)
        found += len({i for _, i in best} & {r.vec_id for r in mine})
        a = np.array(vectors[query], np.float64)
        for r in mine:
            b = np.array(vectors[r.vec_id], np.float64)
            assert r.score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)
    assert found >= 0.95 * 500


def test_equal_vectors_give_their_smallest_ids(spark):
    # A third of all rows share one vector.
    vectors = [_vectors(1)[0] if i % 3 == 0 else v for i, v in enumerate(_vectors(90))] + [[0.0] * 32]
    table = _table(spark, vectors)
    got = neighbours.nearest_neighbours(table.union(table), table.where("vec_id IN (0, 30, 90)"))
    found = {q: [r.vec_id for r in got.where(f"query_id = {q}").orderBy("rank").collect()] for q in (0, 30, 90)}
    assert found == {0: [3, 6, 9, 12, 15], 30: [0, 3, 6, 9, 12], 90: []}


def test_fewer_candidates_than_asked_for_are_all_found(spark):
    table = _table(spark, _vectors(4))
    got = neighbours.nearest_neighbours(table, table.where("vec_id = 1")).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [i for _, i in _nearest(dict(enumerate(_vectors(4))), 1)]
