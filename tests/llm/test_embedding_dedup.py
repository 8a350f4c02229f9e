"""Near-duplicate embeddings against a comparison of all vectors with each other."""

import numpy as np
import pytest

from kestrel.llm import embedding_dedup
from kestrel.llm.embedding_dedup import near_embeddings


def table(spark, vectors):
    """Vectors with clashing extra columns."""
    rows = [(i, v, i % 3, b"x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, digest binary, bucket int")


def brute_force(vectors, similarity=0.9):
    """(links, smallest reachable id) of each vector."""
    width = max(len(v or []) for v in vectors)
    rows = np.array([[np.nan if x is None else x for x in (v or [])] + [0.0] * (width - len(v or [])) for v in vectors])
    usable = np.isfinite(rows).all(axis=1) & rows.any(axis=1)
    rows = np.where(usable[:, None], rows, 0)
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300)
    norms = np.linalg.norm(rows, axis=1)
    linked = (rows @ rows.T >= similarity * np.outer(norms, norms)) & np.outer(usable, usable)
    np.fill_diagonal(linked, False)
    roots = np.arange(len(rows))
    for _ in rows:
        roots = np.where(linked, roots, len(rows)).min(axis=1, initial=len(rows)).clip(max=roots)
    return list(zip(linked.sum(axis=1).tolist(), roots.tolist(), strict=True))


@pytest.mark.parametrize("block", [7, 1024])
def test_groups_of_near_copies(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    random = np.random.default_rng(1)
    bases = random.normal(size=(6, 32))
    vectors = [(bases[i % 3] + 0.1 * random.normal(size=32)).tolist() for i in range(90)]
    vectors += [bases[4].tolist()] * 20 + [(2 * bases[4]).tolist(), (1e200 * bases[5]).tolist(), (1e-200 * bases[5]).tolist()]
    vectors += random.normal(size=(100, 32)).tolist()
    vectors += [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0], [1.0, 2.0]]
    got = near_embeddings(table(spark, vectors)).collect()
    want = brute_force(vectors)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == dict(enumerate(want))
    assert len(got) == len(vectors) and all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_most_links_right_at_the_threshold_are_found(spark):
    random = np.random.default_rng(2)
    a, b = random.normal(size=(2, 1000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    found = near_embeddings(table(spark, [*a.tolist(), *(0.901 * a + np.sqrt(1 - 0.901**2) * b).tolist(), *(0.899 * a + np.sqrt(1 - 0.899**2) * b).tolist()]))
    links = {r.vec_id: r.n_links for r in found.collect()}
    # The two neighbours of a vector are each other's, too.
    assert sum(links[i + 1000] == 2 for i in range(1000)) >= 950
    assert sum(links[i + 2000] == 1 for i in range(1000)) >= 950 and max(links[i] for i in range(1000)) == 1


def test_no_vectors(spark):
    assert near_embeddings(table(spark, [])).collect() == []
    assert [tuple(r) for r in near_embeddings(table(spark, [None])).collect()] == [(0, 0, 0, True)]
