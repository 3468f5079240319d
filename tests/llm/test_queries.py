"""Results of whole queries over small tables, against plain Python and NumPy."""

import os
import zlib

import numpy as np
import pytest

from hydrotel.llm import queries


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_document_shards(spark, scale):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{folder(scale)}/documents.parquet").collect()}
    rows = queries.document_shards(spark, folder(scale)).collect()
    assert {r.doc_id for r in rows} == texts.keys()
    assert all((r.size, r.text_crc32, r.law, r.grown_shard) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]), "rows", None)
               for r in rows)
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(8)]
    assert all(found == list(range(len(found))) for found in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whitened_embeddings(spark, scale):
    vectors = [(r.vec_id, np.array(r.embedding, float)) for r in spark.read.parquet(f"{folder(scale)}/embeddings.parquet").collect()
               if r.embedding is not None and None not in r.embedding]
    vectors = [(i, np.floor(v * 64).astype(int) + 1_000_000) for i, v in vectors if np.isfinite(v).all()]
    fit = np.unique([v for _, v in vectors], axis=0)
    n, values = len(fit), np.linalg.eigh(np.cov(fit.T, bias=True))
    variances, directions = values[0][::-1][:16], values[1][:, ::-1][:, :16]
    found = {}
    for r in queries.whitened_embeddings(spark, folder(scale)).collect():
        assert r.n == n and r.identity_error < 1e-9 and np.isclose(r.explained, variances[r.component - 1] / values[0].sum())
        found.setdefault((r.vec_id, r.deviation), {}).setdefault(r.component, r.whitened)
    want = {(i, int(((v * n - fit.sum(0)) ** 2).sum())): (v - fit.mean(0)) @ directions / np.sqrt(variances) for i, v in vectors}
    assert found.keys() == want.keys() and all(sorted(c) == list(range(1, 17)) for c in found.values())
    assert all(np.allclose(np.abs([found[k][c] for c in range(1, 17)]), np.abs(want[k]), atol=1e-6) for k in want)
