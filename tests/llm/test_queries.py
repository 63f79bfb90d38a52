"""The jobs over whole tables against plain versions of them."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from inkframe.llm import queries

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_document_secrets(spark, request, which):
    tables = request.getfixturevalue(which)
    want = []
    for r in spark.read.parquet(f"{tables}/documents.parquet").collect():
        text = r.text or ""
        found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
        count = Counter(f[2] for f in found)
        want.append((r.doc_id, count["assign"], count["access"], count["hex"], hashlib.sha256(spans.encode()).hexdigest()))
    assert sorted(tuple(r)[:5] for r in queries.document_secrets(spark, tables).collect()) == sorted(want)


def test_embedding_codes(spark, odd_dir):
    rows = [r for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect() if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)]
    rows.sort(key=lambda r: r.vec_id)
    parts = np.floor(256 * np.array([r.embedding for r in rows], float)).astype(np.int64).reshape(len(rows), 16, -1)
    books = parts[:64].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        apart = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        which, error = apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)
        for p, e in [] if last else {(p, e) for p in range(16) for e in which[:, p]}:
            own = parts[which[:, p] == e, p]
            books[p, e] = own.sum(axis=0) // len(own)
    total = Counter()
    for r, e in zip(rows, error.tolist()):
        total[r.label] += e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    want = [(r.vec_id, bytes(w.tolist()).hex(), e, total[r.label], digest) for r, w, e in zip(rows, which, error.tolist())]
    assert sorted(map(tuple, queries.embedding_codes(spark, odd_dir).collect())) == sorted(want)
