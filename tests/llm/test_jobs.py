"""Jobs over the test tables, checked against the documents themselves."""

import hashlib
import re
import zlib

from marketlake.llm import jobs
from marketlake.sources.tables import read_table
from tests.llm.test_repeats import brute_force


def test_manifest_notices_changed_capitals_only(spark, sf_small):
    texts = {r.doc_id: r.text for r in read_table(spark, sf_small, "documents").collect()}
    rows = jobs.document_manifest(spark, sf_small).collect()
    assert {r.doc_id for r in rows} == set(texts) and len(rows) == len(texts) and len({r.root for r in rows}) == 1
    for r in rows:
        changed = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and re.search("[A-Z]", texts[r.doc_id] or "")
        assert r.verified == (r.folded_root == r.root) == (not changed)


def test_repeated_passages_of_the_documents(spark, sf_small):
    texts = [(r.doc_id, r.text) for r in read_table(spark, sf_small, "documents").collect()]
    found = {tuple(r) for r in jobs.remove_repeated_passages(spark, sf_small).collect()}
    assert found == {(i, n, gone, hashlib.sha256(left.encode()).hexdigest()) for i, n, gone, left in brute_force(texts, 50)}
    assert any(gone for _, _, gone, _ in found)
