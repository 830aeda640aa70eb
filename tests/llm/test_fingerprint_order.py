"""Which document follows which, for ids that a double cannot tell apart."""

import hashlib

from roadmart.llm import fingerprints


def test_next_document_by_exact_ids(spark):
    rows = [((1 << 60) + i, f"text number {i} " * (i % 4 + 1)) for i in range(40)] + [(-(1 << 60) - 1, "low"), (-(1 << 60), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    order = sorted(rows, reverse=True)
    want = {}
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        third = len(text) // 3
        want[doc_id] = hashlib.sha256((text[: len(text) - third] + after[:third]).encode()).hexdigest()
    for together in (4, 1000):
        placed = fingerprints.with_next(docs, together)
        got = placed.mapInArrow(fingerprints._compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                "edited_fingerprint string, near_edited double, near_next double, next_same_start long")
        assert {r.doc_id: r.edited_sha256 for r in got.collect()} == want
