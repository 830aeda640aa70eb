"""The bound that lets the similarity join drop pairs early never drops an alike pair."""

import numpy as np

from roadmart.llm.jaccard_join import BITS, link_documents, parity_cells


def test_sets_differ_in_at_least_as_many_tokens_as_cells():
    rng = np.random.default_rng(5)
    pool = rng.integers(1, 1 << 62, 4000, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (0, 1, 1, 7, 60, 61, 900, 3000, 0)] + [pool[:500], pool[:520]]
    cells = parity_cells(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    assert cells.shape == (len(sets), BITS // 64)
    for i, x in enumerate(sets):
        for j, y in enumerate(sets):
            cells_apart = sum(int(a ^ b).bit_count() for a, b in zip(cells[i].view(np.uint64), cells[j].view(np.uint64)))
            assert cells_apart <= len(np.setxor1d(x, y))
    assert parity_cells(np.zeros(0, np.uint64), np.zeros(1, np.int64)).shape == (0, BITS // 64)


def test_links_at_exactly_the_limit_are_found(spark):
    # Made-up words. 36 shared shingles of 45 in all are exactly 80 %; one more own word on a side is less.
    shared = [f"w{i}" for i in range(40)]
    rows = [(1, " ".join(shared + [f"a{i}" for i in range(5)])), (2, " ".join(shared + [f"b{i}" for i in range(4)])),
            (3, " ".join(f"c{i}" for i in range(40))), (4, " ".join([f"c{i}" for i in range(40)] + [f"d{i}" for i in range(9)])),
            (5, " ".join(f"e{i}" for i in range(40))), (6, " ".join([f"e{i}" for i in range(40)] + [f"f{i}" for i in range(10)]))]
    found = {r.doc_id: r.component_id for r in link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6}
