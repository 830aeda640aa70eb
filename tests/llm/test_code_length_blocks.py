"""Code length over several blocks of documents: the same scores, and little data between tasks."""

import numpy as np

from roadmart.llm import code_length
from roadmart.llm.texts import stored


def _scores(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, i % 5 == 1) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean").coalesce(1)
    return sorted(tuple(r) for r in code_length.score_texts(docs, **options).collect())


def test_blocks_give_the_scores_of_one_and_ask_in_few_rows(spark, monkeypatch):
    # Words are made up for the test.
    rng = np.random.default_rng(5)
    texts = [" ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 5)) for _ in range(200)) for _ in range(20)]
    texts += [texts[0], "", None, "é " * 300, "\t"]
    whole = _scores(spark, texts)
    written = {}
    monkeypatch.setattr(code_length, "stored", lambda df, name: written.setdefault(name, stored(df, name)))
    cut = _scores(spark, texts, block_bytes=4000)
    assert written["block-counts"].select("block").distinct().count() > 4
    # One row for each block and part, not one for each of the 4,000 words and 20,000 byte sequences.
    assert written["block-counts"].count() < 1000
    assert [r[:5] for r in cut] == [r[:5] for r in whole]
    assert np.allclose([r[5:] for r in cut], [r[5:] for r in whole], rtol=1e-12)
