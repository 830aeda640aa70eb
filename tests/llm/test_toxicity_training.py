"""The toxicity machine is trained in a task, with the same outcome as from the texts themselves."""

import os

import numpy as np

from roadmart.llm import toxicity


def test_training_leaves_the_driver_alone(spark, monkeypatch):
    # Texts are made up for the test.
    rng = np.random.default_rng(3)
    usual = ["table", "river", "garden", "paper", "window", "summer", "yellow", "market"]
    texts = [" ".join(rng.choice(usual, 12)) + (" blorgish fool" if i % 3 == 0 else "") for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    driver, own = os.getpid(), toxicity.choose_landmarks

    def elsewhere(*args):
        assert os.getpid() != driver
        return own(*args)

    monkeypatch.setattr(toxicity, "choose_landmarks", elsewhere)
    machine = toxicity.fit_toxicity(docs, labels)
    monkeypatch.undo()
    kinds = [[r.text for r in toxicity.sampled(docs.where((docs.doc_id % 3 == 0) == kind), 600, longest=4000).collect()] for kind in (True, False)]
    assert np.allclose(machine.score(texts), toxicity.train(*kinds, 1 / 3).score(texts), atol=1e-6)
    assert machine.score([texts[0]])[0] > machine.score([texts[1]])[0]
