import os

import numpy as np
from pyspark.sql import functions as F

from checkpost.llm import toxicity as tox


def test_learns_the_sentence_behind_document_labels():
    # Invented texts: one word makes a document toxic, in any of its inflected forms.
    pick = np.random.default_rng(5)
    plain = [f"word{i}" for i in range(60)]
    def text(bad):
        sentences = [" ".join(pick.choice(plain, 8)) for _ in range(6)]
        if bad:
            sentences[3] += f" nasty{pick.integers(40)} end"
        return ". ".join(sentences).encode()
    labels = np.arange(400) % 2
    model = tox.fit([text(y) for y in labels], labels)
    chance, where = model.score([text(1) for _ in range(50)] + [text(0) for _ in range(50)] + [b"", b" \n"])
    assert (chance[:50] >= 0.5).all() and (chance[50:] < 0.5).all()
    assert all(3 in w for w in where[:50])


def test_held_out_documents_are_predicted(spark):
    found = tox.toxicity_report(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    held = found.filter("held_out").join(labels, "doc_id").select("predicted", "toxic").toPandas()
    hits = (held.predicted & held.toxic).sum()
    assert hits / held.toxic.sum() > 0.9 and hits / held.predicted.sum() > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "fine text", "x"), (1, "fine text", "x"), (None, None, None), (2, "", "x"), (3, "nasty " * 9000, "x")],
                                 "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(1, 0), (3, 1), (3, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    found = tox.score_toxicity(docs, tox.learn_toxicity(docs, labels)).collect()
    assert len(found) == 5 and all(0 <= r.toxicity.score <= 1 for r in found)
    assert tox.score_toxicity(docs, tox.learn_toxicity(docs, labels.filter(F.lit(False)))).count() == 5
