"""The classifiers learn rules planted in texts that the tests make up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epiweek.llm import quality, toxicity
from epiweek.llm.labelled import held_out, training_rows


@pytest.fixture()
def labelled(spark, rng, documents):
    # Made-up texts: "grumblex" marks the toxic ones, symbols the poor ones.
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choice("aeioust") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(5, 80))]
        toxic, good = int(i % 6 == 0), int(i % 4 != 0)
        if toxic:
            words[rng.randrange(len(words))] = "Grumblex" + rng.choice(["", "es", "ing"]) + ","
        rows.append((i, (" " if good else "## ").join(words)))
        labels.append((i, good, toxic))
    rows += [(1000, None), (1001, ""), (1002, "word " * 20_000)]
    labels += [(1000, 1, 0), (1001, None, None), (5000, 0, 1)]
    return documents(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def accuracy(docs, labels, score, label, threshold):
    scored = docs.select("doc_id", score.alias("score")).cache()
    assert scored.where("score between 0 and 1").count() == docs.count()
    tested = scored.join(labels.dropna(), "doc_id").where(held_out(F.col("doc_id")))
    return tested.select(F.avg(((F.col("score") >= threshold).cast("int") == F.col(label)).cast("double"))).first()[0]


def test_toxicity_on_held_out_texts(labelled):
    docs, labels = labelled
    model, thresholds = toxicity.train(docs, labels)
    assert accuracy(docs, labels, toxicity.toxicity_score(docs.text, model), "toxic", 0.5) > 0.95
    assert all(0 < t < 1 for t in thresholds.values())


def test_toxicity_of_a_text_does_not_depend_on_its_neighbours():
    model, hasher = toxicity.TextCnn(), toxicity.WordHasher()
    model.embedding *= 100  # so that single words move the score
    model.prepare()
    texts = [b"", b"one", b"", b"two words", b"one", b"grumblex again and again", b"two words", b""]
    alone = [model.score(*hasher([t]))[0] for t in texts]
    assert model.score(*hasher(texts)) == pytest.approx(alone, abs=1e-5)
    assert len({round(x, 4) for x in alone}) == 4


def test_thresholds_use_all_labelled_texts_outside_the_sample(labelled):
    docs, labels = labelled
    # 100 texts are toxic: a fifth of the sample has too few for a threshold, all unseen ones have enough.
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 590, "en").otherwise("de"))
    assert set(toxicity.train(docs, labels, max_texts=100)[1]) == {"en"}


def test_threshold_has_the_best_f1(spark):
    rows = [("en", 0.3, 0)] * 50 + [("en", 0.7, 0)] * 50 + [("en", 0.81, 1)] * 40 + [("de", 0.2, 1)] * 30 + [("de", 1.0, 1)] * 30
    rows += [("de", 0.15, 0)] * 90 + [("fr", 0.9, 1)] * 29 + [(None, 0.9, 1)] * 40
    found = toxicity.calibrate(spark.createDataFrame(rows, "lang string, score double, label int"))
    assert found == {"en": 0.725, "de": 0.2}


def test_quality_on_held_out_texts(labelled):
    docs, labels = labelled
    assert accuracy(docs, labels, quality.quality_score(docs.text, quality.train(docs, labels)), "quality", 0.3) > 0.95


def test_no_labels(labelled):
    docs, labels = labelled
    none = labels.limit(0)
    for score in (toxicity.toxicity_score(docs.text, toxicity.train(docs, none)[0]),
                  quality.quality_score(docs.text, quality.train(docs, none))):
        assert docs.select(F.round(score, 1)).distinct().collect() == [(0.5,)]


def test_sample_leaves_the_held_out_fold_and_is_bounded(labelled):
    docs, labels = labelled
    rows = training_rows(docs, labels, "toxic", 50, 10_000)
    assert 0 < rows.count() <= 50
    assert rows.where(held_out(F.col("doc_id"))).count() == 0
