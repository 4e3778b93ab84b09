"""Toxicity learnt from confirmed examples and unlabelled texts."""

from __future__ import annotations

import random

import numpy as np

from civicframe.llm.toxicity import fit_toxicity, fit_weights, score_toxicity

CLEAN = "the school board met on monday and spoke about buses lunches books roofs".split()
#: Insults made up for the test.
RUDE = "blorf zwackel gnurp".split()


def text(rng, n, rude):
    words = [rng.choice(CLEAN) + rng.choice(["", "", "s", str(rng.randint(0, 500))]) for _ in range(n)]
    for _ in range(rude):
        words.insert(rng.randint(0, len(words)), rng.choice(RUDE) + rng.choice(["", "ish", "er"]))
    return " ".join(words)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(4)
    toxic = [k % 5 == 0 for k in range(900)]
    docs = [(k, text(rng, rng.randint(5, 300), rng.randint(1, 4) if bad else 0), "x") for k, bad in enumerate(toxic)]
    labels = [(k, int(bad)) for k, bad in enumerate(toxic) if k < 600 and k % 2 == 0] + [(None, 1), (7, None)]
    frame = spark.createDataFrame(docs + [(900, None, "x"), (901, "", "x"), (None, "gnurp", "x"), (902, text(rng, 30_000, 0), None)], "doc_id long, text string, score string")
    model = fit_toxicity(frame.where("doc_id < 600"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    rows = score_toxicity(frame, model).collect()
    out = {r.doc_id: r for r in rows}
    assert len(rows) == 904 and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.score >= 0.7) for r in rows)
    held = range(600, 900)
    assert sum(out[k].predicted == toxic[k] for k in held) >= 0.97 * len(held)
    assert out[900].score == out[901].score < 0.5 and out[902].predicted == 0


def test_without_examples_every_text_scores_zero(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for labels in (none, none.limit(0)):
        assert {r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()} == {0.0}
    model = fit_toxicity(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_the_prior_corrects_for_toxic_texts_among_the_unlabelled():
    # 100 confirmed texts with sign 0, and 1000 unlabelled ones of which 200 have it
    text = np.concatenate([np.arange(100), np.arange(100, 300)])
    confirmed = np.arange(1100) < 100
    weights, bias = fit_weights(text, np.zeros(300, int), confirmed, 1, 0.2)
    chance = lambda x: 1 / (1 + np.exp(-x))
    assert chance(bias + weights[0]) > 0.95 and chance(bias) < 0.05
