"""Learned model and word-weight learning: determinism, consistency and bounds."""

from __future__ import annotations

import os

import brute
from conftest import posts_pd
from moodline.plans import model as M


def test_fit_predict_consistent(spark, sf01, scratch):
    model_dir = os.path.join(scratch, "model")
    held = M.sentiment_model_fit(spark, sf01, model_dir=model_dir).toPandas()
    assert len(held) > 0 and (held.post_id % 5 == 0).all()
    assert held.predicted_class.between(0, 4).all()
    again = M.sentiment_model_fit(spark, sf01, model_dir=os.path.join(scratch, "model2")).toPandas()
    assert dict(zip(held.post_id, held.predicted_class)) == dict(zip(again.post_id, again.predicted_class))
    pred = M.sentiment_model_predict(spark, sf01, model_dir=model_dir).toPandas().set_index("post_id")
    assert len(pred) == len(posts_pd(sf01))
    for r in held.itertuples():
        assert pred.predicted_class[r.post_id] == r.predicted_class
    fp = posts_pd(sf01).set_index("post_id")
    blank = fp.text.isna() | (fp.text.fillna("").str.strip() == "")
    assert (pred.predicted_class[blank[blank].index] == 0).all()
    assert (pred.sentiment == pred.predicted_class.map(brute.label)).all()
    metrics = spark.read.json(os.path.join(model_dir, "metrics")).first()
    assert metrics["held_out"] == len(held)


def test_word_weight_learning(spark, sf01):
    got = M.word_weight_learning(spark, sf01).toPandas()
    assert got.word.is_unique and got.weight.between(-5, 5).all() and (got.posts >= 20).all()


def test_quality_bars_at_scale(spark, sf1, scratch):
    """On at least 500 held-out posts, the model and the learned weights match or beat the word list."""
    fp = posts_pd(sf1).set_index("post_id")
    from conftest import weights_pd

    listed = weights_pd(sf1)
    held = M.sentiment_model_fit(spark, sf1, model_dir=os.path.join(scratch, "model")).toPandas()
    assert len(held) >= 500
    lexicon = held.post_id.map(lambda p: brute.text_class(fp.text.get(p), listed))
    lexicon_acc = (lexicon == held.consensus_class).mean()
    assert (held.predicted_class == held.consensus_class).mean() >= lexicon_acc
    learned = M.word_weight_learning(spark, sf1).toPandas()
    extended = dict(listed)
    extended.update(dict(zip(learned.word, learned.weight)))
    learned_cls = held.post_id.map(lambda p: brute.text_class(fp.text.get(p), extended))
    assert (learned_cls == held.consensus_class).mean() >= lexicon_acc
