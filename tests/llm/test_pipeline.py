from __future__ import annotations

import corpus_pipeline
import pytest
from rows import ODD, documents

from moodline.llm import queries


def test_stages_on_a_table(spark, sf1):
    docs, kept = queries.documents(spark, sf1), []
    labels = spark.read.parquet(f"{sf1}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf1).persist()
        assert docs.columns == list(corpus_pipeline.DOCUMENT)
        kept.append(docs)
    good = labels.where("quality = 1").count()
    assert kept[0].join(labels.where("quality = 1"), "doc_id").count() > 0.98 * good
    assert kept[1].count() == kept[1].select("doc_id").distinct().count() < kept[0].count()
    assert kept[2].count() == kept[1].count()
    last = corpus_pipeline.encode(spark, docs, sf1)
    assert last.count() == docs.count() and last.where("size(token_ids) = 0").count() == 0


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_each_stage_takes_odd_and_no_rows(spark, sf01, stage):
    assert stage(spark, documents(spark, ODD + ODD[:2]), sf01).count() <= 2 * len(ODD) + 4
    assert stage(spark, documents(spark, []), sf01).count() == 0


def test_documents_without_an_id_are_kept(spark, sf01):
    one, two = "alpha beta gamma delta epsilon zeta eta theta", "iota kappa lambda mu nu xi omicron pi rho sigma tau"
    docs = documents(spark, [(None, one), (None, one), (3, two), (None, two), (2, two), (7, None), (8, "")])
    kept = corpus_pipeline.keep_one_of_each(spark, docs, sf01)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, one), (2, two), (7, None)]
    mixed = corpus_pipeline.mix_by_source(spark, kept, sf01).collect()
    assert {r.text for r in mixed} <= {one, two} and mixed
    redacted = corpus_pipeline.remove_secrets(spark, kept, sf01)
    assert redacted.count() == kept.count() == 3
