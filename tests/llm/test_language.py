from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pitchline.llm.language import identify, train


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


def test_held_out_accuracy_and_odd_texts(spark, corpus, documents):
    held_out = F.col("doc_id") % 5 == 0
    model = train(corpus.where(~held_out))
    rows = identify(corpus.where(held_out), model).join(corpus, "doc_id").select("lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    odd = {r.doc_id: r for r in identify(documents([None, "", "123 !?", "a", "the of and " * 20_000]), model).collect()}
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3 and odd[0].score == 0
    assert odd[3].lang_pred in model.languages and odd[4].lang_pred == "en"


def test_without_labelled_text(documents):
    assert train(documents([])) is None
    assert identify(documents(["some words"]), None).first().lang_pred == "und"
    assert identify(documents([]), None).count() == 0
