from __future__ import annotations

import os

import corpus_pipeline
from pitchline.llm.tables import read, stored


def test_stages_keep_the_columns_and_take_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read(spark, folder, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
        sizes.append(docs.count())
        assert docs.columns == columns or name == "packing"
    assert sizes[1] < sizes[0] and sizes[1] == sizes[2] > sizes[3] == sizes[4] == sizes[5]
