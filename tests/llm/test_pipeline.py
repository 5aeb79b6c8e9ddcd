"""The pipeline on the smallest tables: each stage narrows its input, and only the last changes its columns."""

from __future__ import annotations

import os

import pytest
from conftest import tables

from corpus_pipeline import STAGES

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_follow_one_another(spark, tmp_path, folder):
    docs = spark.read.parquet(f"{tables(folder)}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, tables(folder)).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert 0 < docs.count() <= count, name
        count = docs.count()
        assert docs.columns == columns or number == len(STAGES) - 1, name
    assert docs.where("n_tokens != size(ids)").isEmpty()
