"""The corpus pipeline over a small table with planted cases."""


import corpus_pipeline
from quarry.sources.tables import read_table


def test_each_stage_keeps_the_document_columns(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir)
        assert docs.columns == read_table(spark, small_dir, "documents").columns, name
        docs = docs.checkpoint()
        assert 0.5 * before < docs.count() <= before, name
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert encoded.count() == docs.count()
