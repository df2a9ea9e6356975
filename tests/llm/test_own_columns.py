"""Filters keep the documents' own columns, whatever their names. All texts are made up."""

from quarry.llm import contamination, quality

ROWS = [(1, "a text of its own", "mine", 1, "kept"), (2, "what is the answer to it", "mine", None, "kept"), (3, None, None, 2, None)]
SCHEMA = "doc_id long, text string, n_words string, passages int, statistics string"


def test_filters_leave_columns_as_they_are(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    items = spark.createDataFrame([(7, "The answer to it?")], "item_id long, text string")
    assert sorted(map(tuple, contamination.drop_contaminated(docs, items).collect())) == [ROWS[0], ROWS[2]]
    none = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality.keep_good_documents(docs, docs, none)
    assert kept.schema == docs.schema and sorted(map(tuple, kept.collect())) == ROWS
