from quarry.operators import text


def test_terms_of_a_long_text_are_found_in_one_reading(spark):
    words = " ".join(f"word{n}" for n in range(20_000))
    docs = spark.createDataFrame([("a", words)], "id string, text string")
    terms = text.document_terms(docs, "id", "text", ["the", "of"])
    assert terms.count() == 20_000 + 19_999 + 19_998
