import numpy as np
from quarry.plans import filings


def test_documents_keep_their_text(spark, tmp_path):
    texts = {3: "Risk\r\n\r\n  naïve ", 4: "", 5: "one two\n"}
    for number, text in texts.items():
        (tmp_path / f"{number}.txt").write_bytes(text.encode())
    got = {r.doc_id: (r.text, r.n_tokens) for r in filings.read_documents(spark, f"file://{tmp_path}").collect()}
    assert got == {3: (texts[3], 3), 4: ("", 0), 5: (texts[5], 2)}
