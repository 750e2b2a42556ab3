"""The whole corpus pipeline over small built documents."""

import hashlib
import os
import struct

from tokenizers import Tokenizer

import corpus_pipeline
from moneytrail.llm.bpe import default_vocabulary

ENGLISH = "the house stands near the river and the people walk there every morning before they go to work in the old town"
GERMAN = "das haus steht nahe am fluss und die leute gehen dort jeden morgen spazieren bevor sie in die alte stadt zur arbeit gehen"


def test_documents_with_odd_rows_and_columns(spark, scratch_dir):
    root = os.path.join(scratch_dir, "corpus")
    rows = [(i, f"{t} {hashlib.sha256(str(i).encode()).hexdigest()[:9]} number {i} {t[::-1]}", lang) for i, (t, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 3)]
    # The secret is made up for the test.
    rows += [(10, None, None), (11, "123 !?", "en"), (12, "", None), (13, f"password = Abc12345xyz and then {GERMAN[:60]}", None), (13, f"password = Abc12345xyz and then {GERMAN[:60]}", None)]
    rows += [(14, f"so it says one two three four five six seven eight nine ten {ENGLISH}", "en")]
    docs = spark.createDataFrame([(*r, "mine", "x") for r in rows], "doc_id long, text string, lang string, lang_pred string, score string")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("a", "One two three four five six seven eight nine ten")], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    out = corpus_pipeline.run(spark, root)
    assert out.columns == [*docs.columns, "token_ids", "decodes", "n_tokens"]
    found = out.collect()
    assert sorted(r.doc_id for r in found) == [0, 1, 2, 3, 4, 5, 13]
    plain = Tokenizer.from_file(default_vocabulary())
    for r in found:
        assert r.decodes and r.lang_pred == "mine" and r.lang in {"en", "de"}
        assert list(struct.unpack(f"<{r.n_tokens}I", r.token_ids)) == plain.encode(r.text, add_special_tokens=False).ids
    assert "Abc12345xyz" not in " ".join(r.text for r in found)

    empty = os.path.join(scratch_dir, "no-corpus")
    docs.limit(0).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
