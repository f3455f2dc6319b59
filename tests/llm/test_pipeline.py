import os

import corpus_pipeline
from quotelake.llm.queries import table


def test_stages_keep_the_columns_and_narrow_the_rows(spark, data_root, tokenizer):
    folder = os.path.join(data_root, "sf0.001")
    docs = table(spark, folder, "documents")
    kept = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and 0 < out.count() <= kept
        docs, kept = out, out.count()
    packed = corpus_pipeline.packed(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == kept
