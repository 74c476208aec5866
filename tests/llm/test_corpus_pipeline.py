"""The corpus pipeline as a chain, on the smallest tables."""

import corpus_pipeline
from conftest import data_dir
from wageline.sources.tables import read_table


def test_stages_work_on_what_the_one_before_kept(spark):
    folder = data_dir("sf0.001")
    documents = read_table(spark, folder, "documents")
    docs, kept = documents, {r.doc_id for r in documents.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == documents.columns
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left <= kept and len(left) > len(kept) / 2
        kept = left
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in mixed} == kept and len(mixed) == len(kept)
    assert all(0 <= r.taken <= 3 * r.size for r in mixed)
