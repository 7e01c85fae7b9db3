"""The stages from raw documents to training sequences."""

import corpus_pipeline
from wellcrest.llm import rows


def only_lines_left_out(after, docs):
    """Whether every text of ``after`` is one of the same document in ``docs``, whole or without some lines."""
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append((r.text or "").split("\n"))

    def within(part, whole):
        rest = iter(whole)
        return all(line in rest for line in part)

    return all(any(within((r.text or "").split("\n"), t) for t in texts[r.doc_id]) for r in after.collect())


def test_stages_keep_documents_whole(spark, data_root):
    folder = f"{data_root}/odd"
    docs = rows.table(spark, folder, "documents")
    kept = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.names == docs.schema.names
        changed = ["text", "n_chars"] if name == "quality_rules" else []
        assert after.drop(*changed).exceptAll(docs.drop(*changed)).count() == 0 and only_lines_left_out(after, docs)
        docs = corpus_pipeline.materialise(after, "stage")
        assert 0 < docs.count() < kept
        kept = docs.count()
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == kept
