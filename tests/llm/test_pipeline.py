import re
from collections import Counter

import corpus_pipeline
from roamledger.sources.scratch import materialize
from tests.llm.corpus import generate_text, write_table, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_output_of_previous_stage(spark):
    # The email address and the low-quality documents are synthetic.
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(60)}
    texts |= {60: f"{generate_text(60)} ann@example.org", 61: generate_text(61, 3000)}
    duplicates, low_quality = {70: texts[1], 71: f"{texts[2]} more"}, {
        80: None,
        81: "",
        82: " ### ".join(generate_text(82).split()),
    }
    rows = [
        (n, text, None, ["a", "b", None][n % 3], None)
        for n, text in (texts | duplicates | low_quality).items()
    ]
    docs = table(spark, rows + rows[:1], DOCUMENTS_SCHEMA)
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""), name)
        outputs[name] = docs.collect()

    assert sorted(row.doc_id for row in outputs["quality_rules"]) == [
        0,
        *texts,
        *duplicates,
    ]
    assert sorted(row.doc_id for row in outputs["near_duplicates"]) == [*texts]
    masked = {
        doc_id: re.sub(r"\S+@\S+", "[EMAIL]", text) for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: (row.text, row.n_chars) for row in outputs["personal_data"]
    } == {doc_id: (text, len(text)) for doc_id, text in masked.items()}
    sample_counts = Counter(row.doc_id for row in outputs["source_mix"])
    assert all(row.text == masked[row.doc_id] for row in outputs["source_mix"])
    assert {sample_counts[n] for n in texts if n % 3 == 0} == {2, 3} and {
        sample_counts[n] for n in texts if n % 3
    } == {0, 1}
    first_segments = sorted(
        (seg.doc_id, seg.copy) for seg in outputs["packing"] if seg.start == 0
    )
    assert first_segments == sorted(
        (doc_id, copy)
        for doc_id, count in sample_counts.items()
        for copy in range(count)
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_table(spark, tmp_path, "documents", [], DOCUMENTS_SCHEMA)
        ).collect()
        == []
    )
