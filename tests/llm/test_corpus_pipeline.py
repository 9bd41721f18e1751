"""Tests for the pipeline from documents to packed sequences, using injected duplicates and low-quality texts."""

import corpus_pipeline
from gistmill.llm.tables import read_corpus_table
from gistmill.sources.scratch import store
from tests.llm.corpora import (
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    texts = {
        doc_id: (
            generate_prose(doc_id, 150)
            if doc_id % 5
            else generate_low_quality_text(doc_id, 60)
        )
        for doc_id in range(200)
    }
    low_quality_ids = set(range(0, 200, 5))
    long_text = generate_prose(500, 5_000)
    suffix = generate_prose(501, 80)
    texts |= {
        200: long_text,
        201: long_text.replace(" ", "  ", 3),
        202: f"{long_text} Fin.",
        203: f"{texts[1]}\n{suffix}",
    }
    texts[204] = f"{texts[2]} {texts[3]}"
    data_dir = write_corpus(
        tmp_path,
        texts.items(),
        [(doc_id, int(doc_id not in low_quality_ids)) for doc_id in range(120)],
    )
    docs_df = with_conflicting_columns(read_corpus_table(spark, data_dir, "documents"))

    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [low_quality_ids, {201}, {202}, {204}]
    ):
        result_df = store(stage(spark, docs_df, data_dir), name).frame
        assert result_df.dtypes == docs_df.dtypes
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        texts[203] = suffix if name == "substring_dedup" else texts[203]
        expected = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
        assert (
            sorted(result_df.select("doc_id", "text", "n_chars").collect()) == expected
        )
        docs_df = result_df
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    } == set(texts)


def test_all_stages_handle_edge_case_rows(spark, odd_corpus):
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, odd_corpus, "documents")
    )
    assert all(
        stage(spark, docs_df, odd_corpus).collect()
        for _, stage in corpus_pipeline.STAGES
    )


def test_pipeline_packs_each_retained_document_once(spark, any_corpus):
    packed_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, any_corpus).filter("piece = 0").collect()
    ]
    input_count = read_corpus_table(spark, any_corpus, "documents").count()
    assert input_count // 4 <= len(packed_ids) == len(set(packed_ids)) <= input_count
