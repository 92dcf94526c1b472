"""Test the pipeline end to end on a corpus with one injected case per stage."""

import corpus_pipeline
from tests.llm import corpus
from tests.llm.test_classifiers import INSULTS, LABELS_SCHEMA, labelled_texts
from tests.llm.test_decontamination import BENCHMARK_SCHEMA
from tillwatch.llm.rows import store


def test_each_stage_removes_only_its_target_documents(spark, rng, out):
    original, passage, benchmark_text = (
        corpus.random_text(rng, size, "fr") for size in (200, 60, 12)
    )
    unique_texts = [corpus.random_text(rng, 150) for _ in range(2)]
    injected_rows = [
        (1000, f"{corpus.random_text(rng, 40)} {' '.join(INSULTS)}"),
        (1001, original),
        (1002, original + " and more"),
        (1003, f"{unique_texts[0]}({passage}"),
        (1004, f"{passage}){unique_texts[1]}"),
        (1005, passage),
        (1006, f"{corpus.random_text(rng, 30)} {benchmark_text}"),
    ]
    rows = labelled_texts(1, 200) + injected_rows + corpus.edge_case_rows(rng)
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, benchmark_text)], BENCHMARK_SCHEMA).write.parquet(
        f"{out}/benchmark.parquet"
    )

    docs = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    docs = docs.withColumns(
        {name: docs["source"] for name in ("score", "kept", "contaminated")}
    )
    expected_dtypes = docs.dtypes
    remaining_ids = [row[0] for row in rows]
    dropped_ids_by_stage = [[*range(0, 200, 5), 1000], [1002, 9003], [1005], [1006]]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = store(stage(spark, docs, out))
        for doc_id in ids:
            remaining_ids.remove(doc_id)
        actual = docs.collect()
        assert docs.dtypes == expected_dtypes
        assert sorted((row.doc_id for row in actual), key=str) == sorted(
            remaining_ids, key=str
        )

    by_id = {row.doc_id: (row.text, row.n_chars) for row in actual}
    assert (
        by_id[1003] == (f"{unique_texts[0]}(", len(unique_texts[0]) + 1)
        and by_id[1004][0] == f"){unique_texts[1]}"
    )
    assert by_id[1001] == (original, len(original)) and by_id[9000] == (None, None)
    tokenized = corpus_pipeline.tokenize(spark, docs, out).collect()
    corpus.assert_conflicting_columns_preserved(tokenized)
    assert len(tokenized) == len(remaining_ids)
    assert all(
        row.n_tokens == len(row.token_ids) == len(row.decoded.split())
        for row in tokenized
    )


def test_pipeline_handles_empty_tables(spark, out):
    schemas = {
        "documents": corpus.DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
        "benchmark": BENCHMARK_SCHEMA,
    }
    for table, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{out}/{table}.parquet")
    assert corpus_pipeline.run(spark, out).collect() == []
