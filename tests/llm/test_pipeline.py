import pytest

from corpus_pipeline import STAGES, main
from starloom.llm.scratch import write_scratch_table
from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, prose, tokenize

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = prose(900, 25)


def table(spark, rows):
    rows_with_metadata = [
        (n, text, "xa", f"s{len(text or '') % 3}", len(text or "")) for n, text in rows
    ]
    return documents(spark, rows_with_metadata, SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    benchmark = documents(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_handles_its_target_case_and_keeps_clean_documents(spark, folder):
    clean_rows = [(n, prose(n, 300)) for n in range(30)]
    # Dummy password, used only for this test.
    secret_row = (43, f"{prose(43, 50)} password=madeup123")
    cases = [
        (40, "12 34"),
        (41, clean_rows[3][1].upper()),
        (42, f"{prose(42, 50)} {BENCHMARK_ITEM}"),
        secret_row,
    ]
    docs = table(spark, clean_rows + cases)
    for stage_number, (_, stage) in enumerate(STAGES[:3], 1):
        docs = write_scratch_table(stage(spark, docs, folder))
        assert sort_rows(docs) == sort_rows(
            table(spark, clean_rows + cases[stage_number:])
        )

    docs = write_scratch_table(STAGES[3][1](spark, docs, folder))
    expected = [*clean_rows, (43, f"{prose(43, 50)} password=[REDACTED]")]
    assert sort_rows(docs.select("doc_id", "text")) == sort_rows(expected)

    output_word_count = sum(
        len(tokenize(row.text)) for row in STAGES[4][1](spark, docs, folder).collect()
    )
    assert output_word_count == pytest.approx(
        1.5 * sum(len(tokenize(text)) for _, text in expected), abs=2
    )


@pytest.mark.parametrize("name, stage", STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_tables(spark, folder, name, stage):
    nulls_df = documents(
        spark, [(None,) * 5, (1, prose(1, 20), None, None, None)], SCHEMA
    )
    docs = table(spark, make_edge_case_rows() + [(2, prose(2, 100_000))]).union(
        nulls_df
    )
    result_df = stage(spark, docs, folder)
    assert result_df.collect()
    assert name == STAGES[-1][0] or result_df.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), folder).isEmpty()


def test_pipeline_output_has_no_duplicate_documents_or_secrets(
    spark, sample_dir, sample, tmp_path
):
    main([sample_dir, f"{tmp_path}/mix"])
    segments = spark.read.parquet(f"{tmp_path}/mix").collect()
    texts = {doc.doc_id: doc.text for doc in sample}
    output_ids = {segment.doc_id for segment in segments}
    assert (
        len({texts[doc_id] for doc_id in output_ids})
        == len(output_ids)
        > 0.75 * len(sample)
    )
    assert not any("AKIA" in segment.text for segment in segments)
