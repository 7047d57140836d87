import pytest

import corpus_pipeline
from civicsky.llm.token_files import read_token_files
from civicsky.scratch import materialize
from tests.llm.corpora import documents, generate_words, with_conflicting_columns

LEAKED_BENCHMARK_WORDS = generate_words(500, 15)
CLEAN_DOCS = [
    (n, generate_words(n, 100), "en", ["a", "b", None][n % 3]) for n in range(30)
]
INJECTED_DOCS = [
    (100, None, None, None),
    (101, "123 456"),
    (200, generate_words(3, 100)),
    (201, generate_words(4, 100) + ["more"]),
    CLEAN_DOCS[5],
    (300, generate_words(300, 40) + LEAKED_BENCHMARK_WORDS),
]


@pytest.fixture
def tables(spark, tmp_path):
    def write_tables(rows):
        with_conflicting_columns(documents(spark, rows)).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        benchmark_df = spark.createDataFrame(
            [(1, " ".join(LEAKED_BENCHMARK_WORDS))], "item_id long, text string"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_tables


def test_each_stage_removes_only_expected_documents(spark, tables):
    data_dir = tables(CLEAN_DOCS + INJECTED_DOCS)
    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))

    clean_ids = list(range(30))
    assert ids_by_stage[:3] == [
        sorted([*clean_ids, 5, 200, 201, 300]),
        [*clean_ids, 300],
        clean_ids,
    ]
    # Of the 4,500-word budget, the first source is capped at 2,000, and the others get 1,667 and 833.
    assert [
        sum(doc_id % 3 == source for doc_id in ids_by_stage[3]) for source in range(3)
    ] == [20, 17, 8]
    assert ids_by_stage[4] == ids_by_stage[3]
    assert sorted(
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens").collect()
    ) == sorted(docs.collect())
    assert read_token_files(spark, f"{data_dir}/tokens").count() == len(ids_by_stage[4])


def test_empty_input_returns_no_rows(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).count() == 0
