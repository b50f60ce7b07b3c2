import pytest

import corpus_pipeline
from pageloom.llm.frames import checkpoint_table
from pageloom.storage import glob_paths, scratch_folder, create_local_df
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text("a test question", 30)
ROWS = [
    *make_edge_case_documents(),
    (200, f"{generate_text(200, 50)} {BENCHMARK_ITEM}", "en", "site1"),
    (201, "漢字 かな", None, "site1"),
    (202, "hgtw lyyq nwdh " * 40, None, "site1"),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = create_local_df(
        spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    docs = with_conflicting_columns(documents(spark, ROWS))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_table(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    raw, lang_filtered, deduplicated, decontaminated, mixed, sharded = (
        collect_multiset(result, "doc_id") for result in results
    )
    assert raw - lang_filtered == {
        (n,): 1 for n in (102, 103, 104, 105, 201, 202, None)
    }
    assert lang_filtered - deduplicated == {(0,): 2, (100,): 1, (101,): 1, (None,): 1}
    assert deduplicated - decontaminated == {(200,): 1}
    assert mixed.keys() <= decontaminated.keys() and mixed[5,] == 2
    assert sharded == mixed

    scratch_root = scratch_folder(spark, "unused").rpartition("/")[0]
    existing_paths = set(glob_paths(spark, scratch_root, "*"))
    pipeline_df = corpus_pipeline.run(spark, data_dir)
    retained_checkpoints = {
        path.rpartition("/")[2].rpartition("-")[0]
        for path in set(glob_paths(spark, scratch_root, "*")) - existing_paths
    }
    assert retained_checkpoints == dict(corpus_pipeline.STAGES).keys()
    assert collect_multiset(pipeline_df, "doc_id", "shard", "slot") == collect_multiset(
        results[-1], "doc_id", "shard", "slot"
    )


@pytest.mark.parametrize(
    "rows, left", [([], [0] * 5), ([(None, None, None, None)] * 2, [0, 1, 2, 0, 2])]
)
def test_each_stage_handles_empty_and_null_input(spark, data_dir, rows, left):
    assert [
        stage(spark, documents(spark, rows), data_dir).count()
        for _, stage in corpus_pipeline.STAGES
    ] == left
