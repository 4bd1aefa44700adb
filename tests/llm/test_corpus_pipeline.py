"""Validate each pipeline stage against the output of the previous stage."""

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_untouched,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import create_df, rows_of


def _collect_stage_outputs(spark, input_dir, target):
    corpus_pipeline.run(spark, input_dir, target.path)
    return [rows_of(target.read(name)) for name, _ in corpus_pipeline.STAGES]


def _sorted_doc_ids(rows):
    return sorted((row["doc_id"] for row in rows), key=brute_force.by_id)


def test_every_stage_transforms_sample_documents(spark, data, target):
    input_rows = read_table_rows(data, "documents")
    filtered, deduplicated, decontaminated, redacted, pieces = _collect_stage_outputs(
        spark, data, target
    )
    assert (
        len(input_rows)
        > len(filtered)
        > len(deduplicated)
        > len(decontaminated)
        == len(redacted)
    )
    assert all(
        list(rows[0]) == list(input_rows[0])
        for rows in (filtered, deduplicated, decontaminated, redacted)
    )

    assert not any(
        brute_force.compute_quality_metrics(row["text"])["base_failed"]
        for row in filtered
    )
    clusters = brute_force.cluster_by_jaccard(
        [(row["doc_id"], row["text"]) for row in filtered]
    )
    assert _sorted_doc_ids(deduplicated) == sorted(
        {row["class_id"] for row in clusters}
    )
    items = [
        (item["item_id"], item["text"]) for item in read_table_rows(data, "benchmark")
    ]
    overlaps = brute_force.compute_contamination(
        [row["text"] for row in deduplicated], items
    )
    assert _sorted_doc_ids(decontaminated) == _sorted_doc_ids(
        row for row, overlap in zip(deduplicated, overlaps) if not overlap["n_hit"]
    )
    assert any(
        brute_force.find_validated_pii_spans(row["text"]) for row in decontaminated
    )
    assert not any(
        brute_force.find_validated_pii_spans(row["text"])
        or row["n_chars"] != len(row["text"])
        for row in redacted
    )
    assert sum(piece["length"] for piece in pieces) == sum(
        len(brute_force.token_ids(row["text"])) + 1 for row in redacted
    )


def test_resumes_after_interruption_and_reruns_when_input_changes(
    spark, tmp_path, target, monkeypatch, capsys
):
    started_stages, failing_stages = [], {"second"}

    def make_stage(name):
        def run_stage(spark, docs_df, input_dir):
            started_stages.append(name)
            if name in failing_stages:
                raise InterruptedError
            return docs_df

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage(name) for name in ("first", "second", "third")],
    )
    for table in ("documents", "benchmark"):
        documents(spark, [(1, "one")]).write.parquet(str(tmp_path / table))
    args = [str(tmp_path), target.path]
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(args)
    failing_stages.clear()
    corpus_pipeline.main(args)
    assert started_stages == ["first", "second", "second", "third"]

    documents(spark, [(2, "two")]).write.parquet(
        str(tmp_path / "documents"), mode="append"
    )
    corpus_pipeline.main(args)
    assert started_stages[4:] == ["first", "second", "third"]
    assert (
        capsys.readouterr().out.splitlines()[-1]
        == f"third\t2\t{target.location('third')}"
    )


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(make_edge_case_rows(20_000), [4, 5, 2**62]), ([], [])],
    ids=["odd", "empty"],
)
def test_handles_edge_cases_column_collisions_and_empty_input(
    spark, tmp_path, target, rows, kept
):
    docs_df = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    with_clashing_columns(docs_df).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = create_df(
        spark, "item_id long, text string", [(None, generate_text(2, 12)), (1, None)]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    *_, redacted, pieces = _collect_stage_outputs(spark, str(tmp_path), target)
    assert (
        _sorted_doc_ids(redacted)
        == sorted({piece["doc_id"] for piece in pieces})
        == kept
    )
    if kept:
        assert_columns_untouched(redacted)
