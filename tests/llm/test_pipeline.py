import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import expected_pieces, collect_validated_sequences
from tests.support import row_multiset
from tillhouse.storage.scratch import materialize


def make_pipeline_rows() -> list[tuple]:
    """Return clean documents (ids 0-199) plus low-quality, duplicate and edge-case rows that exercise the stages."""
    rng = random.Random(0)
    groups = [
        ("en", "web"),
        ("en", "web"),
        ("de", "web"),
        ("de", None),
        (None, "books"),
        ("en", "books"),
    ]
    clean_rows = [
        (doc_id, random_text(rng, 200), *groups[doc_id % 6]) for doc_id in range(200)
    ]
    passage, other_passage = (
        " ".join(clean_rows[doc_id][1].split()[40:100]) for doc_id in (2, 4)
    )
    dirty_rows = [
        (200, random_text(rng, 90).replace(" ", " | ")),
        (201, clean_rows[0][1]),
        (202, f"{clean_rows[1][1]} and more"),
        (203, f"{passage} these words stay"),
        (204, other_passage),
    ]
    return clean_rows + dirty_rows + [clean_rows[3]] + make_edge_case_rows()


def test_each_stage_transforms_previous_stage_output(spark):
    rows = make_pipeline_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.collect())
    filtered, doc_deduped, passage_deduped, sampled, packed = results
    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(200), 3, 201, 202, 203, 204]
    )
    assert sorted(row.doc_id for row in doc_deduped) == [*range(200), 203, 204]
    expected = [
        (doc_id, text, len(text))
        for doc_id, text, *_ in [*rows[:200], (203, "these words stay")]
    ]
    assert row_multiset(
        (row.doc_id, row.text, row.n_chars) for row in passage_deduped
    ) == row_multiset(expected)
    assert (
        row_multiset(sampled) < row_multiset(passage_deduped)
        and 70 < len(sampled) < 130
    )
    assert row_multiset(row[:5] for row in packed) == row_multiset(
        expected_pieces([row[:2] for row in sampled], 2048)
    )


def test_run_reads_table_and_returns_valid_sequences(spark, tmp_path):
    documents(spark, make_pipeline_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} < {*range(200), 203}
    assert 1 < len(collect_validated_sequences(packed, 2048)) < len(packed) / 2


def test_all_stages_handle_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_interrupted_build_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn(
            "text", F.raise_error(F.lit("stopped for the test")).cast("string")
        )

    def fail_stages_except(names: list[str]) -> None:
        stages = [
            (name, stage if name in names else failing_stage)
            for name, stage in original_stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    original_stages = corpus_pipeline.STAGES
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "corpus")
    documents(spark, make_pipeline_rows()).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    fail_stages_except(["quality_rules", "near_duplicates"])
    with pytest.raises(Exception, match="stopped for the test"):
        corpus_pipeline.build(spark, input_dir, output_dir)
    fail_stages_except(["repeated_passages", "source_mix", "packing"])
    manifests = corpus_pipeline.build(spark, input_dir, output_dir)
    assert [manifest["rows"] for manifest in manifests.values()][:3] == [205, 202, 201]
    *_, sampled, _, sequences = (
        spark.read.parquet(f"{output_dir}/{manifest['folder']}").collect()
        for manifest in manifests.values()
    )
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == sorted(
        row.doc_id for row in sampled
    )

    fail_stages_except([])
    corpus_pipeline.main([input_dir, output_dir], spark)
    assert manifests["sequences"]["folder"] in capsys.readouterr().out
    documents(spark, [(999, "a later delivery")]).write.mode("append").parquet(
        f"{input_dir}/documents.parquet"
    )
    with pytest.raises(SystemExit, match="1"):
        corpus_pipeline.main([input_dir, output_dir], spark)
    assert "other input" in capsys.readouterr().err
