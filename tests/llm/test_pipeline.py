"""End-to-end pipeline tests on a synthetic corpus. The email address in it is fake."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from evenhand.llm.vocabulary import get_default_tokenizer_path
from tests.compare import assert_rows
from tests.faults import Stop, get_file_mtimes, stop_before_marker
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    make_random_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {i: f"{make_random_text(i, 80)}\nshare this page" for i in range(12)}
    texts |= {
        20: make_random_text(20, 20_000),
        21: make_random_text(20, 20_000),
        22: make_random_text(20, 20_001),
    }
    texts |= {
        30: f"{make_random_text(30, 80)} ann@example.org",
        40: "spam " * 100,
        None: make_random_text(50, 80),
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 100))
    rows = [
        (key, text, None, "books" if key == 20 else None, None)
        for key, text in texts.items()
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows + rows[:1], SCHEMA), "original size kept key position"
    )

    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, masked, mixed, encoded = stage_outputs

    clean_ids = [*range(12), 20, 30, None]
    assert Counter(row.doc_id for row in filtered) == Counter([*clean_ids, 0, 21, 22])
    assert Counter(row.doc_id for row in deduplicated) == Counter(clean_ids)
    expected_texts = {
        key: texts[key].split("\n")[0].replace("ann@example.org", "<EMAIL>")
        for key in clean_ids
    }
    assert {row.doc_id: row.text for row in masked} == expected_texts
    assert Counter(row.doc_id for row in mixed) == Counter(clean_ids * 2) - Counter(
        [20]
    )
    assert all(
        row.n_chars == len(row.text) and row.size == row.kept == "decoy"
        for row in mixed
    )
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    assert len(encoded) == len(mixed)
    assert all(
        row.token_ids == tokenizer.encode(expected_texts[row.doc_id]).ids
        for row in encoded
    )


def test_training_index_preserves_mix_order_after_storage_and_transformations(
    spark, tmp_path
):
    def get_ids_in_training_order(docs):
        rows = (
            corpus_pipeline.encode_tokens(spark, docs, "")
            .orderBy("training_index")
            .collect()
        )
        assert [row.training_index for row in rows] == list(range(len(rows)))
        return [row.doc_id for row in rows]

    rows = [
        (i, make_random_text(i, 5 + i % 9), None, "abc"[i % 3], None)
        for i in range(200)
    ]
    mixed_df = corpus_pipeline.mix_sources(spark, make_df(spark, rows, SCHEMA), "")
    order = [row.doc_id for row in mixed_df.collect()]
    mixed_df.write.parquet(str(tmp_path / "mixed"))
    stored_df = spark.read.parquet(str(tmp_path / "mixed"))
    assert get_ids_in_training_order(stored_df) == order != sorted(order)
    transformed_df = (
        stored_df.select("text", "doc_id").filter("doc_id % 4 > 0").repartition(5)
    )
    assert get_ids_in_training_order(transformed_df) == [
        doc_id for doc_id in order if doc_id % 4
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, name, stage):
    long_text = make_random_text(1, 100_000)
    rows = [
        (i, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    rows += [rows[3], (None, "no id", None, None, None), (None,) * 5]
    extra_cols = "original key size use position indices count n_uses token_ids kept"
    docs = with_conflicting_columns(make_df(spark, rows, SCHEMA), extra_cols)
    result = stage(spark, docs, "").collect()
    assert stage(spark, docs.limit(0), "").collect() == []

    input_counts = Counter(row[:2] for row in rows)
    if name == "bpe_encoding":
        tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
        expected = [(row[0], None, tokenizer.encode(row[1] or "").ids) for row in rows]
        assert_rows(
            [(row.doc_id, row.training_index, row.token_ids) for row in result],
            expected,
        )
        return
    assert all(
        row[col_name] == "decoy" for row in result for col_name in extra_cols.split()
    )
    output_counts = Counter((row.doc_id, row.text) for row in result)
    if name == "source_mixing":
        non_blank_counts = Counter(
            {
                doc: n
                for doc, n in input_counts.items()
                if (doc[1] or "").encode().split()
            }
        )
        assert non_blank_counts <= output_counts <= non_blank_counts + non_blank_counts
    else:
        deduplicated = [rows[i][:2] for i in (0, 3, 4, 6, 7)] + [(None, "no id")]
        expected = {
            "quality_rules": [(7, long_text)],
            "simhash_near_dedup": deduplicated,
            "pii": input_counts,
        }
        assert output_counts == Counter(expected[name])


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, capsys, monkeypatch
):
    rows = [(i, make_random_text(i, 60), None, "books", None) for i in range(8)]
    make_df(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    data_dir = str(tmp_path)
    output_dir = tmp_path / "output"
    with stop_before_marker("_COMPLETE", after=2), pytest.raises(Stop):
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    stage_mtimes = {
        name: get_file_mtimes(output_dir / name)
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:2]
    }

    encoded = corpus_pipeline.run(spark, data_dir, str(output_dir)).collect()
    assert {
        name: get_file_mtimes(output_dir / name) for name in stage_mtimes
    } == stage_mtimes
    assert sorted(row.training_index for row in encoded) == list(range(12))
    assert {row.doc_id for row in encoded} == set(range(8))

    output_mtimes = get_file_mtimes(output_dir)
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda cores: spark)
    corpus_pipeline.main(["--data", data_dir, "--output", str(output_dir)])
    assert get_file_mtimes(output_dir) == output_mtimes
    assert (
        f"12 rows with {sum(row.n_tokens for row in encoded)} tokens"
        in capsys.readouterr().out
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_df(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
