import random
import re
from collections import Counter, defaultdict

import pytest

from evenhand.llm import jobs, quality
from evenhand.operators import sizing
from tests.compare import assert_rows, connect_duckdb
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    collect_sorted,
    get_physical_plan,
    make_random_text,
    load_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"


def reference_quality_checks(rows):
    def split_words(text):
        return re.findall(r"[^\x20\x09-\x0D]+", text or "")

    def normalize_line(line):
        return re.sub("[0-9]+", "0", " ".join(split_words(line)).lower())

    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        for line in filter(split_words, (text or "").split("\n")):
            texts_by_host[host].add(text)
            texts_by_host_line[host, normalize_line(line)].add(text)
    for doc_id, text, host in rows:
        words, lines = split_words(text), (text or "").split("\n")
        nonblank_lines = list(filter(split_words, lines))
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_positions = {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
        threshold = max(5, 0.005 * len(texts_by_host[host]))
        removed_lines = [
            line
            for line in nonblank_lines
            if len(texts_by_host_line[host, normalize_line(line)]) > threshold
        ]
        n_removed_words = sum(len(split_words(line)) for line in removed_lines)
        base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
        yield {
            "doc_id": doc_id,
            "text": text
            and "\n".join(line for line in lines if line not in removed_lines),
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
            "n_dup_lines": len(nonblank_lines) - len(set(nonblank_lines)),
            "n_repeat_words": len(repeated_positions),
            "base_failed": base_failed,
            "n_removed_lines": len(removed_lines),
            "n_removed_words": n_removed_words,
            "kept": not base_failed and 2 * n_removed_words <= len(words),
        }


def test_quality_results_and_cleaned_texts_match_reference(spark, small):
    rng = random.Random(2)
    shared_lines = [
        "",
        " ",
        "Page 1",
        "PAGE  22",
        *(make_random_text(seed, 3 * seed) for seed in range(1, 20)),
    ]
    rows = [(row["doc_id"], row["text"], row["source"]) for row in load_rows(small)]
    for i in range(120):
        lines = [
            make_random_text(100 + i, rng.randrange(90), 30),
            *rng.choices(shared_lines, k=4),
        ]
        rows.append((-i, "\n".join(rng.sample(lines, 5)), rng.choice(["a", "b", None])))
    rows += [(None, text, None) for text in EDGE_CASE_TEXTS] + rows[-3:]
    expected = list(reference_quality_checks(rows))
    assert len({(row["kept"], row["n_removed_lines"] > 0) for row in expected}) == 4
    result = quality.evaluate_quality(make_df(spark, rows, SCHEMA)).select(*expected[0])
    assert_rows(result, [row.values() for row in expected])


def test_job_matches_reference_sql_without_python_udfs(spark, medium):
    result = jobs.quality_verdicts(spark, medium)
    assert not re.search("Python|Arrow", get_physical_plan(result))
    assert_rows(
        result,
        connect_duckdb(medium).sql(jobs.reference_sql("quality_verdicts")).fetchall(),
    )


def test_metrics_match_hand_computed_values(spark):
    cases = {
        "a b c d a b c": (7, 7, 0, 0, 6),
        "x x x x": (4, 4, 0, 0, 4),
        "x x x": (3, 3, 0, 0, 0),
        "é😀 <b>\n \n \né😀 <b>\né😀  <b>": (6, 15, 6, 1, 6),
        "a b " * 50_000 + "end": (100_001, 100_003, 0, 0, 100_000),
        # Enough distinct trigrams to cause hash collisions.
        " ".join(map(str, range(100_000, 400_000))): (300_000, 1_800_000, 0, 0, 0),
        None: (0, 0, 0, 0, 0),
    }
    result = quality.evaluate_quality(
        make_df(spark, [(i, text, "s") for i, text in enumerate(cases)], SCHEMA)
    )
    metric_cols = "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    assert [
        row[1:] for row in collect_sorted(result.select("doc_id", *metric_cols))
    ] == list(cases.values())


@pytest.mark.parametrize("broadcast_rows", [sizing.BROADCAST_ROWS, -1])
def test_removes_boilerplate_lines_per_host(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", broadcast_rows)
    menu = make_random_text(100, 40)
    article = make_random_text(101, 60)
    rows = [
        (i, f"{menu}\n{make_random_text(i, 60)}\n\n  PAGE {i * 7}", None)
        for i in range(5)
    ]
    rows += [(5, f"{menu}\n{make_random_text(5, 20)}\npage  1", None)] * 2
    rows += [(6, f"{menu}\n{make_random_text(6, 20)}", "elsewhere")]
    rows += [(10 + i, article, "mirror") for i in range(20)]
    rows += [(None, text, "odd") for text in EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        make_df(spark, rows, SCHEMA), "key removal record page line n_words kept"
    )
    result = quality.evaluate_quality(docs).select(
        "doc_id", "text", "n_removed_words", "kept", "key"
    )

    expected = [(i, f"{make_random_text(i, 60)}\n", 42, True) for i in range(5)]
    expected += [(5, make_random_text(5, 20), 42, False)] * 2
    expected += [(doc_id, text, 0, host != "odd") for doc_id, text, host in rows[7:]]
    assert_rows(result, [(*row, "decoy") for row in expected])


def test_removes_line_only_above_both_thresholds(spark):
    rows = [
        (i, make_random_text(i, 9) + "\nmenu" * (i < 6) + "\nlogin" * (i < 11), "s")
        for i in range(20)
    ]
    result = quality.evaluate_quality(
        make_df(spark, rows, SCHEMA), quality.QualityLimits(max_line_share=0.5)
    )
    assert collect_sorted(result)[0].text == make_random_text(0, 9) + "\nmenu"


def test_empty_input_returns_no_rows(spark):
    assert quality.evaluate_quality(make_df(spark, [], SCHEMA)).collect() == []
