import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenhand.llm import jobs, licenses
from evenhand.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    make_random_text,
    load_rows,
    with_conflicting_columns,
)

LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
TEMPLATES = licenses.builtin_templates()
NOTICES = {label: text for label, text in TEMPLATES if 25 < len(text.split()) < 500}
FULL_TEXT_TEMPLATES = [
    template for template in TEMPLATES if len(template.wording.split()) >= 500
]
SCANNER = licenses.Scanner(TEMPLATES, 4, 20, 0.6)


def reference_mentions(text):
    lowered = (text or "").encode().lower().decode()
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    hits = [
        (start, label)
        for name, label in LICENSE_NAMES.items()
        for start in range(len(words))
        if words[start : start + len(name.split())] == name.split()
    ]
    starts = [start for start, _ in hits]
    labels = ",".join(sorted({label for _, label in hits}))
    return (
        len(words),
        len(hits),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_notices(text):
    spans = SCANNER.scan(text.encode())[1]
    return [
        (span[0], span[2], span[3])
        for span in spans
        if span[-1] >= licenses.NOTICE_WORDS
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_matching_statistics_match_brute_force_search(sequences, text):
    actual = {
        end: length
        for end, length, _ in SuffixAutomaton(sequences).matching_statistics(text)
    }
    for end in range(1, len(text) + 1):
        longest = max(
            n for n in range(end + 1) if text[end - n : end] in "|".join(sequences)
        )
        assert actual.get(end, 0) == longest


def test_job_finds_all_mentions_in_sample_and_edge_case_rows(spark, small, tmp_path):
    texts = (
        [row["text"] for row in load_rows(small)]
        + EDGE_CASE_TEXTS
        + list(NOTICES.values())
    )
    texts += ["MIT_License mit-license", "émit license, mit licensed"]
    texts += [
        "Lesser General Public\nLicense",
        *(text for _, text in FULL_TEXT_TEMPLATES),
    ]
    texts += [make_random_text(1, 100_000) + " apache license", "mit license " * 20_000]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for row, text in zip(
        collect_sorted(jobs.license_mentions(spark, str(tmp_path))), texts, strict=True
    ):
        assert row[1:6] == reference_mentions(text)
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) == bool(
            row.spans
        )


@pytest.mark.parametrize("label", NOTICES)
def test_notice_in_comment_is_distinguished_from_similar_licenses(label):
    commented = NOTICES[label].upper().replace(", ", ",\n * ")
    assert find_notices(
        f"{make_random_text(1, 30)} {commented} {make_random_text(2, 30)}"
    ) == [(label, 1.0, 30)]


def test_full_license_text_gets_only_its_own_label_even_when_edited(spark):
    def perturb_text(license_text):
        words = license_text.split()
        words[37::50] = ["changed"] * len(words[37::50])
        return f"{make_random_text(1, 30)} {' '.join(words)} {make_random_text(2, 30)}"

    texts = [
        variant
        for _, text in FULL_TEXT_TEMPLATES
        for variant in (text, perturb_text(text))
    ]
    rows = collect_sorted(licenses.scan_licenses(make_documents(spark, texts)))
    assert {"apache", "artistic", "cc0", "gpl", "lgpl", "mpl"} <= {
        t.label for t in FULL_TEXT_TEMPLATES
    }
    for (label, _), exact, fuzzy in zip(
        FULL_TEXT_TEMPLATES, rows[::2], rows[1::2], strict=True
    ):
        assert (exact.labels, exact.best_label, exact.score) == ([label], label, 1)
        assert (fuzzy.labels, fuzzy.best_label, fuzzy.spans[0].start) == (
            [label],
            label,
            30,
        )
        assert 0.9 < fuzzy.score < 1


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.booleans(), min_size=12, max_size=40))
def test_match_chain_covers_all_unedited_runs_meeting_min_length(keep_mask):
    words = [f"w{i}" for i in range(len(keep_mask))]
    scanner = licenses.Scanner(
        [licenses.Template("own", " ".join(words))], 2, len(words), 0
    )
    text = " ".join(word if keep else "other" for word, keep in zip(words, keep_mask))
    runs = [run.span() for run in re.finditer(b"\1{2,}", bytes(keep_mask))]
    expected = (
        [(runs[0][0], runs[-1][1], sum(end - start for start, end in runs))]
        if runs
        else []
    )
    assert [
        (*span[3:5], span[-1]) for span in scanner.scan(text.encode())[1]
    ] == expected


def test_matches_are_chained_across_edits_but_not_out_of_order():
    words = NOTICES["mit"].split()
    edited = " ".join([*words[:20], "some new words", *words[20:50], *words[55:]])
    ((label, score, start),) = find_notices(edited)
    assert (label, start) == ("mit", 0) and 0.9 < score < 1
    assert find_notices(" ".join(words[60:] + words[30:60] + words[:30])) == []
    assert len(find_notices(" ".join(words * 3))) == 3


def test_scan_handles_custom_templates_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["by our House Rules."]), "record spans score"
    )
    (row,) = licenses.scan_licenses(
        docs, [licenses.Template("house", "house rules")]
    ).collect()
    assert (row.labels, row.spans[0].start, row.score, row.record) == (
        ["house"],
        2,
        0.2,
        "decoy",
    )


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan_licenses(make_documents(spark, [])).collect() == []
