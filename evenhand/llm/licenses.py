"""Detect licence names, notices and full texts, including partially reworded ones.

A single suffix automaton indexes the words of all templates. Each text is streamed through it once
to compute its matching statistics, which give its maximal matches with every template. Matches that
follow each other in both text and template are chained, and a chain that covers enough of its
template is reported. The automaton is broadcast, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm.batches import broadcast_with_code, map_texts
from evenhand.llm.expressions import text_or_empty, with_struct_fields
from evenhand.llm.suffix_automaton import SuffixAutomaton

# Lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
NORMALISATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())

# Minimum word count of a notice. A shorter template is treated as a licence name: it must match in
# full, and its score is proportional to its length.
NOTICE_WORDS = 10


class Template(NamedTuple):
    """A licence name, notice or full text to match against."""

    label: str
    wording: str


class Span(NamedTuple):
    """A word range in a text aligned to one in a template, with ``covered`` matching words."""

    start: int
    end: int
    template_start: int
    template_end: int
    covered: int


def builtin_templates() -> list[Template]:
    """Load the names, standard notices and full texts of common licences.

    In the names and notices file, a header such as ``[mit]`` starts a licence's section and each
    paragraph is a template. Full texts, as published by the licence steward, are stored in files
    named ``<label>_<version>.txt``.
    """
    content = files(__package__).joinpath("license_templates.txt").read_text("utf-8")
    _, *sections = re.split(r"^\[(\S+)\]$", content, flags=re.MULTILINE)
    templates = [
        Template(label, " ".join(paragraph.split()))
        for label, section in zip(sections[::2], sections[1::2])
        for paragraph in section.strip().split("\n\n")
    ]
    text_files = sorted(files(__package__).joinpath("license_texts").iterdir(), key=str)
    return templates + [
        Template(f.name.split("_")[0], f.read_text("utf-8")) for f in text_files
    ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    text_col: str = "text",
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Add ``n_words``, ``spans``, ``labels``, and the best span's ``score`` and ``best_label``.

    A span is ``(label, template, score, start, end, template_start, template_end, covered)``, with
    zero-based, end-exclusive word offsets; ``template`` is an index into ``templates``. A notice's
    score is the fraction of its words that are covered. When notices mostly overlap, only the best
    fit is reported, whereas every mention of a name is reported. A full licence text is treated as
    a long notice. ``labels`` are distinct and sorted, and exclude names nested inside a longer
    span, since licences refer to each other.

    Each row is scanned independently and in full, so duplicate rows are preserved and empty input
    gives empty output. A null or empty text has no words, no spans, no best label and a score of 0.
    Existing columns with the five output names are replaced, and others pass through.

    Args:
        min_match: Minimum number of consecutive matching words that count toward a notice.
        max_gap: Maximum number of text or template words that a chain may skip in one gap.
        min_coverage: Minimum fraction of a notice that a chain must cover.
    """
    templates = builtin_templates() if templates is None else templates
    scanner = Scanner(templates, min_match, max_gap, min_coverage)
    broadcast = broadcast_with_code(docs.sparkSession, scanner)
    span_fields = ", ".join(f"{field}: long" for field in Span._fields)
    span_type = f"struct<label: string, template: int, score: double, {span_fields}>"
    schema = f"n_words long, spans array<{span_type}>, labels array<string>"
    result = map_texts(
        text_or_empty(text_col), lambda text: broadcast.value.scan(text), schema
    )
    best_span = F.array_max(
        F.transform("spans", lambda s: F.struct(s.score, s.covered, s.label))
    )
    return with_struct_fields(docs, result).withColumns(
        {
            "score": F.coalesce(best_span.score, F.lit(0.0)),
            "best_label": best_span.label,
        }
    )


def license_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(NORMALISATION_TABLE).split()


class Scanner:
    """Matches licence templates against one text at a time."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        self._labels = [template.label for template in templates]
        self._words = [
            license_words(template.wording.encode()) for template in templates
        ]
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._needed = [
            len(words) if len(words) < NOTICE_WORDS else max(min_match, 1)
            for words in self._words
        ]
        self._automaton = SuffixAutomaton(self._words)
        self._places = self._places_by_state()

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[str]]:
        """Return the word count, the spans in text order, and the labels of the outermost spans."""
        words = license_words(text)
        names, notices = [], []
        for template, matches in self._maximal_matches(words).items():
            size = len(self._words[template])
            if size < NOTICE_WORDS:
                names += [(match, template) for match in matches]
            else:
                chains = self._chains(matches)
                notices += [
                    (c, template)
                    for c in chains
                    if c.covered >= self._min_coverage * size
                ]
        spans, labels, max_end = [], set(), 0
        detections = names + self._best_fits(notices)
        for span, template in sorted(
            detections, key=lambda pair: (pair[0].start, -pair[0].end)
        ):
            spans.append(
                (self._labels[template], template, self._score(span, template), *span)
            )
            if span.end > max_end:
                labels.add(self._labels[template])
                max_end = span.end
        return len(words), spans, sorted(labels)

    def _score(self, span: Span, template: int) -> float:
        return span.covered / max(len(self._words[template]), NOTICE_WORDS)

    def _places_by_state(self) -> list[dict[tuple[int, int], int]]:
        """For each state, map ``(template, end)`` to the length in words of their common suffix."""
        automaton = self._automaton
        end_positions = defaultdict(list)
        for template, words in enumerate(self._words):
            for end, _, state in automaton.matching_statistics(words):
                for suffix in automaton.suffix_states(state, self._needed[template]):
                    end_positions[suffix].append((template, end))
        lengths_by_state = [{} for _ in automaton.depths]
        for state, suffix_lengths in enumerate(lengths_by_state):
            for suffix in automaton.suffix_states(state, 1):
                for end_position in end_positions[suffix]:
                    suffix_lengths.setdefault(end_position, automaton.depths[suffix])
        return lengths_by_state

    def _maximal_matches(self, words: list[bytes]) -> dict[int, list[Span]]:
        """Return each template's matches that meet the minimum length and cannot be extended."""
        matches = defaultdict(list)
        for end, max_length, state in self._automaton.matching_statistics(words):
            for (template, stop), suffix_length in self._places[state].items():
                length = min(max_length, suffix_length)
                next_word = self._words[template][stop : stop + 1]
                can_extend = next_word and next_word == words[end : end + 1]
                if length >= self._needed[template] and not can_extend:
                    matches[template].append(
                        Span(end - length, end, stop - length, stop, length)
                    )
        return matches

    def _chains(self, matches: list[Span]) -> Iterator[Span]:
        """Chain matches greedily: extend the best compatible active chain, or start a new one."""
        chains, max_end = [], 0
        for match in sorted(matches, key=lambda span: (span.start, -span.end)):
            if match.end < max_end:
                continue
            max_end = match.end
            yield from (
                chain for chain in chains if match.start - chain.end > self._max_gap
            )
            chains = [
                chain for chain in chains if match.start - chain.end <= self._max_gap
            ]
            candidates = [
                chain
                for chain in chains
                if chain.end < match.end
                and chain.template_end < match.template_end
                and match.template_start - chain.template_end <= self._max_gap
            ]
            if candidates:
                best_chain = max(
                    candidates, key=lambda chain: _extend_chain(chain, match).covered
                )
                chains[chains.index(best_chain)] = _extend_chain(best_chain, match)
            else:
                chains.append(match)
        yield from chains

    def _best_fits(self, notices: list[tuple[Span, int]]) -> list[tuple[Span, int]]:
        """Deduplicate notices that mostly overlap, since related licences share most of their text.

        The best fit is kept, measured as covered minus missed template words.
        """

        def score_fit(notice: tuple[Span, int]) -> int:
            span, template = notice
            return 2 * span.covered - len(self._words[template])

        best_notices = []
        for notice in sorted(notices):
            if best_notices and _mostly_overlap(best_notices[-1][0], notice[0]):
                best_notices[-1] = max(best_notices[-1], notice, key=score_fit)
            else:
                best_notices.append(notice)
        return best_notices


def _extend_chain(chain: Span, match: Span) -> Span:
    gain = min(
        match.covered, match.end - chain.end, match.template_end - chain.template_end
    )
    covered = chain.covered + gain
    if covered <= match.covered:
        return match
    return chain._replace(
        end=match.end, template_end=match.template_end, covered=covered
    )


def _mostly_overlap(first: Span, second: Span) -> bool:
    overlap = min(first.end, second.end) - max(first.start, second.start)
    return 2 * overlap > min(first.end - first.start, second.end - second.start)
