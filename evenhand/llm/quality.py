"""Quality rules, with built-in functions only.

A document fails on its own if it is too short or mostly repeats itself. Across documents, lines
that many pages of one host share are boilerplate: they are removed, and a document that was mostly
made of them is rejected as depleted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions.expressions import unique_column_name
from evenhand.llm.expressions import (
    WORD_PATTERN,
    quoted_col,
    let,
    row_key,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from evenhand.operators.sizing import broadcast_if_small, lookup_join
from evenhand.sources.storage import scratch_table

SYMBOL = "[#*$%&|<>]"

# A word counts as repeated when it lies in a run of this many words that the text has twice.
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityLimits:
    """The thresholds of the rules.

    Attributes:
        min_words: A shorter document fails.
        max_repeat_pct: A document fails if a larger percentage of its words are repeated.
        max_line_documents, max_line_share: A line is boilerplate once it is above both limits: in
            more than this number, and more than this share, of its host's documents.
        max_removed_pct: A document is depleted if it loses a larger percentage of its words.
    """

    min_words: int = 50
    max_repeat_pct: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.005
    max_removed_pct: int = 50


def evaluate_quality(
    docs: DataFrame,
    limits: QualityLimits = QualityLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Returns every row with its boilerplate lines removed, its measures and its verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and
    ``base_failed``, all of the text as it came; then ``n_removed_lines``, ``n_removed_words``,
    ``depleted`` and ``kept``. Columns of these names are replaced, and others pass through.

    Lines are compared in lower case, with numbers and spacing evened out; blank lines always stay.
    Rows with the same text count as one document, so that a much-copied article is left for
    deduplication rather than lost altogether. A null host is a host of its own. A null text stays
    null, has no words and fails. Null ids are allowed, and repeated rows get the same verdict. An
    empty table stays empty.
    """
    key = unique_column_name("key", docs)
    removal = unique_column_name("removal", docs)
    page = row_key(id_col, text_col).withField("host", F.xxhash64(quoted_col(host_col)))
    keyed = docs.withColumn(key, page)
    pages = keyed.select(
        F.col(key).alias("page"), text_or_empty(text_col).alias("text")
    )
    removals = scratch_table(_find_boilerplate(pages, limits)).toDF(key, removal)
    n_removals = removals.select(F.explode(F.col(removal).line_numbers)).count()
    measured = with_struct_fields(keyed, _quality_metrics(text_or_empty(text_col)))
    joined = measured.join(broadcast_if_small(removals, n_removals), key, "left")

    n_words = F.col("n_words")
    line_numbers = F.col(removal).line_numbers
    lost_words = F.coalesce(F.col(removal).n_words, F.lit(0))
    repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_pct * n_words
    base_failed = (n_words < limits.min_words) | repetitive
    depleted = 100 * lost_words > limits.max_removed_pct * n_words
    verdict = {
        text_col: _without_lines(quoted_col(text_col), line_numbers),
        "base_failed": base_failed,
        "n_removed_lines": F.coalesce(F.array_size(line_numbers), F.lit(0)).cast(
            "long"
        ),
        "n_removed_words": lost_words,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    return joined.withColumns(verdict).drop(key, removal)


def _find_boilerplate(pages: DataFrame, limits: QualityLimits) -> DataFrame:
    """For each page that has boilerplate, the numbers of those lines and their words in all.

    Only hashes of lines are stored and shuffled, and each count is merged before its shuffle.
    """
    numbered = pages.select(
        "page", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    lines = with_struct_fields(numbered, let(split_words(F.col("text")), _line_summary))
    lines = scratch_table(lines.drop("text").filter("n_words > 0"))
    lines = lines.withColumn("host", F.col("page.host"))

    documents = F.count_distinct("page.content")
    hosts = lines.groupBy("host").agg(documents.alias("on_host"))
    counts = lines.groupBy("host", "line").agg(documents.alias("with_line"))
    frequent = lookup_join(
        counts.filter(F.col("with_line") > limits.max_line_documents),
        hosts.filter(F.col("on_host") > limits.max_line_documents),
        ["host"],
    ).filter(F.col("with_line") > limits.max_line_share * F.col("on_host"))

    hits = lookup_join(
        lines, frequent.select("host", "line"), ["host", "line"], "left_semi"
    )
    found = hits.groupBy("page").agg(
        F.collect_set(F.struct("number", "n_words")).alias("lines")
    )
    n_words = F.aggregate(
        "lines.n_words", F.lit(0).cast("long"), lambda total, n: total + n
    )
    removal = F.struct(
        F.col("lines.number").alias("line_numbers"), n_words.alias("n_words")
    )
    return found.select("page", removal.alias("removal"))


def _line_summary(line_words: Column) -> Column:
    normalised = F.regexp_replace(F.lower(F.array_join(line_words, " ")), "[0-9]+", "0")
    return F.struct(
        F.xxhash64(normalised).alias("line"), F.size(line_words).alias("n_words")
    )


def _without_lines(text: Column, line_numbers: Column) -> Column:
    def rejoin(lines: Column) -> Column:
        staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers)
        return F.array_join(F.transform(staying, lambda number: lines[number]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), rejoin)
    )


def _quality_metrics(text: Column) -> Column:
    def measure(all_words: Column) -> Column:
        worded_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        counts = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.array_join(all_words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": let(worded_lines, _duplicate_count),
            "n_repeat_words": _repeated_words(all_words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), measure)


def _duplicate_count(values: Column) -> Column:
    """How many elements equal an earlier one."""
    return F.size(values) - F.size(F.array_distinct(values))


def _repeated_words(all_words: Column) -> Column:
    """Sorting puts equal windows side by side, so a long text needs no search for each window.

    Numbers sort far faster than text. So windows are first sorted as a hash above their place, and
    only those that share a hash are spelled out and sorted again.
    """

    def window(at: Column) -> list[Column]:
        return [all_words[at + shift] for shift in range(REPEAT_WINDOW)]

    def spelled(key: Column) -> Column:
        at = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(F.concat_ws(" ", *window(at)).alias("text"), at.alias("at"))

    firsts = F.slice(
        all_words, 1, F.greatest(F.size(all_words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    keys = F.transform(
        firsts, lambda _, at: F.shiftleft(F.hash(*window(at)).cast("long"), 32) + at
    )
    suspects = F.transform(
        _filter_duplicated(keys, lambda key: F.shiftright(key, 32)), spelled
    )
    repeats = _filter_duplicated(suspects, lambda suspect: suspect.text)
    places = F.transform(
        repeats, lambda item: F.sequence(item.at, item.at + REPEAT_WINDOW - 1)
    )
    return F.size(F.array_distinct(F.flatten(places)))


def _filter_duplicated(
    items: Column, leading_part: Callable[[Column], Column]
) -> Column:
    """The items that agree with another in the part by which they sort first."""

    def beside_a_twin(ordered: Column) -> Column:
        def twin(item: Column, place: Column) -> Column:
            return leading_part(item) == leading_part(F.get(ordered, place))

        return F.filter(ordered, lambda item, i: twin(item, i - 1) | twin(item, i + 1))

    return let(F.sort_array(items), beside_a_twin)
