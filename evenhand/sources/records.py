"""Split a large CSV file into records in parallel, even when quoted fields contain line breaks.

A task that starts mid-file cannot know whether it is inside quotes. Each line is therefore scanned
from both initial states, giving a *state transition*: whether the line ends inside quotes when it
starts ``outside`` them, and when it starts ``inside``. Transitions are composed within each split,
and the per-split results are composed across each file to find every split's actual start state.
This is the two-pass method of Ge et al. (2019), except that quotes are not simply counted: a quote
inside an unquoted field is a literal character.

Lines are shuffled once, by split. Only the lines of multiline records are shuffled again.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.functions.expressions import named_exprs
from evenhand.operators.sizing import lookup_join
from evenhand.sources.storage import scratch_table

# An unclosed quote would turn the rest of a file into one record held in a single task's memory.
MAX_RECORD_BYTES = 2**27

SPLIT_WINDOW = "PARTITION BY file, start ORDER BY place"
FILE_WINDOW = "PARTITION BY file ORDER BY start"
CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"

# Maps each initial state to a SQL boolean for whether a quote is open.
INITIAL_QUOTE_STATES = {"outside": "false", "inside": "true"}


def assemble_multiline_records(
    text_df: DataFrame, separator: str = ",", line_ending: str = "\n"
) -> DataFrame:
    """Return ``(file, record_no, record)`` for each non-empty record, numbered from 1 per file.

    ``text_df`` must be an untransformed text scan, split on the last character of ``line_ending``.
    Line breaks inside quotes are preserved. Raises ``ValueError`` with the file and record number
    if a multiline record exceeds :data:`MAX_RECORD_BYTES`.
    """
    strip_cr_sql = r"regexp_replace({}, r'\r\z', '')" if line_ending == "\r\n" else "{}"
    lines_df = scratch_table(
        _scan_quote_states(
            text_df, separator, blank=f"{strip_cr_sql.format('value')} = ''"
        )
    )
    numbered_df = lookup_join(
        lines_df, _get_split_start_states(lines_df), ["file", "start"]
    ).select(
        *"file start place value".split(),
        *named_exprs(
            record_no="n_ahead + if(opens_inside, n_inside, n_outside)",
            broken="if(opens_inside, inside OR from_inside, outside OR from_outside)",
        ),
    )
    single_line_df = numbered_df.filter("NOT broken").select(
        "file", "record_no", "value"
    )
    records_df = single_line_df.union(
        _reassemble_records(numbered_df.filter("broken"), line_ending[-1])
    )
    records_df = records_df.select(
        "file", "record_no", *named_exprs(record=strip_cr_sql.format("value"))
    )
    return records_df.filter("record != ''")


def _scan_quote_states(text_df: DataFrame, separator: str, blank: str) -> DataFrame:
    """Add each line's cumulative transition and record count within its split, per initial state."""
    sep_pattern = rf"\x{{{ord(separator):x}}}"
    quoted_content = '(?:[^"]++|"")*+'
    open_quote_pattern = rf'\A(?:(?:"{quoted_content}"|(?!"))[^{sep_pattern}]*+{sep_pattern})*+"{quoted_content}\z'
    lines_df = text_df.select(
        "value",
        *named_exprs(
            file="_metadata.file_path",
            start="_metadata.file_block_start",
            place="monotonically_increasing_id()",
            outside=f"""contains(value, '"') AND value RLIKE r'{open_quote_pattern}'""",
            inside=f"""NOT contains(value, '"') OR concat('"', value) RLIKE r'{open_quote_pattern}'""",
        ),
    )
    record_counts = {
        f"n_{state}": f"count_if(NOT (from_{state} OR {blank})) OVER ({SPLIT_WINDOW} {CUMULATIVE_FRAME})"
        for state in INITIAL_QUOTE_STATES
    }
    return _compose_state_transitions(lines_df, SPLIT_WINDOW).select(
        "*", *named_exprs(**record_counts)
    )


def _compose_state_transitions(transitions_df: DataFrame, window: str) -> DataFrame:
    """Compose transitions cumulatively, and add ``from_*`` columns with the previous row's result.

    A transition preserves, toggles or sets the quote state. The current state is therefore the last
    one set (or the initial state if none was), inverted once for each subsequent toggle.
    """
    toggle_parity = (
        f"count_if(outside AND NOT inside) OVER ({window} {CUMULATIVE_FRAME}) % 2 = 1"
    )
    last_set = f"last(if(outside = inside, inside != flipped, NULL), true) OVER ({window} {CUMULATIVE_FRAME})"
    end_states = {
        state: f"coalesce(last_set, {initial}) != flipped"
        for state, initial in INITIAL_QUOTE_STATES.items()
    }
    start_states = {
        f"from_{state}": f"lag({state}, 1, {initial}) OVER ({window})"
        for state, initial in INITIAL_QUOTE_STATES.items()
    }
    for exprs in (
        {"flipped": toggle_parity},
        {"last_set": last_set},
        end_states,
        start_states,
    ):
        transitions_df = transitions_df.withColumns(
            {name: F.expr(sql) for name, sql in exprs.items()}
        )
    return transitions_df.drop("flipped", "last_set")


def _get_split_start_states(lines_df: DataFrame) -> DataFrame:
    """Return ``(file, start, opens_inside, n_ahead)`` for each split.

    ``n_ahead`` is the number of records that start before the split.
    """
    agg_exprs = {
        name: f"max_by({name}, place)"
        for state in INITIAL_QUOTE_STATES
        for name in (state, f"n_{state}")
    }
    splits_df = _compose_state_transitions(
        lines_df.groupBy("file", "start").agg(*named_exprs(**agg_exprs)), FILE_WINDOW
    )
    record_count = "if(from_outside, n_inside, n_outside)"
    record_offset = (
        f"sum({record_count}) OVER ({FILE_WINDOW} {CUMULATIVE_FRAME}) - {record_count}"
    )
    return splits_df.select(
        "file",
        "start",
        *named_exprs(opens_inside="from_outside", n_ahead=record_offset),
    )


def _reassemble_records(lines_df: DataFrame, line_break: str) -> DataFrame:
    """Check record sizes, then concatenate each record's lines into ``(file, record_no, value)``."""
    grouped_lines = lines_df.groupBy("file", "record_no")
    sizes_df = grouped_lines.agg(*named_exprs(n_bytes="sum(octet_length(value) + 1)"))
    if oversized := sizes_df.filter(F.col("n_bytes") > MAX_RECORD_BYTES).first():
        raise ValueError(
            f"record {oversized.record_no} of {unquote(oversized.file)} has {oversized.n_bytes} bytes; "
            "a quote may never be closed"
        )
    sorted_lines = F.sort_array(F.collect_list(F.struct("start", "place", "value")))
    return grouped_lines.agg(
        F.array_join(sorted_lines["value"], line_break).alias("value")
    )
