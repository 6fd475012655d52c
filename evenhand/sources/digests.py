"""Compute file digests in parallel across input splits.

The bytes between line feeds are hashed, regardless of file format. As in Fletcher's checksum, the
hashes are summed twice: unweighted, and weighted by line number. The first sum detects changed
lines and the second detects reordered ones. Each split numbers its own lines, and its weighted sum
is then adjusted for the preceding lines, so a digest does not depend on how the file was split.

The digest detects accidental changes; it is not cryptographically secure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from evenhand.functions.expressions import named_exprs

# Sums are taken modulo this prime, so that the product of two of them fits in 64 bits.
PRIME = 2**31 - 1

# Two independent 31-bit parts of a line's hash.
HASH_PARTS = {"high": "shiftrightunsigned(hash, 33)", "low": f"(hash & {PRIME})"}


def compute_file_digests(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``(file, digest)`` per non-empty file under ``paths``. Shuffles one row per split."""
    preceding_lines = "sum(n_lines) OVER (PARTITION BY file ORDER BY start) - n_lines"
    splits_df = _compute_split_checksums(spark, paths).select(
        "*", *named_exprs(shift=f"pmod({preceding_lines} - first, {PRIME})")
    )
    sums_sql = ", ".join(
        f"sum({part}) % {PRIME}, sum(({part}_placed + shift * {part}) % {PRIME}) % {PRIME}"
        for part in HASH_PARTS
    )
    return splits_df.groupBy("file").agg(
        *named_exprs(digest=f"hex(xxhash64(max(n_bytes), {sums_sql}))")
    )


def _compute_split_checksums(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Compute both sums for each split, whose lines are numbered consecutively from ``first``."""
    lines_df = spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    ).select(
        *named_exprs(
            file="_metadata.file_path",
            n_bytes="_metadata.file_size",
            start="_metadata.file_block_start",
            place="monotonically_increasing_id()",
            hash="xxhash64(value)",
        )
    )
    agg_exprs = {
        "n_bytes": "max(n_bytes)",
        "n_lines": "count(*)",
        "first": "min(place)",
    }
    for part, part_sql in HASH_PARTS.items():
        agg_exprs[part] = f"sum({part_sql}) % {PRIME}"
        agg_exprs[f"{part}_placed"] = (
            f"sum(place % {PRIME} * {part_sql} % {PRIME}) % {PRIME}"
        )
    return lines_df.groupBy("file", "start").agg(*named_exprs(**agg_exprs))
