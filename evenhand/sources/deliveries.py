"""Incremental, exactly-once ingestion of a table's files into a batch job.

The new files discovered by a run form one delivery. The file list is checkpointed before any row
is processed, so a restarted run sees the same rows under the same name, even if more files arrive.

A file is identified by its path relative to the table and its content digest. Moved, copied or
resent data is therefore deduplicated, while different files with the same name in a separate data
directory are still ingested.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.sources.digests import compute_file_digests
from evenhand.sources.files import relative_file_path
from evenhand.sources.storage import Folder, literal_path
from evenhand.sources.tables import read_table, list_table_files, table_path


class Delivery(NamedTuple):
    """A batch of rows ingested together. A given name must always identify the same rows."""

    name: str
    rows: DataFrame


def deliveries(
    spark: SparkSession,
    data_dir: str,
    table: str,
    ledger: str,
    needs: Sequence[str] = (),
) -> Iterator[Delivery]:
    """Yields a table's unfinished deliveries, as tracked in the checkpoint directory ``ledger``.

    A delivery is marked finished when the caller requests the next one. Its files may then be
    deleted, and are not reread while their path, size and modification time are unchanged. Raises
    ``ValueError`` if a recorded file's content has changed, since its rows could be neither skipped
    nor appended safely. A file missing a required column from ``needs`` is rejected before it is
    checkpointed, so it can still be corrected.
    """
    folder = Folder(spark, f"{ledger}/deliveries/{table}")
    manifests = {
        n: json.loads(folder.read_marker(n)) for n in folder.names() if n.isdigit()
    }
    known_stamps = {
        file: stamp
        for manifest in manifests.values()
        for file, stamp, _ in manifest["met"]
    }
    known_ids = {
        file: file_id
        for manifest in manifests.values()
        for file, _, file_id in manifest["met"]
    }

    current_stamps = dict(
        list_table_files(spark, data_dir, table).select("file", "stamp").collect()
    )
    files_to_hash = [
        file
        for file, stamp in current_stamps.items()
        if known_stamps.get(file) != stamp
    ]
    scanned_ids = _compute_file_identities(
        spark, table_path(data_dir, table), files_to_hash
    )
    if changed := [
        file
        for file, file_id in scanned_ids.items()
        if known_ids.get(file, file_id) != file_id
    ]:
        raise ValueError(
            f"{changed[0]} has changed since it was delivered; add new files instead"
        )
    new_ids = sorted(set(scanned_ids.values()) - set(known_ids.values()))
    known_ids |= scanned_ids
    paths_by_id = {known_ids[file]: file for file in (*known_ids, *current_stamps)}

    def read_files(file_ids: Sequence[str]) -> DataFrame:
        return read_table(
            spark,
            data_dir,
            table,
            [paths_by_id[file_id] for file_id in file_ids],
            needs,
        )

    validated_dfs = {}
    if scanned_ids or not manifests:
        name = f"{len(manifests) + 1:010d}"
        validated_dfs[name] = read_files(new_ids)
        manifests[name] = {
            "new": new_ids,
            "met": [
                (file, current_stamps[file], scanned_ids[file]) for file in scanned_ids
            ],
        }
        folder.write_marker(name, json.dumps(manifests[name]))
    for index, (name, manifest) in enumerate(manifests.items()):
        # Yield the first delivery even if it is empty, so the job has an input to build results from.
        if (manifest["new"] or index == 0) and not folder.has(f"{name}.finished"):
            yield Delivery(
                name,
                (
                    validated_dfs[name]
                    if name in validated_dfs
                    else read_files(manifest["new"])
                ),
            )
            folder.write_marker(f"{name}.finished")


def _compute_file_identities(
    spark: SparkSession, table: str, files: Sequence[str]
) -> dict[str, str]:
    if not files:
        return {}
    file_id_col = F.concat_ws(" ", "digest", relative_file_path(spark, table))
    digests_df = compute_file_digests(spark, list(map(literal_path, files)))
    return dict(digests_df.select("file", file_id_col).collect())
