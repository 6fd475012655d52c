"""Streaming ingestion fails on a file with a missing column and resumes once the file is fixed."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from evenhand.plans import monitoring
from evenhand.sources.guards import with_sentinel_defaults, raise_on_sentinels
from evenhand.sources.tables import stream_table
from evenhand.streaming.ingest import ingest_exports
from evenhand.streaming.live import Sink
from tests.compare import assert_rows
from tests.samples import HEADER, record


def add_file_atomically(folder, file_id, without=()):
    """Simulate an atomic upload by staging under an underscore prefix, which streams ignore."""
    row = {"file_id": [file_id], "agency_id": [1], "content": [f"{HEADER}\n{record()}"]}
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(row).drop_columns(list(without)), folder / "_upload")
    (folder / "_upload").replace(folder / f"day {file_id}.parquet")


@pytest.mark.parametrize("column", monitoring.EXPORT_COLUMNS)
def test_ingest_fails_on_missing_column_and_resumes_after_fix(spark, tmp_path, column):
    data_dir = str(tmp_path / "data")
    output = str(tmp_path / "output")
    source_dir = tmp_path / "data" / "export_files.parquet"
    add_file_atomically(source_dir, 1)
    exports = stream_table(
        spark, data_dir, "export_files", guards=monitoring.EXPORT_COLUMNS
    )
    stream = ingest_exports(
        exports, "agency_id", Sink(output, every="100 milliseconds")
    )
    try:
        stream.query.processAllAvailable()
        add_file_atomically(source_dir, 2, without=[column])
        with pytest.raises(
            StreamingQueryException, match=f"day 2.parquet lacks [a-z ]*: {column}"
        ):
            stream.query.awaitTermination(60)
    finally:
        stream.query.stop()
    assert_rows(stream.read(), [(1, 1, 0, 1, 0)])

    add_file_atomically(source_dir, 2)
    assert_rows(
        monitoring.stream_csv_ingest(spark, data_dir, output), [(1, 2, 0, 2, 0)]
    )


@pytest.mark.parametrize("vectorised", ["true", "false"])
def test_guard_allows_stored_nulls_and_rejects_missing_column(
    spark, tmp_path, settings, vectorised
):
    settings("spark.sql.parquet.enableVectorizedReader", vectorised)
    pq.write_table(
        pa.table({"id": [1, None], "note": [None, ""]}), tmp_path / "a.parquet"
    )
    schema = with_sentinel_defaults(
        StructType.fromDDL("id bigint, note string, more string"), ["id", "more"]
    )
    df = raise_on_sentinels(spark.read.schema(schema).parquet(str(tmp_path)))
    assert_rows(df.drop("more"), [(1, None), (None, "")])
    with pytest.raises(Exception, match="a.parquet lacks required columns: more"):
        df.filter("more IS NOT NULL").count()


def test_guard_rejects_type_without_sentinel_value():
    with pytest.raises(ValueError, match="erased cannot be guarded"):
        with_sentinel_defaults(StructType().add("erased", "boolean"), ["erased"])
