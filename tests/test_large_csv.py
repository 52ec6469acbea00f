"""Test that CSV shuffle volume and task size stay bounded as tables grow. Data is synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import collect_sorted_rows
from tests.workload import measured
from tillhouse.contracts import LINE_NO
from tillhouse.sources import exports
from tillhouse.sources.exports import CsvExport
from tillhouse.sources.formats import CSV, overwrite_tables


@pytest.mark.parametrize("split_bytes", [10_000, exports.SPLIT_BYTES])
def test_multiline_records_are_reassembled_without_shuffling_lines(
    spark, configure, monkeypatch, tmp_path, split_bytes
):
    monkeypatch.setattr(exports, "SPLIT_BYTES", split_bytes)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    notes = [f'say "hi",\r\n\n{i}' for i in range(3000)]
    notes[1000] = "no quote for several splits\n" * 1500
    escaped_notes = [note.replace('"', '""') for note in notes]
    text = "id,note\n" + "".join(
        f'{i},"{note}"\n' for i, note in enumerate(escaped_notes)
    )
    (tmp_path / "notes.csv").write_bytes(text.encode())

    with measured(spark) as metrics:
        df = CsvExport.open(spark, str(tmp_path / "notes.csv")).read()
        rows = collect_sorted_rows(df.select(LINE_NO, "id", "note"))

    assert [row[1:] for row in rows] == [(str(i), note) for i, note in enumerate(notes)]
    assert metrics.shuffled_rows < len(notes) / 10


def test_single_partition_csv_output_is_read_in_parallel_and_preserves_order(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "100k"})
    df = spark.range(250_000, numPartitions=1)
    stored_df = overwrite_tables({"numbers": df}, str(tmp_path), CSV)["numbers"]
    partition_counts_df = (
        stored_df.groupBy(spark_partition_id()).count().select("count")
    )
    assert collect_sorted_rows(partition_counts_df) == [
        (50_000,),
        (100_000,),
        (100_000,),
    ]
    arrow_table = CsvExport.open(spark, str(tmp_path / "numbers.csv")).read().toArrow()
    assert arrow_table.sort_by(LINE_NO)["id"].to_pylist() == list(
        map(str, range(250_000))
    )
