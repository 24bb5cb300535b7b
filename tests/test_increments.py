import os

from pyspark.sql import functions as F

from linkrank.streaming.citations import add_counts, count_citations
from linkrank.streaming.increments import read_increments, write_increments


def batch_rows(spark, batch):
    """Three citations of a work that every batch cites, and one of its own."""
    return spark.createDataFrame([(7,)] * 3 + [(100 + batch,)], "dst long").withColumn("harvested_at", F.timestamp_seconds(F.lit(batch)))


def test_each_batch_counts_once_in_few_folders(spark, scratch):
    write = write_increments(scratch, count_citations, add_counts)
    for batch in range(12):
        write(batch_rows(spark, batch), batch)
        if batch in (4, 9):
            write(batch_rows(spark, batch), batch)  # replayed after a failure
        if batch in (4, 9, 11):
            rows = {r.dst: r.citations for r in read_increments(spark, scratch, add_counts).collect()}
            assert rows == {7: 3 * (batch + 1)} | {100 + b: 1 for b in range(batch + 1)}
    # The tenth batch took in the nine before it; the two after it wrote only their own rows.
    assert spark.read.parquet(f"{scratch}/batches=000000000-000000009").count() == 11
    assert spark.read.parquet(f"{scratch}/batches=000000011-000000011").count() == 2


def test_an_unfinished_batch_is_not_read(spark, scratch):
    write = write_increments(scratch, count_citations, add_counts)
    for batch in range(10):
        write(batch_rows(spark, batch), batch)
    os.remove(f"{scratch}/batches=000000000-000000009/_SUCCESS")
    assert {r.dst: r.citations for r in read_increments(spark, scratch, add_counts).collect()}[7] == 27
