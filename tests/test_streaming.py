"""Tests for the streaming jobs with incremental and out-of-order input, restarts and crash recovery."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tabkiln.primitives.batches import local_table
from tabkiln.queries import scoring, streams
from tabkiln.queries.tables import INCOMING, SAMPLES, SCORES
from tabkiln.streaming.jobs import upsert_soft_votes
from tabkiln.streaming.streams import Destination, read_stream
from tabkiln.streaming.upsert import Upsert
from tests.support import Tables, assert_same_rows

JOBS = {
    streams.stream_preprocess: (INCOMING, streams.PREPROCESSED_STREAM_SQL),
    streams.stream_score: (SAMPLES, streams.BOOSTED_PREDICTIONS_SQL),
    streams.stream_time_series: (INCOMING, streams.DAILY_CHANNEL_AMOUNTS_SQL),
    streams.stream_confusion_matrix: (SCORES, scoring.CONFUSION_MATRICES_SQL),
    streams.stream_soft_vote: (SCORES, streams.SOFT_VOTES_SQL),
}


@pytest.mark.parametrize("job", JOBS)
def test_resumed_job_matches_batch_result(spark, odd, tmp_path, job):
    table_name, reference_sql = JOBS[job]
    tables = Tables(spark, tmp_path / "data")
    shutil.copytree(
        odd.folder,
        tables.folder,
        ignore=shutil.ignore_patterns(f"{table_name}.parquet"),
    )
    input_dir = tables.folder / f"{table_name}.parquet"
    rows = pq.read_table(odd.folder / f"{table_name}.parquet")
    input_dir.mkdir()
    pq.write_table(rows[len(rows) // 2 :], input_dir / "first.parquet")
    tables.run(job, output_dir=tmp_path / "job")

    # Delete the commit log to simulate a crash after the batch was written but before it was committed.
    for commit_file in (tmp_path / "job" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    pq.write_table(rows[: len(rows) // 2], input_dir / "second.parquet")
    assert_same_rows(
        tables.run(job, output_dir=tmp_path / "job"), odd.sql(reference_sql)
    )


def test_upsert_is_idempotent_when_batch_fails_after_write(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("part").agg(F.sum("n").alias("n"))

    class FailingUpsert(Upsert):
        def merge(self, batch_df, batch_id):
            super().merge(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("lost before the commit")

    input_dir = str(tmp_path / "inbox")
    destination = Destination.under(str(tmp_path))
    schema = "part int, n bigint"
    for keys in ([0, 1], [1, 2], [2, 3]):
        local_table(spark, zip(keys, [1, 1]), schema).coalesce(1).write.parquet(
            input_dir, "append"
        )
    stream = read_stream(spark, input_dir, schema, files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        FailingUpsert(
            stream, destination, sum_by_key, sum_by_key
        ).start().awaitTermination()
    resumed_upsert = Upsert(stream, destination, sum_by_key, sum_by_key)
    resumed_upsert.start().awaitTermination()
    assert dict(resumed_upsert.read().collect()) == {0: 1, 1: 2, 2: 2, 3: 1}


def count_stored_rows(directory):
    return sum(pq.read_metadata(path).num_rows for path in directory.rglob("*.parquet"))


def test_small_batches_write_incrementally_without_duplicates_on_restart(
    spark, small, tmp_path
):
    input_dir = tmp_path / "inbox"
    scores = small.read(SCORES).dropna()
    input_dir.mkdir()
    stream = read_stream(spark, str(input_dir), streams.STREAM_SCHEMAS[SCORES])
    expected_count = 0
    for batch_index, batch_pdf in enumerate(
        [scores[100:], scores[:50], scores[50:100]]
    ):
        batch_pdf.to_parquet(input_dir / f"{batch_index}.parquet")
        votes = upsert_soft_votes(
            stream, "account_id", Destination.under(str(tmp_path / "job"))
        )
        votes.start().awaitTermination()
        expected_count += batch_pdf.account_id.nunique()
        assert count_stored_rows(tmp_path / "job") == expected_count
    assert votes.read().count() == scores.account_id.nunique()


def test_compaction_removes_stale_segments_from_current_run(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    batch_df = local_table(spark, [(0, 1), (1, 2)], "k int, n bigint")
    upsert = Upsert(
        batch_df,
        Destination.under(str(tmp_path)),
        sum_by_key,
        sum_by_key,
        max_segments=2,
    )
    assert upsert.read().collect() == []
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6]:
        upsert.merge(batch_df, batch_id)
    assert dict(upsert.read().collect()) == {0: 7, 1: 14}
    assert (
        len(list((tmp_path / "table").iterdir())) == 1 + len(upsert.superseded()) == 4
    )
