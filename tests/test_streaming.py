"""Tests for exactly-once stream processing across micro-batches, redeliveries and crashes."""

from functools import partial

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from fieldcast.columns import HAS_UNSEEN, PREDICTED_CLASS
from fieldcast.jobs.failures import LIVE_ROLES, failure_probability, train_live_forest
from fieldcast.jobs.forecasts import compute_job_moments
from fieldcast.operators.cleaning import fill_categories
from fieldcast.operators.encoding import has_unseen
from fieldcast.operators.horizon import build_labelled_readings
from fieldcast.operators.linear import fit_least_squares
from fieldcast.operators.vocabulary import Vocabulary
from fieldcast.plans import ingest_sql, preparation_sql
from fieldcast.sources.tables import JOB_FIELDS, read_table, table_path
from fieldcast.sources.versioned import VersionedFolder
from fieldcast.streaming import backfills, backfills_sql, job_feeds, sensor_feeds
from fieldcast.streaming.inbox import Inbox, deduplicate_stream
from fieldcast.streaming.replay import replay
from tests.awkward_rows import JOB_HEADER, BASE_CALL, ROWS_BY_TABLE, write_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def run_with_crash(spark, tmp_path, monkeypatch):
    """Run a job over three input files, crash it in the second micro-batch, and restart it.

    The crash occurs just after publishing, so Spark replays a batch that was already written.
    """
    original_publish = VersionedFolder.publish

    def publish_then_fail(folder, write, version=None):
        original_publish(folder, write, version)
        if version == 1:
            raise OSError("made-up crash")
        return folder.latest()

    def run(table, job):
        (tmp_path / "inbox").mkdir()
        for file_index in range(3):
            write_table(
                tmp_path / "inbox" / f"{file_index}.parquet",
                table,
                ROWS_BY_TABLE[table][file_index::3],
            )
        source = Inbox(spark, str(tmp_path / "inbox"), 1)
        output_dir = str(tmp_path / "output")
        with monkeypatch.context() as patch:
            patch.setattr(VersionedFolder, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job(source, output_dir)
        return job(source, output_dir)

    return run


def test_export_lines_are_loaded_or_quarantined_once(run_with_crash, awkward_dir):
    result = run_with_crash(
        "job_lines", partial(job_feeds.load_export_lines, header=JOB_HEADER)
    )
    typed_df = result.typed().select("line_id", *JOB_FIELDS)
    assert_same_rows(typed_df, run_sql(ingest_sql.JOB_LINES_TYPED_LOAD, awkward_dir))
    rejected_df = result.quarantine().drop("line_text")
    assert_same_rows(rejected_df, run_sql(ingest_sql.JOB_LINES_REJECTS, awkward_dir))


def test_incremental_fit_applies_each_batch_once(spark, run_with_crash, awkward_dir):
    past_jobs_df, new_jobs_df = (
        read_table(spark, awkward_dir, table) for table in ("tool_jobs", "new_jobs")
    )
    fit = run_with_crash(
        "new_jobs", partial(job_feeds.refit_linear_model, past_jobs=past_jobs_df)
    )
    expected = compute_job_moments(past_jobs_df.union(new_jobs_df))
    assert list(fit.folder.versions()) == [0, 1, 2, 3]
    assert fit.moments().rows == expected.rows
    assert fit.model().weights == pytest.approx(fit_least_squares(expected).weights)


def test_training_table_and_class_counts_match_reference_sql(
    spark, run_with_crash, awkward_dir, tmp_path
):
    counts_df = run_with_crash("sensor_readings", sensor_feeds.grow_training_table)
    training_df = VersionedFolder(
        spark, str(tmp_path / "output" / "training")
    ).read_all()
    assert_same_rows(counts_df, run_sql(backfills_sql.DAILY_CLASS_COUNTS, awkward_dir))
    assert_same_rows(
        training_df, run_sql(preparation_sql.FAILURE_TRAINING_TABLE, awkward_dir)
    )


def test_live_readings_are_scored_once_and_match_batch_scoring(
    spark, run_with_crash, awkward_dir
):
    model = train_live_forest(
        build_labelled_readings(read_table(spark, awkward_dir, "sensor_readings"))
    )
    scored_df = run_with_crash(
        "live_readings", partial(sensor_feeds.score_live_readings, model=model)
    )
    expected_df = model.score(
        read_table(spark, awkward_dir, "live_readings").distinct()
    ).select("reading_id", has_unseen(), PREDICTED_CLASS, failure_probability(model))
    assert_same_rows(scored_df, expected_df)
    assert {row.reading_id for row in scored_df.where(HAS_UNSEEN).collect()} == {
        2,
        3,
        5,
    }


def test_unseen_category_report_counts_each_reading_once(
    spark, run_with_crash, awkward_dir
):
    columns = LIVE_ROLES.categories
    history_df = fill_categories(
        read_table(spark, awkward_dir, "sensor_readings"), columns
    )
    job = partial(
        sensor_feeds.watch_unseen_categories,
        vocabulary=Vocabulary.fit(history_df, columns),
    )
    unseen_df = run_with_crash("live_readings", job)
    assert_same_rows(
        unseen_df, run_sql(backfills_sql.UNSEEN_LIVE_CATEGORIES, awkward_dir)
    )


def test_daily_accuracy_counts_each_prediction_once(run_with_crash, awkward_dir):
    accuracy_df = run_with_crash("failure_calls", sensor_feeds.track_daily_accuracy)
    assert_same_rows(accuracy_df, run_sql(backfills_sql.DAILY_ACCURACY, awkward_dir))


@pytest.mark.parametrize(
    ("table", "job"),
    [
        ("job_lines", partial(job_feeds.load_export_lines, header=JOB_HEADER)),
        ("sensor_readings", sensor_feeds.grow_training_table),
    ],
)
def test_batch_is_computed_once_without_listing_all_versions(
    spark, tmp_path, monkeypatch, listed_folders, table, job
):
    original_start = DataStreamWriter.start
    queries = []

    def start_spy(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_spy)
    (tmp_path / "inbox").mkdir()
    write_table(tmp_path / "inbox" / "delivery.parquet", table, ROWS_BY_TABLE[table])
    job(Inbox(spark, str(tmp_path / "inbox")), str(tmp_path / "output"))
    assert sum(progress.numInputRows for progress in queries[0].recentProgress) == len(
        ROWS_BY_TABLE[table]
    )
    assert all(folder.rpartition("/")[2].isdigit() for folder in listed_folders)


def test_stream_is_deduplicated_within_and_across_batches(spark, tmp_path):
    source = Inbox(spark, str(tmp_path / "inbox"))
    emitted_ids = []

    def record_batch(batch_df, batch_id):
        emitted_ids.append(sorted(row.call_id for row in batch_df.collect()))

    (tmp_path / "inbox").mkdir()
    for file_index, call_ids in enumerate(
        [[1] * 5000 + [2], [1] * 5000 + [3, 3], [2, 3]]
    ):
        rows = [BASE_CALL | {"call_id": call_id} for call_id in call_ids]
        write_table(tmp_path / "inbox" / f"{file_index}.parquet", "failure_calls", rows)
        source.run(
            deduplicate_stream(source.stream("failure_calls")),
            str(tmp_path / "output"),
            record_batch,
        )
    assert emitted_ids == [[1, 2], [3], []]


def test_job_with_no_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    source = Inbox(spark, str(tmp_path / "inbox"))
    accuracy_df = sensor_feeds.track_daily_accuracy(source, str(tmp_path / "output"))
    assert accuracy_df.columns == ["call_day", "calls", "correct_calls", "accuracy"]
    assert accuracy_df.isEmpty()


def test_multi_file_table_is_streamed_in_place(spark, awkward_dir, tmp_path):
    path = table_path(str(tmp_path), "failure_calls")
    read_table(spark, awkward_dir, "failure_calls").repartition(4).write.parquet(path)

    def run_job(source):
        assert source.folder == path
        return sensor_feeds.track_daily_accuracy(source, str(tmp_path / "output"))

    accuracy_df = replay(spark, str(tmp_path), "failure_calls", run_job)
    assert_same_rows(accuracy_df, run_sql(backfills_sql.DAILY_ACCURACY, awkward_dir))


def test_high_temperature_live_readings_have_higher_failure_probability(
    spark, medium_dir
):
    live_pdf = pd.read_parquet(
        table_path(medium_dir, "live_readings")
    ).drop_duplicates()
    scored_pdf = (
        backfills.stream_failure_scoring(spark, medium_dir).toPandas().merge(live_pdf)
    )
    hot_pdf, normal_pdf = (
        scored_pdf[scored_pdf.temperature.between(*bounds)]
        for bounds in [(80, 120), (50, 65)]
    )
    assert len(scored_pdf) == len(live_pdf)
    assert (
        hot_pdf.failure_probability.mean()
        >= normal_pdf.failure_probability.mean() + 0.2
    )
