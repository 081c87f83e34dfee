"""Streaming pipelines for job exports and completed jobs. Each returns its current output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldcast.jobs.export_load import StoredLines, store_lines
from fieldcast.jobs.forecasts import compute_job_moments
from fieldcast.operators.linear import LinearModel, Moments, fit_least_squares
from fieldcast.sources.versioned import VersionedFolder
from fieldcast.streaming.inbox import Inbox


def load_export_lines(inbox: Inbox, output: str, header: str) -> StoredLines:
    """Append incoming export lines to the typed table or the quarantine table.

    A batch's valid and rejected rows are published atomically, keeping the two tables consistent.
    """
    versioned_output = VersionedFolder(inbox.spark, f"{output}/lines")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not versioned_output.folder_of(batch_id):
            versioned_output.publish(partial(store_lines, batch_df, header), batch_id)

    inbox.run(inbox.stream("job_lines"), output, write_batch)
    return StoredLines(inbox.spark, list(versioned_output.versions().values()))


class IncrementalLinearFit:
    """The linear duration model and its moments (sufficient statistics), saved once per batch.

    Version 0 covers the historical jobs. Version n + 1 also includes batches 0 through n.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, f"{output}/model")

    def model(self) -> LinearModel:
        """Load the latest model."""
        return LinearModel.load(self.spark, self.folder.latest())

    def moments(self, version: int | None = None) -> Moments:
        """Load the moments for a version, defaulting to the latest."""
        version_dir = (
            self.folder.latest() if version is None else self.folder.folder_of(version)
        )
        return Moments.load(self.spark, version_dir)

    def add_once(self, jobs_df: DataFrame, version: int) -> None:
        """Add the jobs to the previous version's moments and refit. No-op if ``version`` exists."""
        if self.folder.folder_of(version):
            return
        moments = compute_job_moments(jobs_df)
        if version:
            moments += self.moments(version - 1)

        def write_version(version_dir: str) -> None:
            moments.save(self.spark, version_dir)
            fit_least_squares(moments).save(self.spark, version_dir)

        self.folder.publish(write_version, version)


def refit_linear_model(
    inbox: Inbox, output: str, past_jobs: DataFrame
) -> IncrementalLinearFit:
    """Update the least-squares fit incrementally, reading each historical or streamed job once."""
    fit = IncrementalLinearFit(inbox.spark, output)
    fit.add_once(past_jobs, 0)
    inbox.run(
        inbox.stream("new_jobs"),
        output,
        lambda df, batch_id: fit.add_once(df, batch_id + 1),
    )
    return fit
