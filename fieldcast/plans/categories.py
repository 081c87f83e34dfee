"""Queries that count, rank and index the categories of jobs and readings."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldcast.jobs.durations import JOB_ROLES
from fieldcast.jobs.failures import LIVE_ROLES
from fieldcast.jobs.vocabulary_store import VocabularyStore
from fieldcast.operators.cardinality import distinct_counts, estimated_distinct_counts
from fieldcast.operators.classes import ClassIndex
from fieldcast.operators.cleaning import fill_categories
from fieldcast.operators.horizon import (
    FAILURE_CLASS,
    SENSOR_CATEGORIES,
    build_labelled_readings,
)
from fieldcast.operators.slot_index import MAX_CATEGORIES
from fieldcast.operators.vocabulary import (
    ENTRY_KEY,
    CategoryIndexer,
    UnseenPolicy,
    Vocabulary,
    compare_union_vocabulary,
    index_column,
    lookup_by_column_name,
    find_rejected_categories,
)
from fieldcast.sources.tables import SENSOR_FIELDS, read_table
from fieldcast.sources.versioned import VersionedFolder
from fieldcast.workspace import new_scratch_path

# The maximum expected cardinality of each categorical column.
DECLARED_CARDINALITIES = {
    "tool_jobs": {
        "district": 24,
        "terrain": 3,
        "job_type": 4,
        "tool_size": 5,
        "tool_model": 107,
    },
    "sensor_readings": dict.fromkeys(SENSOR_CATEGORIES, MAX_CATEGORIES),
}


def category_arity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each categorical column's exact cardinality with its declared limit."""
    job_counts_df, reading_counts_df = (
        distinct_counts(read_table(spark, data_dir, table), list(limits))
        .select(lit(table).alias("table_name"), "*")
        .withColumn("declared_values", lookup_by_column_name(limits))
        for table, limits in DECLARED_CARDINALITIES.items()
    )
    is_within_limit = col("distinct_values") <= col("declared_values")
    return job_counts_df.unionByName(reading_counts_df).withColumn(
        "fits", is_within_limit
    )


def category_arity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor column's cardinality and flag those that can be categorical."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    estimates_df = estimated_distinct_counts(readings_df, list(SENSOR_FIELDS))
    return estimates_df.withColumn(
        "is_categorical", col("approx_values") <= MAX_CATEGORIES
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency-ranked vocabulary of each categorical job column, with counts."""
    return Vocabulary.fit(
        read_table(spark, data_dir, "tool_jobs"), JOB_ROLES.categories
    ).entries


def union_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how site and mode indices change when live readings are unioned with the history."""
    history_df, live_df = (
        fill_categories(read_table(spark, data_dir, table), LIVE_ROLES.categories)
        for table in ("sensor_readings", "live_readings")
    )
    return compare_union_vocabulary(history_df, live_df, LIVE_ROLES.categories)


def vocabulary_extend(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Save the historical job vocabulary, merge in the new jobs, and return the stored entries.

    If ``store`` already contains a vocabulary, its indices are preserved and no batch is merged
    twice.
    """
    history_df, new_df = (
        fill_categories(jobs_df, JOB_ROLES.categories)
        for jobs_df in _read_job_tables(spark, data_dir)
    )
    vocabulary_store = VocabularyStore(
        VersionedFolder(spark, store or new_scratch_path(spark, "vocabulary"))
    )
    if not vocabulary_store.folder.folder_of(0):
        vocabulary_store.fit(history_df, JOB_ROLES.categories)
    vocabulary_store.merge(new_df, key="record_id")
    return vocabulary_store.entries().select(
        *ENTRY_KEY, "category_index", "frequency", "is_new"
    )


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values in new jobs that an indexer fitted on historical jobs would reject."""
    rejected_df = find_rejected_categories(
        *_read_job_tables(spark, data_dir), JOB_ROLES.categories, key="record_id"
    )
    return rejected_df.withColumnsRenamed(
        {"rows": "job_rows", "first_key": "first_record_id"}
    )


def index_keep_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each live reading's site and mode. Unseen and null values share one extra index."""
    columns = LIVE_ROLES.categories
    vocabulary = Vocabulary.fit(read_table(spark, data_dir, "sensor_readings"), columns)
    live_df = read_table(spark, data_dir, "live_readings").select(
        "reading_id", *columns
    )
    indexed_df = vocabulary.index(live_df, UnseenPolicy.KEEP).drop(*columns)
    return indexed_df.withColumnRenamed(
        index_column("op_mode"), "mode_index"
    ).distinct()


def index_skip_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the new jobs' five categorical columns, dropping rows with a null or unseen value."""
    history_df, new_df = (
        jobs_df.select("record_id", *JOB_ROLES.categories)
        for jobs_df in _read_job_tables(spark, data_dir)
    )
    vocabulary = Vocabulary.fit(history_df, JOB_ROLES.categories)
    return vocabulary.index(new_df, UnseenPolicy.SKIP).drop(*JOB_ROLES.categories)


def prefit_index_transfer_job(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Index the new jobs' tool models using a pipeline stage already fitted on historical jobs.

    The stage is never refitted, so the DataFrame used to fit the pipeline does not need the
    column. A null or unseen tool model gets a null index, or fails the job if ``strict`` is set.
    """
    history_df, new_df = _read_job_tables(spark, data_dir)
    stage = CategoryIndexer(
        ["tool_model"], UnseenPolicy.ERROR if strict else UnseenPolicy.NULL
    ).fit(history_df)
    pipeline_model = Pipeline(stages=[stage]).fit(new_df.select("record_id"))
    indexed_df = pipeline_model.transform(new_df.select("record_id", "tool_model"))
    return indexed_df.withColumnRenamed(index_column("tool_model"), "model_index")


def class_index_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each labelled reading's class as a label index, then decode it back to its name."""
    labelled_df = build_labelled_readings(
        read_table(spark, data_dir, "sensor_readings")
    )
    classes = ClassIndex.fit(labelled_df, FAILURE_CLASS)
    index = classes.index_of(col(FAILURE_CLASS))
    indexed_df = labelled_df.select("reading_id", index.alias("class_index"))
    return indexed_df.withColumn("restored_class", classes.name_of(col("class_index")))


def _read_job_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "tool_jobs"), read_table(
        spark, data_dir, "new_jobs"
    )
