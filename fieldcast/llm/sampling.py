"""Deterministic, size-limited sampling of training examples."""

from pyspark.sql import DataFrame

from fieldcast.functions.hashing import hash_uniform
from fieldcast.llm.corpus import DOC_ID

# Margin on top of 2x oversampling, so the prefilter almost never returns too few rows.
OVERSAMPLE_ROWS = 100


def sample_by_id(
    df: DataFrame, sample_size: int, total_rows: int, seed: int = 0
) -> DataFrame:
    """Deterministically sample the ``sample_size`` distinct rows with the lowest id hashes.

    Most rows are filtered out before the shuffle, so its size does not grow with ``total_rows``.
    """
    id_hash = hash_uniform(DOC_ID, seed, "examples")
    candidates_df = df.where(
        id_hash * total_rows < 2 * sample_size + OVERSAMPLE_ROWS
    ).distinct()
    return candidates_df.orderBy(id_hash, *df.columns).limit(sample_size)
