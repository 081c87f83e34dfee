"""Test every report on a corpus with only empty or null texts and nulls in every column."""

import pytest

from fieldcast.llm import queries
from fieldcast.sources.tables import create_local_dataframe, table_path

EMPTY_SPANS_DIGEST = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

# Expected column values for every row of each report, regardless of document ID.
EXPECTED_BY_QUERY = {
    queries.toxicity_scores: {"predicted": 0, "terms": "", "neighbours": ""},
    queries.license_scan: {"license": "none", "probability": None, "findings": ""},
    queries.language_mixtures: {"lang_pred": "und", "score": 0},
    queries.quality_rules: {"n_words": 0, "base_failed": True, "kept": False},
    queries.token_store_round_trip: {"n_tokens": 1, "ids_crc32": 2337085335},
    queries.sequence_packing: {
        "start": 0,
        "length": 1,
        "doc_tokens": 1,
        "sequence_id": 0,
    },
    queries.shuffled_shards: {"size": 16, "text_crc32": 0, "slot": 0},
    queries.personal_data_spans: {
        "n_email": 0,
        "base_sha256": EMPTY_SPANS_DIGEST,
        "spans": "",
    },
    queries.benchmark_contamination: {
        "n_hit": 0,
        "items_sha256": EMPTY_SPANS_DIGEST,
        "contaminated": False,
    },
    queries.simhash_groups: {"fingerprint": "0" * 16, "component_id": 1},
}


@pytest.fixture(scope="module")
def blank_dir(spark, tmp_path_factory):
    tables = {
        "documents": (
            [(1, None, "en"), (2, "", None), (2, "", None), (None, None, None)],
            "doc_id int, text string, lang string",
        ),
        "labels": ([(1, 0), (2, None), (None, 1)], "doc_id int, toxic int"),
        "benchmark": ([(1, "word"), (2, None), (None, "")], "item_id int, text string"),
    }
    data_dir = str(tmp_path_factory.mktemp("blank"))
    for name, (rows, schema) in tables.items():
        create_local_dataframe(spark, rows, schema).coalesce(1).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


@pytest.mark.parametrize("report", EXPECTED_BY_QUERY)
def test_returns_empty_text_result_for_every_row(spark, blank_dir, report):
    rows = report(spark, blank_dir).collect()
    expected = EXPECTED_BY_QUERY[report]
    assert sorted(str(row.doc_id) for row in rows) == ["1", "2", "2", "None"]
    assert [{column: row[column] for column in expected} for row in rows] == [
        expected
    ] * 4
