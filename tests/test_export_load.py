"""Tests for permissive and strict loading of job exports."""

import pytest

from fieldcast.jobs.export_load import LoadFailed, load_exports, load_exports_strictly
from fieldcast.sources import delimited
from fieldcast.sources.versioned import VersionedFolder
from tests.awkward_rows import JOB_EXPORT_FILES
from tests.support import make_lines_df, write_files


@pytest.fixture
def exports(tmp_path):
    return write_files(tmp_path / "exports", JOB_EXPORT_FILES)


@pytest.fixture
def output(spark, tmp_path):
    return VersionedFolder(spark, str(tmp_path / "output"))


def test_load_is_complete_and_idempotent(spark, exports, output):
    load_exports(spark, exports, output.path)
    result = load_exports(spark, exports, output.path)
    assert result.folders == [output.latest()]
    assert result.typed().count() == 7
    assert dict(result.quarantine().groupBy("reason").count().collect()) == {
        "width": 4,
        "number": 18,
    }
    assert result.quarantine().where("line_text = 'end of export'").count() == 1
    assert result.everything().count() == sum(map(len, JOB_EXPORT_FILES.values()))


def test_load_with_row_count_mismatch_is_not_published(
    spark, exports, output, monkeypatch
):
    original_parse = delimited.parse_lines
    monkeypatch.setattr(
        delimited,
        "parse_lines",
        lambda *args: original_parse(*args).where("line_id != 2"),
    )
    with pytest.raises(LoadFailed, match="lines, but the load stored"):
        load_exports(spark, exports, output.path)
    assert not output.versions()


def test_strict_load_writes_no_rows_from_failed_file(spark, output):
    report_df = load_exports_strictly(
        spark, make_lines_df(spark, JOB_EXPORT_FILES), output.path
    )
    (failed_file,) = report_df.where("outcome = 'failed'").collect()
    assert (
        failed_file.failure
        == "damaged.csv, line 1, field 7: 'SHIFT HOURS' is not a readable number"
    )
    counts_by_file = dict(output.read().groupBy("file_name").count().collect())
    assert counts_by_file == {"clean.csv": 5, "other_header.csv": 1}


def test_all_or_nothing_load_aborts_if_any_file_fails(spark, exports, output):
    with pytest.raises(LoadFailed, match=r"damaged\.csv, line 1, field 7"):
        load_exports_strictly(spark, exports, output.path, all_or_nothing=True)
    assert not output.versions()
