"""Test the corpus reports CLI using the shared test Spark session."""

import pandas as pd
import pytest

from fieldcast.llm.__main__ import main
from fieldcast.sources.tables import table_path


def test_help_lists_reports_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = set(capsys.readouterr().out.split())
    assert {"toxicity_scores", "simhash_groups"} <= help_words
    assert not {"checked_pieces", "read_documents"} & help_words


@pytest.mark.usefixtures("spark")
def test_writes_all_report_rows(small_dir, tmp_path):
    main(["shuffled_shards", small_dir, "--output", str(tmp_path / "shards")])
    corpus_pdf = pd.read_parquet(table_path(small_dir, "documents"))
    assert sorted(pd.read_parquet(tmp_path / "shards").doc_id) == sorted(
        corpus_pdf.doc_id
    )
