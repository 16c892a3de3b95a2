"""Tests for the corpus query CLI."""

from stewardlake.llm.__main__ import main
from tests.support import read_records


def test_saves_query_results(spark, sample_folder, tmp_path):
    main(
        [
            "url_verdicts",
            "--tables",
            sample_folder,
            "--save",
            str(tmp_path / "verdicts.parquet"),
        ]
    )
    assert len(read_records(str(tmp_path), "verdicts")) == len(
        read_records(sample_folder, "pages")
    )
