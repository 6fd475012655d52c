import pytest

from evenhand.llm import __main__ as command_line
from evenhand.llm import jobs
from tests.compare import assert_rows


def test_writes_output_under_job_name(spark, small, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda cores: spark)
    command_line.main(["page_texts", "--data", small, "--output", str(tmp_path)])
    expected = jobs.page_texts(spark, small).collect()
    assert_rows(spark.read.parquet(str(tmp_path / "page_texts")), expected)
    assert capsys.readouterr().out.startswith(f"{len(expected)} rows")


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in command_line.JOBS)
