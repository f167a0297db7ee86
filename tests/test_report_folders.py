"""Raw report files in one folder per job."""

from __future__ import annotations

import pytest

from epiweek.plans.loads import parse_job_folders
from epiweek.sources.report_folders import read_report_folders
from tests.test_reports import GOOD


@pytest.fixture()
def landing(tmp_path):
    """Made-up downloads; the folder's own name looks like a report's."""
    files = {"job 1/2024_week01_table370.txt": GOOD.encode("latin-1"), "job 1/notes.csv": b"x", "job 1/table9.txt": b"\xff\x00",
             "job2/a_table5.txt": GOOD.encode("latin-1"), "job2/no_code.txt": GOOD.encode("latin-1"), "empty/table1.txt": b"",
             "none/readme.md": b""}
    for path, body in files.items():
        (tmp_path / "table77" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "table77" / path).write_bytes(body)
    return str(tmp_path / "table77")


def test_each_job_is_a_batch(spark, landing, tmp_path):
    rows = parse_job_folders(spark, landing, warehouse=str(tmp_path / "wh")).collect()
    assert {(r.job_id, r.file_name, r.Disease) for r in rows} == {
        ("job 1", "2024_week01_table370.txt", "370"), ("job2", "a_table5.txt", "5")}
    assert len(rows) == 12 and {r.line_no for r in rows if r.Region == "Maine"} == {8}
    batches = {p.name for p in (tmp_path / "wh" / "job_batches").iterdir() if p.is_dir()}
    assert batches == {"job_id=job 1", "job_id=job2"}
    for job in ("job 1", "job2", "empty"):
        alone = parse_job_folders(spark, landing, job).collect()
        assert sorted(alone) == sorted(r for r in rows if r.job_id == job)


def test_jobs_without_reports_are_errors(spark, landing):
    for job in ("none", "unknown"):
        with pytest.raises(FileNotFoundError):
            parse_job_folders(spark, landing, job)


def test_tasks_list_the_files(spark, landing, tmp_path):
    """The plan holds no file names, yet reads what Spark's own reader reads."""
    for path in ("job2/.hidden.txt", "job2/_part.txt", "job2/_a=1.txt", "job2/deeper/b_table6.txt", "_job/table7.txt", "top_table8.txt"):
        (tmp_path / "table77" / path).parent.mkdir(exist_ok=True)
        (tmp_path / "table77" / path).write_bytes(b"made up")
    files = read_report_folders(spark, landing)
    assert files.inputFiles() == []
    known = (spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").option("recursiveFileLookup", True).load(landing)
             .select("path", "content", "modificationTime").collect())
    assert len(known) == 7
    assert sorted((r.path, bytes(r.body), r.fetched_at) for r in files.collect()) == sorted(
        ("/".join(r.path.split("/")[-2:]), bytes(r.content), r.modificationTime) for r in known)
