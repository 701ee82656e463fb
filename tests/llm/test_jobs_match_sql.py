import pytest
from playledger.llm import jobs, sql
from tests.support.tables import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.archive_pages, sql.ARCHIVE_PAGES),
        (jobs.repeated_passages, sql.REPEATED_PASSAGES),
        (jobs.benchmark_overlap, sql.BENCHMARK_OVERLAP),
    ],
    ids=["archive_pages", "repeated_passages", "benchmark_overlap"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    columns, expected = run_sql(sample_dir, statement)
    assert_same_rows(job(spark, sample_dir).select(*columns).collect(), expected)
