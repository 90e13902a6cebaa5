"""Tests that jobs with shuffles return the same rows when tasks are retried."""

import pytest

from gatewright.llm import jobs
from tests.support import losing_executors, rows

SHUFFLING_JOBS = [
    jobs.line_dedup,
    jobs.benchmark_decontamination,
    jobs.embedding_near_dedup,
    jobs.language_id,
    jobs.quality_classifier,
    jobs.token_files,
    jobs.warc_revisits,
    jobs.balanced_shards,
    jobs.ngram_jaccard_join,
    jobs.phrase_collocations,
    jobs.spelling_variants,
    jobs.license_scan,
]


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_job_output_is_unchanged_after_executor_loss(spark, samples, large_plans, job):
    with losing_executors(spark):
        rows_with_retries = rows(job(spark, samples / "sf0.001"))
    assert rows_with_retries == rows(job(spark, samples / "sf0.001"))
