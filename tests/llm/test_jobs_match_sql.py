"""Tests that the deterministic text jobs match their reference SQL."""

import pytest

from flightmart.llm import jobs, jobs_sql
from tests.comparison import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    generate_prose,
    with_conflicting_columns,
)

SQL_BY_JOB = {
    jobs.quality_rule_verdicts: jobs_sql.QUALITY_RULE_RESULTS,
    jobs.repeat_removal_report: jobs_sql.REPEAT_REMOVAL_COUNTS,
}


@pytest.fixture(scope="module")
def odd_texts_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("texts")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *map(junk, range(5)),
        generate_prose(1),
        f"{generate_prose(2)} {generate_prose(1)[:90]} end",
    ]
    rows = [
        *enumerate(texts),
        (None, generate_prose(1)),
        (90, generate_prose(2)),
        (90, generate_prose(2)),
        (90, generate_prose(3)),
    ]
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("tables", ["odd_texts_dir", "larger_sample_dir"])
@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(request, spark, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])
