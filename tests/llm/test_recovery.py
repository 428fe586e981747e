"""Test that query results are unchanged when a worker's shuffle output is lost during execution."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from cratehouse.llm import queries
from tests.llm.support import to_multiset
from tests.support import data_dir

JOBS_PER_LOSS = 3


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Report this worker to the scheduler as lost every few jobs, yielding a list that collects the affected job IDs."""
    sc = spark.sparkContext
    affected_job_ids = []
    stop_event = Event()
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc._jsc.sc().env().blockManager().blockManagerId().host()

    def simulate_worker_loss() -> None:
        while not stop_event.wait(0.01):
            active_job_ids = sc.statusTracker().getActiveJobsIds()
            if active_job_ids and (
                not affected_job_ids
                or min(active_job_ids) >= affected_job_ids[-1] + JOBS_PER_LOSS
            ):
                scheduler.workerRemoved("worker", host, "made up for the test")
                affected_job_ids.append(max(active_job_ids))

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(simulate_worker_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()


# These queries assign partition-dependent row IDs or write files from tasks, so a retry could change their results.
@pytest.mark.parametrize(
    "query", [queries.embedding_duplicates, queries.archived_pages]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, query):
    expected = to_multiset(query(spark, data_dir("sf0.001")))
    with losing_shuffles(spark) as affected_job_ids:
        recovered = to_multiset(query(spark, data_dir("sf0.001")))
    assert affected_job_ids and recovered == expected
