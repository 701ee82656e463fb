"""Run many small jobs concurrently, since each spends most of its time waiting on the Spark scheduler."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager


@contextmanager
def run_ahead(request, spark, jobs, data_dir):
    """Submit a job for each distinct ``name`` parameter among the requesting module's selected tests.

    Yield a dict of futures keyed by job name, each resolving to (DataFrame, collected rows).
    """

    def run_job(name):
        result_df = jobs[name](spark, data_dir)
        return result_df, result_df.collect()

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(run_job, name)
            for name in dict.fromkeys(test.callspec.params["name"] for test in tests)
        }
    finally:
        pool.shutdown(cancel_futures=True)
