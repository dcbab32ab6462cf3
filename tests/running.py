"""Run small queries concurrently, since running them sequentially would leave most cores idle."""

from concurrent.futures import ThreadPoolExecutor

from orderloom.operators.lookups import BROADCAST_BYTES_SETTING
from orderloom.operators.skew import HOT_KEY_ROWS_SETTING
from orderloom.queries import catalogue

QUERIES = catalogue()

# Force large-scale query plans on small inputs: hot keys, many partitions and no optional broadcasts.
CLUSTER_LIKE_CONF = {
    HOT_KEY_ROWS_SETTING: "5",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def start_queries_concurrently(request, spark, data_dir, settings=None):
    """Submit the query ``name`` of every selected test that uses the calling fixture, each in its own session.

    Yields a function that takes a query name, waits for its result and returns it as an Arrow table.
    """

    def run_query(name):
        session = spark.newSession()
        for key, value in (settings or {}).items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).toArrow()

    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    futures = {
        name: pool.submit(run_query, name)
        for name in (test.callspec.params["name"] for test in selected_tests)
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)
