"""Test operators that shuffle, rank or number rows under repeated loss of all shuffle output."""

from concurrent.futures import ThreadPoolExecutor, wait

from tests.llm.support import to_multiset
from tests.support import configured, rows_of
from trailspark.llm import queries

QUERIES = (
    queries.shard_assignment,
    queries.repeated_passage_removal,
    queries.near_duplicate_classes,
    queries.packed_pieces,
    queries.token_file_round_trip,
)
N_LOSSES = 8


def test_results_are_deterministic_after_shuffle_recomputation(spark, data):
    scala_context = spark.sparkContext._jsc.sc()
    host = scala_context.env().blockManager().blockManagerId().host()

    def run_query(query):
        return to_multiset(rows_of(query(spark, data)))

    with ThreadPoolExecutor(len(QUERIES)) as pool:
        baseline = list(pool.map(run_query, QUERIES))
        with configured(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            futures = [pool.submit(run_query, query) for query in QUERIES]
            for _ in range(N_LOSSES):
                wait(futures, timeout=1.5)
                scala_context.dagScheduler().workerRemoved(
                    "worker", host, "a loss that is made up for the test"
                )
            assert [future.result() for future in futures] == baseline
