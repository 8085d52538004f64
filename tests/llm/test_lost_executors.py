"""Test that corpus queries with shuffles return the same rows when shuffle output is lost mid-run."""

import pytest

from marquee.llm import queries
from tests.faults import losing_shuffles, count_retried_stages
from tests.rows import to_multiset

SHUFFLE_QUERIES = [
    queries.predicted_languages,
    queries.near_duplicate_classes,
    queries.stored_token_ids,
    queries.sharded_documents,
    queries.packed_documents,
    queries.quality_verdicts,
    queries.nearest_vectors,
    queries.url_verdicts,
]
# Losing shuffle output after a task has fetched it has no effect, so forcing a retry may take several runs.
NUM_RUNS = 5


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_stage_retries_do_not_change_results(spark, small_tables, query):
    def run_query():
        # Drop distance because its floating-point rounding depends on the order in which partial sums arrive.
        return to_multiset(query(spark, small_tables).drop("distance"))

    expected = run_query()
    for _ in range(NUM_RUNS):
        with losing_shuffles(spark, every=1) as injected_faults:
            assert run_query() == expected
        if count_retried_stages(spark, injected_faults):
            return
    pytest.skip("no loss came in time to make a stage run again")
