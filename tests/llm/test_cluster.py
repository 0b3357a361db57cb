"""Check that the corpus operators return the same results after executor loss."""

from collections import Counter

import pytest

from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.simhash import drop_near_duplicates
from tests.llm.corpus import create_documents_df, prose
from tests.test_cluster import get_shuffle_ids


def remove_repeats_in_many_ranges(docs):
    return remove_repeats(docs, 60, text_bytes_per_range=2000).drop("repeats")


@pytest.mark.parametrize(
    "operator", [remove_repeats_in_many_ranges, drop_near_duplicates]
)
def test_result_is_unchanged_after_partial_shuffle_output_loss(
    spark, small_pieces, operator
):
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    rows = [
        (
            doc_id,
            (
                prose(doc_id % 40, 30) + prose(doc_id % 7, 30)
                if doc_id % 3
                else prose(0, 50)
            ),
        )
        for doc_id in range(300)
    ]
    result_df = operator(create_documents_df(spark, rows).repartition(4, "doc_id"))
    existing_shuffle_ids = get_shuffle_ids(tracker)
    expected = Counter(result_df.collect())
    new_shuffle_ids = get_shuffle_ids(tracker) - existing_shuffle_ids
    for shuffle_id in new_shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
    num_outputs_after_loss = sum(map(tracker.getNumAvailableOutputs, new_shuffle_ids))

    assert Counter(result_df.collect()) == expected
    assert (
        sum(map(tracker.getNumAvailableOutputs, new_shuffle_ids))
        > num_outputs_after_loss
    )
