import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from haulwatch.llm.linear import (
    class_logits,
    build_count_matrix,
    fit_softmax_regression,
    log_softmax,
)
from haulwatch.llm.ragged import lengths_to_offsets, pack, unpack
from haulwatch.llm.tasks import (
    BATCH_BYTES_SETTING,
    BLOCK_BYTES,
    limit_arrow_batch_size,
    text_blocks,
)
from haulwatch.llm.words import split_on_space, split_terms


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_pack_unpack_round_trip(lists):
    values = np.array([value for sublist in lists for value in sublist], np.int64)
    offsets = lengths_to_offsets(
        np.array([len(sublist) for sublist in lists], np.int64)
    )
    actual_values, actual_offsets = unpack(pack(values, offsets))
    assert (actual_values.tolist(), actual_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


def test_splits_sliced_array_into_words_and_terms():
    texts = pa.array(["skipped", "  Ünï-code,  two\n", "", "!!", "it's 4"]).slice(1)
    assert split_on_space(texts).joined().to_pylist() == [
        "Ünï-code, two",
        "",
        "!!",
        "it's 4",
    ]
    assert split_terms(texts).joined().to_pylist() == ["ünï code two", "", "", "it s 4"]


def test_texts_are_not_split_across_blocks():
    texts = ["aaaa", "", "b" * 50, "cc", "dd", "e" * 9]
    batch = pa.record_batch({"text": texts})
    blocks = [block["text"].to_pylist() for block in text_blocks([batch], 8)]
    assert blocks == [["aaaa", "", "b" * 50], ["cc"], ["dd", "e" * 9]]


def test_default_batch_size_limit_applies_unless_overridden(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n_bytes": [batch.nbytes]})

    def get_max_batch_bytes():
        limit_arrow_batch_size(spark)
        texts_df = spark.range(0, 200, numPartitions=1).selectExpr(
            "repeat('a', 100000 + id) AS text"
        )
        return max(
            row.n_bytes
            for row in texts_df.mapInArrow(
                measure_batch_sizes, "n_bytes long"
            ).collect()
        )

    assert get_max_batch_bytes() < 1.1 * BLOCK_BYTES
    spark.conf.set(BATCH_BYTES_SETTING, 3 * BLOCK_BYTES)
    assert get_max_batch_bytes() > 2 * BLOCK_BYTES


def test_regression_recovers_class_frequencies():
    features = build_count_matrix(np.arange(8), np.array([0] * 4 + [1] * 4), (8, 2))
    targets = np.eye(2)[:, [0, 0, 0, 1, 1, 1, 0, 0]]
    probs = np.exp(
        log_softmax(
            class_logits(features, fit_softmax_regression(features, targets, 1e-6))
        )
    )
    assert np.allclose(probs[0, [0, 4]], [0.75, 0.5], atol=1e-3)
