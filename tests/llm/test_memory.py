"""Test the batch size limits that bound per-task memory usage."""

import pyarrow as pa
import pytest

from tillhouse.llm.arrays import split_batches
from tillhouse.llm.memory import BATCH_BYTES_CONF, limit_arrow_batch_size


@pytest.mark.parametrize("chosen, expected", [(None, 100_000), ("300000", 300_000)])
def test_limits_arrow_batch_size_unless_already_configured(spark, chosen, expected):
    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_BYTES_CONF, chosen)
    limit_arrow_batch_size(session, 100_000)
    texts_df = session.range(0, 1000, 1, 1).selectExpr("lpad(id, 1000, 'x') AS text")
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long"
    )
    assert max(row.n for row in batch_sizes_df.collect()) == pytest.approx(
        expected, rel=0.02
    )


def test_split_batches_preserves_rows_in_order_and_splits_after_reaching_limit():
    batch = pa.record_batch({"text": ["éé", None, "", "x" * 30, "abc", "de"]})
    actual = [
        chunk["text"].to_pylist()
        for chunk in split_batches([batch.slice(0, 0), batch], "text", 10)
    ]
    assert actual == [["éé", None, "", "x" * 30], ["abc", "de"]]
