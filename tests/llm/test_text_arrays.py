"""Batches of text are worked on a part at a time."""

import pyarrow as pa

from quarry.llm.text_arrays import small_batches


def test_small_batches_keep_all_rows_in_order():
    batches = [pa.RecordBatch.from_pydict({"k": list(range(n))}) for n in (2500, 0, 3)]
    parts = list(small_batches(batches))
    assert [len(p) for p in parts] == [1000, 1000, 500, 3]
    assert [k for p in parts for k in p.column(0).to_pylist()] == [*range(2500), *range(3)]
