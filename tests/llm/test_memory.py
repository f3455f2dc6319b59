"""A worker holds few of a batch's texts as Python strings at once, however many the batch has."""

import tracemalloc

import pyarrow as pa
import pytest

from quotelake.llm import parity_join, quality, secret_scan


def batch_of(rows: int, words: int) -> pa.RecordBatch:
    """Made-up texts without secrets."""
    texts = [f"text {i} " + "word and more " * words for i in range(rows)]
    return pa.RecordBatch.from_arrays([pa.array(range(rows)), pa.array(texts)], names=["doc_id", "text"])


@pytest.mark.parametrize("read", [parity_join.sets_of, quality.term_rows])
def test_rows_of_a_batch_are_read_in_parts(read):
    batch = batch_of(8192, 300)
    next(read(iter([batch])))  # tables that are kept for good are made now
    tracemalloc.start()
    try:
        rows = read(iter([batch]))
        next(rows)
        assert tracemalloc.get_traced_memory()[0] < batch.nbytes / 2
    finally:
        tracemalloc.stop()


def test_redaction_holds_and_returns_changed_texts_only():
    batch = batch_of(8192, 50)
    tracemalloc.start()
    try:
        changed = secret_scan.changed_texts(batch.column(1))
        assert tracemalloc.get_traced_memory()[1] < batch.nbytes / 2
    finally:
        tracemalloc.stop()
    assert len(changed) == 8192 and changed.null_count == 8192
    # The password is made up for the test.
    assert secret_scan.changed_texts(pa.array([None, "", "password = abcd1234efgh"])).to_pylist() == [None, None, "[secret]"]
