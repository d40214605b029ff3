"""Tests that parsing keeps only a few pages in memory at a time. The pages are synthetic."""

import tracemalloc

import pyarrow as pa

from panelspark.functions import markup


def test_parser_peak_memory_does_not_grow_with_batch_size():
    page = "<table>" + f"<tr><td>{'ã' * 1000}" * 20

    def measure_peak_memory(num_pages: int) -> int:
        batch = pa.array([page] * num_pages)
        tracemalloc.start()
        try:
            assert sum(map(len, markup._parse_page_batches(iter([batch])))) == num_pages
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.5 * measure_peak_memory(100) > measure_peak_memory(1000)
