"""Bounded-memory sorting of wide rows to avoid spilling to disk."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

RUN_BYTES = 64 * 2**20


def sort_in_runs(df: DataFrame, sort_col: str) -> DataFrame:
    """Sort each partition by ``sort_col`` in separate runs of about ``RUN_BYTES``, without a shuffle.

    A run spans many Parquet pages, so readers filtering on the column can skip non-matching pages.
    Sorting a whole partition instead would spill if it comes from a large compressed file.
    """
    run_bytes = RUN_BYTES

    def sort_run(run: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        return (
            pa.Table.from_batches(run).sort_by(sort_col).to_batches(max(map(len, run)))
        )

    def generate_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        run, n_bytes = [], 0
        for batch in filter(len, batches):
            run.append(batch)
            if (n_bytes := n_bytes + batch.nbytes) >= run_bytes:
                yield from sort_run(run)
                run, n_bytes = [], 0
        if run:
            yield from sort_run(run)

    return df.mapInArrow(generate_sorted_runs, df.schema)
