"""Count hashed features across a corpus, using one fixed-size array per partition."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import arrays
from tallyloom.llm.documents import sanitize_text


def count_by_bucket(
    docs: DataFrame, num_buckets: int, bucket_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Count how often ``bucket_fn`` emits each bucket for ``text``, treating null text as empty."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for row_slice in arrays.iter_text_slices(batch["text"]):
                np.add.at(counts, bucket_fn(batch["text"][row_slice]).ravel(), 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), minlength=num_buckets
    )
