"""Stream deduplication that handles any number of duplicates, however late they arrive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, *key_cols: str) -> DataFrame:
    """Keep the first row seen for each key over the lifetime of the stream.

    Unlike batch deduplication, Spark's streaming deduplication does no partial aggregation before the shuffle, so all
    duplicates of a hot key would go to one task. Each Arrow batch is therefore deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(
                {
                    "_row": np.arange(batch.num_rows),
                    **{name: batch[name] for name in key_cols},
                }
            )
            first_indices = keys.group_by(list(key_cols), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_cols)
    )
