"""The train/holdout split shared by all predictive models."""

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32, isnotnull


def is_held_out() -> Column:
    """Return true for about 20% of tracks. The split hashes only the id, so it is stable as the data grows."""
    return crc32(col("track_id").cast("binary")) % 5 == 0


def is_training_row(label_col: str) -> Column:
    """Return true for labeled rows that aren't held out. All other rows get a prediction."""
    return isnotnull(label_col) & ~is_held_out()
