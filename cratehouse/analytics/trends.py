"""Audio feature trends by decade."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, stddev_samp

from cratehouse.operators.reshaping import unpivot_features


def decade_trend(
    tracks: DataFrame, start_decade: int = 1960, end_decade: int = 2020
) -> DataFrame:
    """Return each feature's count, mean and stddev per decade, and the mean's ``change`` from the previous decade."""
    values = unpivot_features(
        tracks.filter(col("decade").between(start_decade, end_decade)), ["decade"]
    )
    decade_stats = values.groupBy("decade", "feature").agg(
        count("value").alias("n"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("stddev"),
    )
    previous_decade_window = (
        Window.partitionBy("feature").orderBy("decade").rangeBetween(-10, -10)
    )
    return decade_stats.withColumn(
        "change", col("mean") - F.max("mean").over(previous_decade_window)
    )
