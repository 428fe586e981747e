"""Near-duplicate clustering using the connected components of links between distinct values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cratehouse.llm.scratch import store
from cratehouse.operators.components import connected_components
from cratehouse.operators.joins import lookup_join


def with_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add a ``component_id`` to each unique ``node``: the minimum ``first_id`` in its connected component."""
    members_df = store(
        connected_components(edges_df).join(nodes_df.select("node", "first_id"), "node")
    )
    min_ids_df = store(
        members_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    component_ids_df = lookup_join(
        members_df, min_ids_df, ["component"], spread_by=["node"]
    ).select("node", "component_id")
    return nodes_df.join(component_ids_df, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
