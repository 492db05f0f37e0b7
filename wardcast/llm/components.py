"""Connected components using the alternating small-star/large-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from wardcast.operators.joins import skew_aware_left_join
from wardcast.sources.scratch import ScratchDir


def connected_components(links: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Given edges from ``id`` to a smaller ``parent``, return each id with its component's minimum id as ``parent``.

    The minimum id of each component has no row of its own. Each iteration is an aggregation and a
    skew-aware join that splits hot keys, and a chain of n edges takes about log n iterations.
    """
    links = scratch.store(links.select("id", "parent").distinct())
    step = _small_star
    while not _is_star_forest(links):
        links = scratch.store(step(links).filter("id != parent").distinct())
        step = _large_star if step is _small_star else _small_star
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = links.select(posexplode(array("parent", "id")).alias("is_child", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").isEmpty()


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("id").agg(
        F.min("parent").alias("least"), count("*").alias("n")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child_id = when(col("parent") == col("least"), col("id")).otherwise(col("parent"))
    return skew_aware_left_join(links, _min_parents(links), ["id"], "n").select(
        child_id.alias("id"), col("least").alias("parent")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents = _min_parents(links).select(col("id").alias("parent"), "least")
    return skew_aware_left_join(links, grandparents, ["parent"]).select(
        "id", coalesce("least", "parent").alias("parent")
    )
