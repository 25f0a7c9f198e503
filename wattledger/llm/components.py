"""Distributed connected components for graphs too large for a single machine."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.cluster import materialize_observing
from wattledger.llm.frames import store
from wattledger.operators.joins import lookup

LINKS_SCHEMA = "node long, parent long"


def connected_components(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each `node` to the smallest node in its connected component, returned as `parent`.

    Input and output follow `LINKS_SCHEMA`, and the smallest node has no output row. Each iteration
    partitions the links by `node`, contracts each partition, and then points each node at its
    grandparent (pointer jumping). Partitioning by the larger endpoint avoids skew at the centre of
    a large star.
    """
    endpoints = [
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    ]
    links, link_metrics = materialize_observing(
        links.select(*endpoints).distinct(), links=F.count("*")
    )
    while link_metrics["links"]:
        partition_id = F.pmod(
            F.xxhash64("node"), F.lit(math.ceil(link_metrics["links"] / links_per_task))
        )
        stars_df = store(
            links.withColumn("part", partition_id)
            .groupBy("part")
            .applyInArrow(_contract_links, LINKS_SCHEMA)
        )
        grandparents_df = (
            stars_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        grandparents_df, node_metrics = materialize_observing(
            grandparents_df, count=F.count("*")
        )
        joined_df, link_metrics = materialize_observing(
            lookup(stars_df, grandparents_df, "parent", "left"),
            links=F.count("*"),
            moved=F.count("grandparent"),
        )
        if not link_metrics["moved"] and link_metrics["links"] == node_metrics["count"]:
            return stars_df
        links = joined_df.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
    return links


def build_spanning_stars(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce node pairs to a spanning forest that links each node to the smallest in its component.

    The result has the columns of `LINKS_SCHEMA`.
    """
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    has_parent = parents != np.arange(len(nodes))
    return {"node": nodes[has_parent], "parent": nodes[parents[has_parent]]}


def _contract_links(links: pa.Table) -> pa.Table:
    return pa.table(
        build_spanning_stars(links["node"].to_numpy(), links["parent"].to_numpy())
    )
