"""Distributed connected components, computed without collecting the graph."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.llm.frames import materialize
from emberlens.operators.joins import rows_per_task, salted_join
from emberlens.workspace import releasing_stages

STAR_EDGE_SCHEMA = "node long, component long"


@releasing_stages
def connected_components(links: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its smallest reachable ID as ``component``.

    Root nodes (the smallest IDs) are omitted. Edges are hash-partitioned into groups of bounded size, and each group
    is contracted to star graphs. Pointer jumping and regrouping by node then repeat until only stars remain. The
    edge count never grows, and edges are never grouped by a star's root, which avoids skew.
    """
    edges = materialize(links.toDF("node", "component"))
    num_groups = max(math.ceil(edges.count() / rows_per_task(links.sparkSession)), 1)
    edges = _contract_edges(edges, ["node", "component"], num_groups)
    while num_groups > 1 and not _has_converged(edges):
        edges = _compress_paths(edges, num_groups)
    return edges


def with_component(
    df: DataFrame, components_df: DataFrame, node_column: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the component of the ID in ``node_column``."""
    return df.join(
        components_df.toDF(node_column, output_column), node_column, "left"
    ).withColumn(output_column, F.coalesce(output_column, node_column))


def _has_converged(edges: DataFrame) -> bool:
    endpoints_df = edges.select("node").union(edges.select("component").distinct())
    return endpoints_df.groupBy("node").count().filter("count > 1").isEmpty()


@releasing_stages
def _compress_paths(edges: DataFrame, groups: int) -> DataFrame:
    parents_df = (
        edges.groupBy("node").agg(F.min("component")).toDF("component", "ancestor")
    )
    ancestors_df = salted_join(
        edges, parents_df, ["component"], spread_by="node", how="left"
    )
    return _contract_edges(
        ancestors_df.selectExpr("node", "coalesce(ancestor, component) AS component"),
        ["node"],
        groups,
    )


def _contract_edges(
    edges: DataFrame, partition_keys: list[str], groups: int
) -> DataFrame:
    grouped = edges.withColumn(
        "group", F.pmod(F.xxhash64(*partition_keys), F.lit(groups))
    ).groupBy("group")
    return materialize(grouped.applyInArrow(stars, STAR_EDGE_SCHEMA))


def stars(edges: pa.Table) -> pa.Table:
    """Return a minimal edge list with the same components, linking each node to its smallest reachable node."""
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["component"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = nodes[roots] != nodes
    return pa.table({"node": nodes[is_leaf], "component": nodes[roots[is_leaf]]})
