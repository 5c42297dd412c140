"""Connected transfer networks over the pair summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import remove_work_dir
from ledgerwatch.sources.tables import staged


def _lowest(links: DataFrame) -> DataFrame:
    """Per node of (node, near) links, the smallest of the node and what it links to."""
    lowest = F.min(F.least("node", "near")).alias("lowest")
    return links.groupBy("node").agg(lowest)


def _hook_larger(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    handed = both.join(_lowest(both), "node").filter(F.col("near") > F.col("node"))
    return handed.select(F.col("near").alias("node"), F.col("lowest").alias("near")).distinct()


def _hook_smaller(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours hang below the smallest of them."""
    lowest = _lowest(links)
    handed = links.join(lowest, "node").select(F.col("near").alias("node"), F.col("lowest").alias("near"))
    own = lowest.select("node", F.col("lowest").alias("near"))
    return handed.unionByName(own).filter(F.col("node") != F.col("near")).distinct()


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    The graph is rewritten, alternately hanging larger and smaller neighbours below the
    smallest node in sight, until each component is a star around its smallest node. A
    chain of n nodes needs about log n rewrites, never n. A rewrite is a grouped minimum,
    combined before the shuffle, and a join, which adaptive execution splits at a hub.
    Each is written to the shared folder, so a lost executor costs one rewrite. Links
    with a missing end only name the other end. Returns (node, label).
    """
    ends = edges.select(F.col(src).alias("node"), F.col(dst).alias("near"))
    nodes = ends.select("node").unionByName(ends.select(F.col("near").alias("node"))).dropna().distinct()
    links = ends.filter(F.col("node") != F.col("near"))
    links = links.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near")).distinct()
    links, folder = staged(links, "components")
    content = [F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))]
    before = links.agg(*content).first()
    while True:
        links, rewritten = staged(_hook_smaller(_hook_larger(links)), "components")
        remove_work_dir(edges.sparkSession, folder)
        folder, after = rewritten, links.agg(*content).first()
        if after == before:
            break
        before = after
    return nodes.join(links, "node", "left").select("node", F.coalesce("near", "node").alias("label"))


def transfer_network_components(pairs: DataFrame) -> DataFrame:
    """One row per account seen on either side of a pair: its component (the smallest
    account id in it, code-point order) and the component's size."""
    labels = connected_components(pairs, "customer_id", "counterparty_id")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("account_id"), F.col("label").alias("component_id"), "component_size"
    )
