"""Connected groups of services linked by shared phones or provisioning codes.

Services and their link keys form a bipartite graph.  Labels start as each
service's own id and shrink until nothing changes: every key takes the
smallest label of its services, every service takes the smallest label of its
keys, and then jumps to its label's own label.  After convergence every
service of a connected group carries the group's smallest id.

Each round is two shuffled aggregations and three joins; the label table is
checkpointed every round so that lineage stays short and a lost executor
recomputes one round, not the whole history of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineledger.functions import upper_key


def service_links(services: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): distinct service ids and (service, key) link rows."""
    rows = services.where(F.col("service_id").isNotNull())
    nodes = rows.select(F.col("service_id").alias("node")).distinct()
    by_phone = rows.where(F.col("phone_nm").isNotNull() & F.col("brand_ds").isNotNull()).select(
        F.col("service_id").alias("node"),
        F.lit(0).alias("kind"),
        F.col("phone_nm").alias("k1"),
        F.col("brand_ds").alias("k2"),
    )
    by_code = rows.where(F.col("fix_access.provisioning_code").isNotNull()).select(
        F.col("service_id").alias("node"),
        F.lit(1).alias("kind"),
        upper_key("fix_access.provisioning_code").alias("k1"),
        F.lit("").alias("k2"),
    )
    edges = by_phone.unionByName(by_code).distinct()
    return nodes, edges


def connected_groups(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Per node: GROUP_ID (smallest node id of its group) and GROUP_SIZE.

    Runs until the labels stop changing; ``max_rounds`` only guards against a
    runaway input and raises instead of returning a partial answer.
    """
    key = ["kind", "k1", "k2"]
    # Every round joins the edges twice; they are materialised once instead of
    # being derived from the services again in each round.
    edges = edges.select("node", *key).checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        key_min = edges.join(labels, "node").groupBy(*key).agg(F.min("label").alias("key_label"))
        offered = edges.join(key_min, key).groupBy("node").agg(F.min("key_label").alias("offer"))
        stepped = labels.join(offered, "node", "left").select(
            "node",
            F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
        )
        # Pointer jumping: a label is itself a node of the same group, so a
        # node may take its label's label.  Chains then shrink geometrically
        # instead of by one hop per round.
        hop = stepped.select(F.col("node").alias("via"), F.col("label").alias("via_label"))
        updated = (
            stepped.join(hop, stepped["label"] == hop["via"], "left")
            .select(
                "node",
                F.least(F.col("label"), F.coalesce(F.col("via_label"), F.col("label"))).alias("label"),
                "old",
            )
            .withColumn("moved", F.col("label") < F.col("old"))
            .drop("old")
            .checkpoint()
        )
        changed = updated.where(F.col("moved")).limit(1).count()
        labels = updated.select("node", "label")
        if changed == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"groups did not converge in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("GROUP_SIZE"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("SERVICE_ID"), F.col("label").alias("GROUP_ID"), "GROUP_SIZE"
    )
