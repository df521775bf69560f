"""Session settings the jobs are designed for.

The library never changes a session by itself; ``configure`` applies these to
a builder when the caller wants them.  Values are starting points for large
clusters: size ``spark.sql.shuffle.partitions`` to roughly the shuffled bytes
divided by 128 MB and let adaptive execution coalesce and split from there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan at runtime from measured sizes: coalesce small partitions, split
    # skewed join partitions, turn joins into broadcasts only when measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Static broadcasts only below this estimated size; lookups that grow with
    # the customer count fall back to shuffled joins above it.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Strict casts and date parsing are part of the jobs' semantics.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply the recommended settings (and ``overrides``) to a session builder."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
