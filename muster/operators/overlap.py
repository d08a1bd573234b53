"""Find collections with similar membership using fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.scaling.joins import broadcast_if_small
from muster.scaling.ranking import top_k_per_group
from muster.storage.scratch import materialize

# Two collections form a candidate pair if their bottom-k MinHash signatures share a hash. k is
# chosen so that a pair at the overlap threshold is missed with at most this probability.
MISS_PROBABILITY = 1e-7

# Sketches are exact for collections with fewer than 2^13 members. Above that, the overlap estimate
# has a standard error of at most 0.006.
SKETCH_PRECISION = 13


def estimate_collection_overlap(
    memberships: DataFrame, min_overlap: float = 0.15
) -> DataFrame:
    """Find collection pairs with an estimated Jaccard similarity of at least ``min_overlap``.

    MinHash generates candidate pairs and theta sketches estimate their similarity. Both reduce
    each collection to a fixed size before any shuffle, avoiding a self-join of the memberships.
    """
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    n_hashes = math.ceil(-math.log(MISS_PROBABILITY) / min_overlap)
    sketches = memberships.groupBy("collection_id").agg(
        F.count("*").alias("n_members"),
        F.theta_sketch_agg("device_id", SKETCH_PRECISION).alias("sketch"),
    )
    sketches = broadcast_if_small(materialize(sketches, "collection-sketches"))
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    # Size the union to hold all entries of both sketches. It then uses the same sample as the
    # intersection, so their ratio never exceeds 1.
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", SKETCH_PRECISION + 2)
    )
    return (
        _find_candidate_pairs(memberships, n_hashes)
        .join(sketches.toDF("collection_a", "n_members_a", "sketch_a"), "collection_a")
        .join(sketches.toDF("collection_b", "n_members_b", "sketch_b"), "collection_b")
        .withColumn("approx_overlap", intersection_size / union_size)
        .where(F.col("approx_overlap") >= min_overlap)
        .select(
            "collection_a",
            "collection_b",
            "n_members_a",
            "n_members_b",
            "approx_overlap",
        )
    )


def _find_candidate_pairs(memberships: DataFrame, n_hashes: int) -> DataFrame:
    member_hashes = memberships.select(
        "collection_id", F.xxhash64("device_id").alias("hash")
    )
    min_hashes = top_k_per_group(
        member_hashes, ["collection_id"], [F.col("hash")], n_hashes
    ).drop("place")
    return (
        min_hashes.toDF("collection_a", "hash")
        .join(min_hashes.toDF("collection_b", "hash"), "hash")
        .where(F.col("collection_a") < F.col("collection_b"))
        .drop("hash")
        .distinct()
    )
