"""Near-duplicate detection using SimHash, with candidates pruned by the pigeonring principle.

Each fingerprint is split into a ring of m segments. If two fingerprints differ in at most d bits, there is a
segment from which every chain of l consecutive segments differs in at most l * d / m bits (Qin and Xiao,
"Pigeonring: a principle for faster thresholded similarity search", 2018). With m = d + 1 that first segment matches
exactly, so it serves as the bucket key. The distance thresholds of the longer chains are used to split oversized
buckets without losing matches, and to prune candidate pairs in each bucket before all 64 bits are compared.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, count, islice, pairwise, repeat
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from mapweave.kernels.arrays import label_components
from mapweave.llm.batches import apply_in_chunks
from mapweave.llm.columns import let, row_key, sanitize_text
from mapweave.operators.balance import adaptive_join, unique_column_name
from mapweave.operators.components import connected_components
from mapweave.storage import materialize

_BITS, _SEED = 64, 42

# Number of fingerprints compared against the rest of their bucket in one vectorized step.
_BLOCK_SIZE = 256


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row of ``doc_id`` and ``text``.

    Words are split on ASCII whitespace and ASCII-lowercased. A fingerprint bit is set if it is set in more than
    half of the XXH64 hashes of the text's shingles; a text shorter than ``shingle_words`` is a single shingle.
    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in the
    connected component. Buckets larger than ``bucket_size`` are split, which does not affect the result.

    Null or blank texts have fingerprint 0 and are linked as usual. Texts are read once, never truncated and never
    shuffled. Every row gets a result, including duplicates; ``component_id`` is null only if every id in the group
    is null. Empty input produces empty output. Other columns are ignored.
    """
    grouped = _group_near_duplicates(docs, shingle_words, max_distance, bucket_size)
    return grouped.select(
        "row.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by :func:`near_duplicate_groups`.

    The row with the smallest id is kept (nulls last), with ties broken by text hash. The documents are shuffled
    only if the set of rows to drop is too large to broadcast.
    """
    key_col = unique_column_name("_row", docs)
    grouped = _group_near_duplicates(docs, shingle_words, max_distance, bucket_size)
    key_counts = grouped.groupBy(
        col("row").alias(key_col), expr("row = leader AS leads")
    ).count()
    duplicates = materialize(key_counts.where("NOT leads OR count > 1"), "surplus-rows")
    keyed = docs.withColumn(key_col, row_key())
    duplicate_leaders = duplicates.where("leads").select(key_col)
    deduped = adaptive_join(keyed, duplicates.select(key_col), key_col, "left_anti")
    if not duplicate_leaders.isEmpty():
        deduped = deduped.unionByName(
            adaptive_join(
                keyed, duplicate_leaders, key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduped.drop(key_col)


def fingerprint_links(
    fingerprints: DataFrame, max_distance: int = 4, bucket_size: int = 4096
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect distinct ``fingerprint`` values into near-duplicate groups.

    The connected components are the same as if every pair within ``max_distance`` were linked, but each bucket
    emits at most one edge per member, regardless of how many pairs match.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    chains = _chain_masks(max_distance + 1)
    keys = array(
        *(col("fingerprint").bitwiseAND(lit(int(mask))) for mask in chains[:, 0])
    )
    members = fingerprints.select("fingerprint", posexplode(keys).alias("start", "key"))
    members = members.select(
        "fingerprint", "start", xxhash64("start", "key").alias("bucket")
    )
    rebucketed = reduce(
        DataFrame.unionByName, _split_oversized_buckets(members, chains, bucket_size)
    )
    buckets = rebucketed.groupBy("start", "bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    return buckets.where("size(members) > 1").mapInArrow(
        partial(_link_buckets, chains), "a long, b long"
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each document's ``row`` key, ``fingerprint`` and ``leader`` (the key of its group's representative)."""
    fingerprint = apply_in_chunks(
        partial(_compute_fingerprints, shingle_words),
        "long",
        sanitize_text().cast("binary"),
    )
    rows = materialize(
        docs.select(row_key().alias("row"), fingerprint.alias("fingerprint")),
        "fingerprints",
    )
    min_key = F.min(struct(col("row.doc_id").isNull(), "row"))["row"]
    # Deduplicate fingerprints first so that exact duplicates add no cost to the similarity search.
    nodes = rows.groupBy("fingerprint").agg(
        min_key.alias("row"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes, "distinct-fingerprints")
    components = connected_components(
        fingerprint_links(nodes, max_distance, bucket_size)
    )
    labeled = adaptive_join(
        nodes,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    labeled = labeled.where("component IS NOT NULL OR copies > 1")
    labeled = labeled.withColumn("component", coalesce("component", "fingerprint"))
    with_leaders = adaptive_join(
        labeled, labeled.groupBy("component").agg(min_key.alias("leader")), "component"
    )
    grouped = adaptive_join(
        rows, with_leaders.select("fingerprint", "leader"), "fingerprint", "left"
    )
    return grouped.withColumn("leader", coalesce("leader", "row"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = np.zeros((len(texts), _BITS), bool)
    for i, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(islice(words, n, None) for n in range(min(shingle_words, len(words))))
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        bits[i] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(bits).view(np.int64))


def _chain_masks(n_segments: int) -> np.ndarray:
    """Return bitmasks where ``[start, n]`` covers ``n + 1`` segments from ``start`` and has distance threshold ``n``."""
    bounds = [_BITS * i // n_segments for i in range(n_segments + 1)]
    ring = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    chains = [
        list(accumulate(ring[start:] + ring[:start], or_))
        for start in range(n_segments)
    ]
    return np.array(chains, np.uint64).view(np.int64)


def _split_oversized_buckets(
    members: DataFrame, chains: np.ndarray, bucket_size: int
) -> Iterator[DataFrame]:
    """Iteratively split oversized buckets, yielding the members that need no further splitting in each round.

    A split partitions the varying bits of one chain into ``threshold + 1`` parts. Any pair within the chain's
    threshold matches exactly on at least one part, so it shares the sub-bucket keyed by that part's value.
    """
    bucket_cols = ["start", "bucket"]
    max_distance = len(chains) - 1
    for step in count(1):
        varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying")
        sizes = members.groupBy(*bucket_cols).agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized = materialize(
            sizes.where(
                f"size > {bucket_size} AND bit_count(varying) > {max_distance}"
            ),
            "buckets",
        )
        if oversized.isEmpty():
            yield members
            return
        threshold = min(step, max_distance)
        chain = get(lit(chains[:, threshold].tolist()), "start")
        splits = oversized.select(
            *bucket_cols,
            _split_mask(col("varying").bitwiseAND(chain), threshold + 1).alias("parts"),
        )
        members = adaptive_join(members, splits, bucket_cols, "left")
        yield members.where("parts IS NULL").drop("parts")
        exploded = members.select(
            *bucket_cols, "fingerprint", explode("parts").alias("part")
        )
        exploded = exploded.selectExpr(
            "fingerprint",
            "start",
            "xxhash64(bucket, part, fingerprint & part) AS bucket",
        )
        members = materialize(exploded, "bucket-members")


def _split_mask(mask: Column, n_parts: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin over ``n_parts`` masks, or return one zero mask if too few."""
    bit_masks = expr(
        f"transform(sequence(0, {_BITS - 1}), place -> shiftleft(1L, place))"
    )

    def distribute_bits(bits: Column) -> Column:
        def build_part_mask(part_index: int) -> Column:
            part_bits = F.filter(bits, lambda _, i: i % n_parts == part_index)
            return aggregate(part_bits, expr("0L"), lambda acc, bit: acc.bitwiseOR(bit))

        return when(
            size(bits) >= n_parts, array(*map(build_part_mask, range(n_parts)))
        ).otherwise(expr("array(0L)"))

    return let(
        F.filter(bit_masks, lambda bit: mask.bitwiseAND(bit) != 0), distribute_bits
    )


def _link_buckets(
    chains: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["members"].flatten().to_numpy()
        bounds = np.cumsum([0, *batch["members"].value_lengths().to_numpy()])
        roots = fingerprints.copy()
        for start, (low, high) in zip(batch["start"].to_numpy(), pairwise(bounds)):
            members = fingerprints[low:high]
            roots[low:high] = members[
                _local_groups(members.view(np.uint64), chains[start].view(np.uint64))
            ]
        yield pa.record_batch(
            {
                "a": roots[roots != fingerprints],
                "b": fingerprints[roots != fingerprints],
            }
        )


def _local_groups(members: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """Label each bucket member with its component's lowest index, linking pairs within every threshold of ``chain``."""
    labels = np.arange(len(members))
    first_threshold = min(1, len(chain) - 1)
    for low in range(0, len(members), _BLOCK_SIZE):
        differences = members[low : low + _BLOCK_SIZE, None] ^ members[low:]
        a, b = (
            low
            + np.argwhere(
                np.bitwise_count(differences & chain[first_threshold])
                <= first_threshold
            ).T
        )
        unlinked = (a < b) & (labels[a] != labels[b])
        a, b = a[unlinked], b[unlinked]
        # The longest chain covers the whole ring, so the last iteration checks the full Hamming distance.
        for threshold in range(first_threshold + 1, len(chain)):
            within_threshold = (
                np.bitwise_count((members[a] ^ members[b]) & chain[threshold])
                <= threshold
            )
            a, b = a[within_threshold], b[within_threshold]
        if len(a):
            labels = label_components(len(members), labels[a], labels[b])[labels]
    return labels
