"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints within Hamming distance ``r`` share a bit-flipped variant halfway between them.
Each distinct fingerprint therefore emits all variants in its Hamming ball of half that radius, and
fingerprints that share a variant are linked. A variant cannot become a hot key, because its number
of fingerprints is bounded by the size of the ball: 65 for a distance of two.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from layered_mart.llm.columns import make_text_udf
from layered_mart.operators.components import find_connected_components
from layered_mart.operators.dedupe import top_n_per_group
from layered_mart.operators.lookup import join_lookup
from layered_mart.storage.scratch import ScratchSpace, materialize

SHINGLE_WORDS, MAX_DISTANCE = 3, 2
HASH_SEED = 42
# Beyond this distance, each Hamming ball contains tens of thousands of variants.
MAX_HAMMING_DISTANCE = 4
_SHINGLE_BATCH_SIZE = 2**16 - 1


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per input row, with only ``doc_id``, its 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints that differ in at most ``max_distance`` bits are linked, and ``component_id`` is the
    smallest id in the connected component. Texts without words get fingerprint zero, which is linked like
    any other. Rows with null ids are linked too; ``component_id`` is null if all ids in the group are null.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        fingerprints = scratch.stage(
            docs.select("doc_id", _fingerprint_column(docs, shingle_words))
        ).rows
        members = materialize(_with_component_root(fingerprints, max_distance)).rows
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("lowest_id"), F.count("*").alias("size")
    )
    duplicate_groups = materialize(groups.filter("size > 1").drop("size")).rows
    return join_lookup(members, duplicate_groups, ["root"]).select(
        "doc_id", "fingerprint", coalesce("lowest_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with the input columns unchanged.

    Keeps the smallest id (nulls last), breaking ties by text hash. Rows with the same id and text are
    deduplicated. Texts are shuffled once, by id, so large groups are spread evenly across partitions.
    """
    row_key = concat_ws(":", "doc_id", xxhash64("text")).alias("identity")
    canonical_key = F.min(struct(isnull("doc_id"), "doc_id", "identity"))["identity"]
    with ScratchSpace(docs.sparkSession) as scratch:
        fingerprints = scratch.stage(
            docs.select("doc_id", row_key, _fingerprint_column(docs, shingle_words))
        ).rows
        groups = (
            _with_component_root(fingerprints, max_distance)
            .groupBy("root")
            .agg(canonical_key.alias("identity"))
        )
        keys_to_keep = materialize(groups.drop("root")).rows
    keyed_docs = docs.select(row_key, struct("*").alias("row"))
    keyed_docs = top_n_per_group(keyed_docs, ["identity"], [col("identity")], 1, "copy")
    return keyed_docs.join(keys_to_keep, "identity", "left_semi").select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return enough (``fingerprint``, ``hub``) pairs within ``max_distance`` to preserve the connected components.

    Fingerprints that share a variant are each paired with a single hub instead of with one another.
    For odd distances, the Hamming ball radius is rounded up, and the hub must be within the radius rounded down.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_HAMMING_DISTANCE}")
    variants = (
        fingerprints.select("fingerprint")
        .distinct()
        .select(
            "fingerprint",
            explode(_bit_flip_masks((max_distance + 1) // 2)).alias("flip"),
        )
        .selectExpr("flip", "fingerprint ^ flip AS variant")
    )
    # Recompute fingerprints after the shuffle so that neither they nor the window function's input are shuffled.
    variants = variants.repartition("variant").withColumn(
        "fingerprint", expr("variant ^ flip")
    )
    hub = expr(f"min(IF(bit_count(flip) <= {max_distance // 2}, fingerprint, NULL))")
    candidates = variants.select(
        "fingerprint", hub.over(Window.partitionBy("variant")).alias("hub")
    )
    return (
        candidates.filter("fingerprint != hub")
        .distinct()
        .filter(f"bit_count(fingerprint ^ hub) <= {max_distance}")
    )


def _bit_flip_masks(radius: int) -> Column:
    """Return an array of all 64-bit masks with at most ``radius`` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(64), count)
    ]
    return expr(
        f"array({', '.join(f'{mask}L' for mask in np.array(masks, np.uint64).view(np.int64))})"
    )


def _with_component_root(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the smallest fingerprint in the row's connected component."""
    roots = find_connected_components(
        find_near_duplicate_pairs(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return join_lookup(fingerprints, roots, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _fingerprint_column(docs: DataFrame, shingle_words: int) -> Column:
    simhash_udf = make_text_udf(
        docs.sparkSession, partial(_compute_simhashes, shingle_words), "bigint"
    )
    return simhash_udf("text").alias("fingerprint")


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Compute each text's SimHash, setting the bits that are set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle forms one shingle.
    """
    bits = np.zeros((len(texts), 64), bool)
    for text_index, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = (text or b"").lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(batch)
        bits[text_index] = 2 * bit_counts > n_shingles
    return pa.array(np.packbits(bits).view("<i8"))
