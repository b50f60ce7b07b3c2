"""Group near-duplicates by 64-bit SimHash fingerprint, using meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance d if and only if some value is within half of d of both. Each distinct
fingerprint is expanded to all variants in its Hamming ball of that radius, and fingerprints that share a variant
are linked. However many duplicates a text has, the number of fingerprints per variant is bounded by the ball size:
65 for a distance of 2.

Texts are tokenised on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle size forms a single
shingle. Null and blank texts have fingerprint 0 and are linked like any other. Grouping is transitive.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    isnull,
    nth_value,
    struct,
)

from pageloom.llm.components import connected_components
from pageloom.llm.frames import null_to_empty, row_hash, row_key, checkpoint_table
from pageloom.operators.skew import skew_join

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_MAX_DISTANCE = 6


def group_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `fingerprint` (a signed long) and `component_id` of each input row.

    `component_id` is the smallest id in the row's group, and is null only if every id in the group is null. Rows
    that share an id are linked by text only. No other columns are read, and empty input returns no rows.
    """
    fingerprints = _checkpoint_fingerprints(docs, shingle_size, id_col, text_col)
    return skew_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        ["fingerprint"],
    ).select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the smallest id, breaking ties by content."""
    representatives = _find_group_representatives(
        _checkpoint_fingerprints(docs, shingle_size, id_col, text_col), max_distance
    )
    key = row_key(id_col, text_col)
    rows = docs.select(
        struct("*").alias("row"), key.alias("leader"), row_hash(docs).alias("tie")
    )
    # Spark also applies this window limit before the shuffle, so heavily duplicated rows don't create a hot key.
    row_number = F.row_number().over(Window.partitionBy("leader").orderBy("tie"))
    deduplicated = rows.withColumn("place", row_number).filter("place = 1")
    return deduplicated.join(
        representatives.select("leader").distinct(), "leader"
    ).select("row.*")


def simhash(text: Column, shingle_size: int = 3) -> Column:
    """Compute a text's SimHash: each bit is set if it is set in more than half of the shingles' XXH64 hashes."""
    if shingle_size < 1:
        raise ValueError("a shingle has at least one word")

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text.as_py() or b"", shingle_size) for text in texts
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_fingerprints(text.cast("binary"))


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return enough (`hub`, `fingerprint`) edges to give the same components as all pairs within `max_distance`.

    `fingerprints` must be distinct. Fingerprints that share a variant are paired only with the one nearest to that
    variant, the hub. Whenever two of them are within range through the variant, the hub is within range of both.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(
            f"balls are practical only for distances from 0 to {_MAX_DISTANCE}"
        )
    radius = (max_distance + 1) // 2
    masks = [
        sum(1 << bit for bit in bits)
        for size in range(radius + 1)
        for bits in combinations(range(64), size)
    ]
    mask_literals = ", ".join(
        f"{mask}L" for mask in np.array(masks, np.uint64).view(np.int64)
    )
    variants = fingerprints.selectExpr(
        "fingerprint", f"explode(array({mask_literals})) AS flipped"
    )
    variants = variants.selectExpr("fingerprint ^ flipped AS variant", "flipped")
    distance_window = Window.partitionBy("variant").orderBy(
        bit_count("flipped"), "flipped"
    )
    with_nearest = variants.withColumn(
        "nearest", nth_value("flipped", 1).over(distance_window)
    )
    pairs = with_nearest.filter("flipped != nearest").selectExpr(
        "variant ^ nearest AS hub", "variant ^ flipped AS fingerprint"
    )
    return pairs.distinct().filter(f"bit_count(hub ^ fingerprint) <= {max_distance}")


def _checkpoint_fingerprints(
    docs: DataFrame, shingle_size: int, id_col: str, text_col: str
) -> DataFrame:
    fingerprint = simhash(null_to_empty(text_col), shingle_size)
    return checkpoint_table(
        docs.select(
            row_key(id_col, text_col).alias("key"), fingerprint.alias("fingerprint")
        ),
        "fingerprints",
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct fingerprint to `leader`, the smallest row key in its group, with null ids sorted last."""
    min_key = F.min(struct(isnull("key.id").alias("has_no_id"), "key")).alias("first")
    distinct = checkpoint_table(
        fingerprints.groupBy("fingerprint").agg(min_key), "distinct-fingerprints"
    )
    components = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "component")
    linked = checkpoint_table(
        components.join(distinct, "fingerprint"), "linked-fingerprints"
    )
    representatives = linked.groupBy("component").agg(
        F.min("first").alias("group_first")
    )
    joined = distinct.join(
        skew_join(linked.drop("first"), representatives, ["component"]),
        "fingerprint",
        "left",
    )
    return joined.select(
        "fingerprint", coalesce("group_first", "first")["key"].alias("leader")
    )


def _compute_fingerprint(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_size, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
