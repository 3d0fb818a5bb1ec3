"""Near-duplicate document detection with SimHash (Charikar, 2002) and exact, tiled fingerprint comparison.

Fingerprints are deduplicated and then split into tiles that each have a single popcount. Two tiles are compared, using
XOR and bit counts, only if their popcounts differ by at most the Hamming radius.

That alone would still compare half of all pairs, so tiles are built within LSH buckets (the ``lane`` column). Two
fingerprints within radius ``r`` match exactly on ``k`` of ``r + k`` bit blocks (Manku et al., 2007). A band selects
some bits from ``k`` blocks, and a bucket holds the fingerprints that match on that band. There are no false negatives,
and bands use more bits and more blocks as the corpus grows to keep the bucket size stable.
"""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.llm.components import (
    EDGE_SCHEMA,
    SpanningForest,
    with_connected_components,
)
from airwarden.llm.rows import (
    GROUP_SIZE_COLUMN,
    document_key,
    salted_join_groups,
    pack_columns,
    unpack_columns,
)
from airwarden.llm.texts import (
    WHITESPACE,
    Words,
    make_translation_table,
    make_chunked_text_udf,
)
from airwarden.operators.joins import join_lookup
from airwarden.sources.files import Scratch, materialize

_WHITESPACE_TRANSLATION = make_translation_table(WHITESPACE)
_SEED = 42
# Bits are counted in four 16-bit counters packed into a uint64. This batch size keeps the counters from overflowing.
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_PACKED_UINT16_ONES = np.uint64(0x0001_0001_0001_0001)
_MIN_BAND_BITS = 3
_MAX_BAND_BLOCKS = 4
_STRIP_CELLS = 1 << 16


def simhash_fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is set if it is set in the XXH64 of more than
    half of the shingles, including duplicates. A text with fewer than ``shingle_words`` words is a single shingle, and
    a null or blank text has fingerprint 0.
    """
    return make_chunked_text_udf(
        functools.partial(_compute_fingerprints, shingle_words), "bigint"
    )(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 4_096,
    lane_size: int = 16_384,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``; blank texts get no special
    treatment. Matching uses only the text, and duplicate rows are preserved in the output. ``component_id`` is null
    only if all ids in the component are null. ``document`` is the row's ``document_key``, and ``root`` identifies the
    component independently of ids. ``tile_size`` and ``lane_size`` are the target fingerprint counts per tile and per
    LSH bucket. They control how the work is partitioned and never affect the result.
    """
    fingerprints = docs.select(
        F.col(id_col).alias("id"),
        document_key(id_col, text_col).alias("document"),
        simhash_fingerprint(F.col(text_col), shingle_words).alias("node"),
    )
    fingerprints = materialize(fingerprints)
    with Scratch() as scratch:
        nodes = fingerprints.groupBy("node").agg(
            F.min("id").alias("least_id"), F.count("*").alias(GROUP_SIZE_COLUMN)
        )
        nodes = scratch.materialize(nodes)
        masks = build_band_masks(nodes.count(), max_distance, lane_size)
        pairs = _build_candidate_tile_pairs(
            nodes.select("node"), masks, max_distance, tile_size, scratch
        )
        components = with_connected_components(
            nodes,
            pairs.mapInArrow(
                functools.partial(_compare_tiles, max_distance), EDGE_SCHEMA
            ),
        )
    return salted_join_groups(
        fingerprints, components, "node", F.col("document")
    ).select(
        F.col("id").alias(id_col),
        F.col("node").alias("fingerprint"),
        "component_id",
        "root",
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options: int
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``find_near_duplicate_groups`` group, preserving all columns."""
    groups = find_near_duplicate_groups(
        docs, id_col=id_col, text_col=text_col, **options
    )
    min_id_rows = groups.where(F.col(id_col).eqNullSafe(F.col("component_id")))
    canonical_keys = (
        min_id_rows.groupBy("root")
        .agg(F.min("document").alias("document"))
        .select("document.*")
    )
    # Duplicates are dropped map-side and the join reuses the dedup partitioning, so texts are shuffled only once. This
    # requires flat keys: a struct key would be cast to the stored type, whose fields are nullable, and be reshuffled.
    join_keys = {
        name: document_key(id_col, text_col)[name] for name in canonical_keys.columns
    }
    return unpack_columns(
        pack_columns(docs, **join_keys)
        .dropDuplicates(list(join_keys))
        .join(canonical_keys, list(join_keys))
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts, _WHITESPACE_TRANSLATION)
    text_indices, shingle_starts, shingle_ends = words.windows(shingle_words)
    data = words.data.tobytes()
    bit_counts = np.zeros((len(texts), 4, 16), np.int64)
    for start in range(0, len(text_indices), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        spans = map(
            slice,
            (words.spaces[shingle_starts[batch]] + 1).tolist(),
            words.spaces[shingle_ends[batch]].tolist(),
        )
        digests = map(
            xxhash.xxh64_intdigest,
            map(data.__getitem__, spans),
            itertools.repeat(_SEED),
        )
        hashes = np.fromiter(digests, np.uint64, len(text_indices[batch]))
        text_starts = np.flatnonzero(np.diff(text_indices[batch], prepend=-1))
        sums = np.stack(
            [
                np.add.reduceat(
                    hashes >> np.uint64(bit) & _PACKED_UINT16_ONES, text_starts
                )
                for bit in range(16)
            ]
        )
        bit_counts[text_indices[batch][text_starts]] += (
            sums.view("<u2").reshape(16, -1, 4).transpose(1, 2, 0)
        )
    majority_bits = (
        2 * bit_counts.reshape(-1, 64)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def build_band_masks(count: int, radius: int, lane_size: int) -> list[int]:
    """Build band masks for ``count`` distinct fingerprints so that any two within the radius match on at least one.

    More blocks per band mean fewer comparisons but more copies of each fingerprint. The cheapest trade-off is chosen.
    """
    target_bits = max(_MIN_BAND_BITS, (count // lane_size).bit_length())

    def build_masks(blocks_per_band: int) -> list[int]:
        block_width = 64 // (radius + blocks_per_band)
        block_mask = (
            1 << min(block_width, math.ceil(target_bits / blocks_per_band))
        ) - 1
        bands = itertools.combinations(range(radius + blocks_per_band), blocks_per_band)
        return [
            sum(block_mask << block * block_width for block in band) for band in bands
        ]

    def estimate_cost(masks: list[int]) -> int:
        return len(masks) * (lane_size + (count >> masks[0].bit_count()))

    return min(map(build_masks, range(1, _MAX_BAND_BLOCKS + 1)), key=estimate_cost)


def _build_candidate_tile_pairs(
    nodes: DataFrame, masks: list[int], radius: int, tile_size: int, scratch: Scratch
) -> DataFrame:
    """Return the ``left`` and ``right`` fingerprint arrays of each tile pair that may contain a match.

    Fingerprints with the same bucket and popcount are hash-partitioned into as many tiles as needed. Each pair is
    joined on its right tile, so a skewed bucket is spread across many tasks.
    """
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    bucket_ids = F.transform(
        F.lit(signed_masks),
        lambda mask: F.xxhash64(mask, F.col("node").bitwiseAND(mask)),
    )
    bucketed_nodes = nodes.select(
        "node", F.explode(bucket_ids).alias("lane"), F.bit_count("node").alias("ones")
    )
    tile_counts = scratch.materialize(
        bucketed_nodes.groupBy("lane", "ones").agg(
            F.ceil(F.count("*") / tile_size).alias("tiles")
        )
    )
    tiled_nodes = join_lookup(bucketed_nodes, tile_counts, ["lane", "ones"]).withColumn(
        "tile", F.pmod(F.xxhash64("node"), F.col("tiles"))
    )
    tiles = scratch.materialize(
        tiled_nodes.groupBy("lane", "ones", "tile").agg(
            F.collect_list("node").alias("right")
        )
    )

    left_tiles = tiles.select(
        "lane",
        F.struct("ones", "tile").alias("own"),
        F.col("right").alias("left"),
        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
    )
    first_right_tile = F.when(
        F.col("ones") == F.col("own.ones"), F.col("own.tile")
    ).otherwise(0)
    candidates = join_lookup(left_tiles, tile_counts, ["lane", "ones"]).withColumn(
        "tile", F.explode(F.sequence(first_right_tile, F.col("tiles") - 1))
    )
    return candidates.join(tiles.hint("merge"), ["lane", "ones", "tile"]).select(
        "left", "right"
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare tiles in chunks that fit the CPU cache, emitting only a spanning forest of the matching pairs."""
    for batch in batches:
        forest = SpanningForest()
        for left_tile, right_tile in zip(batch["left"], batch["right"], strict=True):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            chunk_size = max(1, _STRIP_CELLS // len(right))
            for start in range(0, len(left), chunk_size):
                differing_bits = (left[start : start + chunk_size, None] ^ right).view(
                    np.uint64
                )
                rows, columns = np.divmod(
                    np.flatnonzero(np.bitwise_count(differing_bits) <= radius),
                    len(right),
                )
                a, b = left[start + rows], right[columns]
                forest.add(a[a != b], b[a != b])
        yield forest.to_batch()
