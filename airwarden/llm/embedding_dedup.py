"""Near-duplicate vector detection using product quantization, with every link verified by exact cosine similarity.

Each vector is assigned to its nearest inverted list and probes the nearest few. Candidates are selected by lookup-table
distance, with each member's quantization error as a margin, so a link is missed only if neither vector probes the
other's list. Probes are shuffled as sketches one eighth the size of the vector, and the sketch error widens the margin.
A full vector is shuffled only to lists where it has a candidate. Pairs are never shuffled: each task returns link
counts and a spanning forest.
"""

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airwarden.llm.components import SpanningForest, with_connected_components
from airwarden.llm.quantizer import Quantizer, encode_sketches, decode_sketches
from airwarden.llm.rows import GROUP_SIZE_COLUMN, salted_join_groups
from airwarden.llm.texts import as_lists, to_utf8_buffer
from airwarden.sources.files import Scratch, materialize

_MATCH_SCHEMA = "node bigint, links bigint, root bigint"
_VECTOR_BATCH_SIZE = 1_024
_QUERY_BATCH_SIZE = 256
_QUERY_TILES = 4
_ROUNDING_MARGIN = 1e-2


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    sample_values: int = 1 << 21,
    tile_size: int = 2_048,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` (the minimum id in its connected component) and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``. The index is fitted
    on a sample of at most ``sample_values`` coordinates and contains every vector. It probes enough lists to reach
    ``recall`` for pairs exactly at the threshold; recall is higher for closer pairs. Large lists are split into tiles
    of ``tile_size``.

    Vectors that are null, empty, zero or contain a null or non-finite value have no links, and vectors of different
    dimensions are never linked. Every row counts as a vector, so duplicate rows link to each other and are kept or
    dropped together.
    """
    vector = F.col(vector_col)
    hashed_df = vectors.select(
        F.col(id_col).alias("id"),
        vector.alias("vector"),
        F.when(_is_finite_nonzero(vector), F.unhex(F.md5(vector.cast("string")))).alias(
            "digest"
        ),
    )
    with Scratch() as scratch:
        hashed_df = scratch.materialize(hashed_df)
        ids = materialize(hashed_df.select("id", "digest"))
        distinct_df = hashed_df.dropna(subset="digest").groupBy("digest")
        distinct_df = distinct_df.agg(
            F.first("vector").alias("vector"),
            F.min("id").alias("least_id"),
            F.count("*").alias(GROUP_SIZE_COLUMN),
        )
        distinct_df = scratch.advance(
            distinct_df.withColumn("node", F.monotonically_increasing_id())
        )

        matches = vectors.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0)
        for dim, count in (
            distinct_df.groupBy(F.size("vector")).count().where("count > 1").collect()
        ):
            same_dim_df = distinct_df.where(F.size("vector") == dim)
            sample = _sample_vectors(same_dim_df, count, max(2, sample_values // dim))
            quantizer = Quantizer.fit(
                _normalize_vectors(sample), count, min_cosine, recall, seed
            )
            matches = matches.union(
                _find_similar_vectors(
                    same_dim_df, quantizer, min_cosine, tile_size, scratch
                )
            )
        matches = scratch.materialize(matches)

        nodes = distinct_df.drop("vector").join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        edges = (
            matches.where("root < node")
            .select(F.col("node").alias("high"), F.col("root").alias("low"))
            .distinct()
        )
        components = with_connected_components(nodes, edges)

    valid_df = salted_join_groups(
        ids.dropna(subset="digest"), components, "digest", F.col("id")
    ).select(
        "id",
        (F.col(GROUP_SIZE_COLUMN) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        "component_id",
    )
    invalid_df = ids.where(F.col("digest").isNull()).select(
        "id", F.lit(0).cast("long"), "id"
    )
    is_canonical = F.col("id").eqNullSafe(F.col("component_id"))
    return valid_df.union(invalid_df).select(
        F.col("id").alias(id_col), "n_links", "component_id", is_canonical.alias("kept")
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _sample_vectors(
    distinct_df: DataFrame, total_count: int, sample_size: int
) -> np.ndarray:
    """Sample the vectors with the smallest digests.

    Digests are uniformly distributed, so a threshold prefilters the input to about twice the sample size.
    """
    threshold = min(
        (2 * sample_size + 100 << 128) // total_count, (1 << 128) - 1
    ).to_bytes(16)
    sample_df = (
        distinct_df.where(F.col("digest") <= F.lit(threshold))
        .orderBy("digest")
        .limit(sample_size)
    )
    return _to_matrix(sample_df.select("vector").toArrow()["vector"])


def _find_similar_vectors(
    distinct_df: DataFrame,
    quantizer: Quantizer,
    min_cosine: float,
    tile_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Find candidate pairs using quantization codes and sketches, then verify them by exact cosine similarity."""
    quantizer_bc = distinct_df.sparkSession.sparkContext.broadcast(quantizer)

    @F.arrow_udf("lists array<int>, codes array<tinyint>, error float, sketch binary")
    def encode(vectors: pa.Array) -> pa.Array:
        starts = range(0, len(vectors), _VECTOR_BATCH_SIZE)
        return pa.concat_arrays(
            [
                _quantize_vectors(
                    quantizer_bc.value, vectors[start : start + _VECTOR_BATCH_SIZE]
                )
                for start in starts
            ]
        )

    def screen(members: pa.Table, queries: pa.Table) -> pa.Table:
        return _screen_candidates(members, queries, quantizer_bc.value, min_cosine)

    def verify(members: pa.Table, queries: pa.Table) -> pa.Table:
        return _verify_candidates(members, queries, quantizer_bc, min_cosine)

    assigned_list = F.col("lists")[0]
    encoded_df = scratch.materialize(
        distinct_df.select("node", encode("vector").alias("code")).select(
            "node", "code.*"
        )
    )
    members = encoded_df.select("node", "codes", "error", assigned_list.alias("list"))
    probes = encoded_df.select("node", "sketch", F.explode("lists").alias("list"))
    screened_df = _apply_to_tile_pairs(
        members, probes, screen, "node bigint, list int", tile_size, scratch
    )
    shortlist = scratch.materialize(
        screened_df.groupBy("node").agg(F.collect_set("list").alias("near_lists"))
    )

    candidates = shortlist.join(encoded_df.drop("sketch"), "node").join(
        distinct_df.select("node", "vector", GROUP_SIZE_COLUMN), "node"
    )
    candidates = scratch.materialize(candidates.withColumn("own_list", assigned_list))
    queries = candidates.select(
        "node",
        "vector",
        GROUP_SIZE_COLUMN,
        "own_list",
        F.explode("near_lists").alias("list"),
    )
    return _apply_to_tile_pairs(
        candidates.withColumnRenamed("own_list", "list"),
        queries,
        verify,
        _MATCH_SCHEMA,
        tile_size,
        scratch,
    )


def _apply_to_tile_pairs(
    members: DataFrame,
    queries: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Cogroup each tile of a ``list``'s members with each tile of the queries that probe it, and apply ``func``."""
    combined_df = members.selectExpr("list", "true AS is_member").union(
        queries.selectExpr("list", "false")
    )
    # Small enough to broadcast: one row per list, and the sample size bounds the number of lists.
    tile_counts = combined_df.groupBy("list").agg(
        F.ceil(F.count_if("is_member") / tile_size).alias("member_tiles"),
        F.ceil(F.count_if(~F.col("is_member")) / (_QUERY_TILES * tile_size)).alias(
            "query_tiles"
        ),
    )
    tile_counts = F.broadcast(
        scratch.materialize(tile_counts.where("member_tiles > 0 AND query_tiles > 0"))
    )

    def assign_tiles(df: DataFrame, tile_col: str, other_tile_col: str) -> DataFrame:
        salted_df = df.join(tile_counts, "list").withColumn(
            tile_col, F.pmod(F.xxhash64("node"), F.col(f"{tile_col}s"))
        )
        return salted_df.withColumn(
            other_tile_col,
            F.explode(F.sequence(F.lit(0), F.col(f"{other_tile_col}s") - 1)),
        ).drop(f"{tile_col}s", f"{other_tile_col}s")

    group_keys = ["list", "member_tile", "query_tile"]
    member_groups = assign_tiles(members, "member_tile", "query_tile").groupBy(
        *group_keys
    )
    query_groups = assign_tiles(
        queries.toDF(*queries.columns), "query_tile", "member_tile"
    ).groupBy(*group_keys)
    return member_groups.cogroup(query_groups).applyInArrow(func, schema)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pa.chunked_array(lists)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(lists), -1)
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which preserves cosines and prevents overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _quantize_vectors(quantizer: Quantizer, vectors: pa.Array) -> pa.Array:
    unit_vectors = _normalize_vectors(_to_matrix(vectors))
    (lists, codes, errors), sketches = quantizer.encode(unit_vectors), encode_sketches(
        unit_vectors
    )
    sketch_array = pa.Array.from_buffers(
        pa.binary(sketches.shape[1]),
        len(unit_vectors),
        [None, pa.py_buffer(sketches.tobytes())],
    )
    columns = [
        as_lists(lists),
        as_lists(codes.view(np.int8)),
        errors,
        sketch_array.cast(pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["lists", "codes", "error", "sketch"])


def _candidate_radius(members: pa.Table, min_cosine: float) -> np.ndarray:
    """Return the maximum distance from each member's quantized vector to any linked vector, as a column vector."""
    return (
        math.sqrt(2 - 2 * min_cosine) + members["error"].to_numpy() + _ROUNDING_MARGIN
    )[:, None]


def _screen_candidates(
    members: pa.Table, queries: pa.Table, quantizer: Quantizer, min_cosine: float
) -> pa.Table:
    """Return the queries and members of a tile pair that form candidate pairs. ``list`` is null for members."""
    is_candidate = np.zeros(members.num_rows, bool)
    has_candidate = np.zeros(queries.num_rows, bool)
    if members.num_rows and queries.num_rows:
        codes = _to_matrix(members["codes"]).view(np.uint8)
        radius = _candidate_radius(members, min_cosine)
        member_nodes = members["node"].to_numpy()
        query_nodes = queries["node"].to_numpy()
        sketches = to_utf8_buffer(queries["sketch"].combine_chunks())[0].reshape(
            queries.num_rows, -1
        )
        for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            unit_vectors, errors = decode_sketches(
                sketches[batch], quantizer.centroids.shape[1]
            )
            is_near = (
                quantizer.squared_distances(
                    codes, members["list"][0].as_py(), unit_vectors
                )
                <= (radius + errors) ** 2
            )
            is_near &= member_nodes[:, None] != query_nodes[batch]
            is_candidate |= is_near.any(axis=1)
            has_candidate[batch] = is_near.any(axis=0)
    candidates = queries.select(["node", "list"]).filter(has_candidate), members.select(
        ["node"]
    ).filter(is_candidate)
    return pa.concat_tables(candidates, promote_options="default")


def _verify_candidates(
    members: pa.Table, queries: pa.Table, quantizer_bc: Broadcast, min_cosine: float
) -> pa.Table:
    """Verify a tile pair's candidates and return each linked node's matching row count and spanning forest root."""
    forest = SpanningForest()
    nodes = [np.empty(0, np.int64)]
    link_counts = [np.empty(0, np.int64)]
    if members.num_rows and queries.num_rows:
        member_nodes = members["node"].to_numpy()
        query_nodes = queries["node"].to_numpy()
        member_links = np.zeros(len(member_nodes), np.int64)
        query_links = np.zeros(len(query_nodes), np.int64)
        member_copies = members[GROUP_SIZE_COLUMN].to_numpy()
        query_copies = queries[GROUP_SIZE_COLUMN].to_numpy()
        for member_idx, query_idx in _links(
            members, queries, quantizer_bc.value, min_cosine
        ):
            np.add.at(member_links, member_idx, query_copies[query_idx])
            np.add.at(query_links, query_idx, member_copies[member_idx])
            forest.add(member_nodes[member_idx], query_nodes[query_idx])
        nodes = [member_nodes, query_nodes]
        link_counts = [member_links, query_links]
    nodes = np.concatenate(nodes)
    link_counts = np.concatenate(link_counts)
    nodes = nodes[link_counts > 0]
    link_counts = link_counts[link_counts > 0]
    leaves, roots = forest.stars()
    columns = [
        np.append(nodes, leaves),
        np.append(link_counts, np.zeros_like(leaves)),
        np.append(nodes, roots),
    ]
    return pa.table(columns, names=["node", "links", "root"])


def _links(
    members: pa.Table, queries: pa.Table, quantizer: Quantizer, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of linked members and queries. A pair found in both directions is reported only once."""
    member_vectors = _rescale_vectors(_to_matrix(members["vector"]))
    query_vectors = _rescale_vectors(_to_matrix(queries["vector"]))
    member_norms = np.linalg.norm(member_vectors, axis=1)
    query_norms = np.linalg.norm(query_vectors, axis=1)
    member_nodes = members["node"].to_numpy()
    query_nodes = queries["node"].to_numpy()
    codes = _to_matrix(members["codes"]).view(np.uint8)
    probed_lists = _to_matrix(members["lists"])
    assigned_lists = queries["own_list"].to_numpy()
    squared_radius = _candidate_radius(members, min_cosine) ** 2

    for start in range(0, len(query_nodes), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        unit_vectors = query_vectors[batch] / query_norms[batch, None]
        is_candidate = (
            quantizer.squared_distances(codes, probed_lists[0, 0], unit_vectors)
            <= squared_radius
        )
        is_candidate &= member_nodes[:, None] != query_nodes[batch]
        candidate_rows = np.flatnonzero(is_candidate.any(axis=1))
        candidate_cols = np.flatnonzero(is_candidate.any(axis=0))
        dot_products = (
            member_vectors[candidate_rows] @ query_vectors[start + candidate_cols].T
        )
        cosines = dot_products / np.outer(
            member_norms[candidate_rows], query_norms[start + candidate_cols]
        )
        rows, cols = np.nonzero(
            is_candidate[np.ix_(candidate_rows, candidate_cols)]
            & (cosines >= min_cosine)
        )
        rows, cols = candidate_rows[rows], start + candidate_cols[cols]
        is_mutual = functools.reduce(
            np.logical_or,
            (lists[rows] == assigned_lists[cols] for lists in probed_lists.T),
        )
        should_emit = ~is_mutual | (query_nodes[cols] < member_nodes[rows])
        yield rows[should_emit], cols[should_emit]
