"""Merkle manifest for a dataset: a root hash that commits to every row, plus per-row inclusion proofs.

Each source has its own tree over its rows, and a top-level tree combines their subroots. Only every few levels are
persisted. The stored nodes under one node of the next stored level form an aligned subtree of bounded size, so a task
can recompute the intermediate levels, emit the sibling digests and discard the rest. Proofs are propagated top-down,
one subtree at a time. Leaf proofs, which are larger than the texts, are never shuffled.
"""

import functools
import itertools
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airwarden.functions.computed import with_computed_columns
from airwarden.llm.rows import unpack_columns
from airwarden.operators.sequences import Sequences
from airwarden.sources.files import Location, Scratch, new_scratch_path

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_EMPTY_PROOF_SQL = (
    "CAST(array() AS array<struct<before: array<string>, after: array<string>>>)"
)
_ROWS, _SOURCES = "rows", "sources"
_MIN_SLICE_ROWS = 2_000


def leaf_digest(*fields: Column) -> Column:
    """Return the SHA-256 of the concatenated fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    parts = []
    for text in (field.cast("string") for field in fields):
        parts += [
            F.coalesce(
                F.concat(F.octet_length(text).cast("string"), F.lit(":")), F.lit("-")
            ),
            text,
        ]
    return F.sha2(F.concat_ws("", *parts), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only if both are valid."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: _parent_digest(
            F.concat(step.before, F.array(node), step.after)
        ),
    )


def get_sibling_digests(proof: Column | str) -> Column:
    """Return a proof's sibling digests, ordered bottom-up and left to right within each level."""
    return F.flatten(F.transform(proof, lambda step: F.concat(step.before, step.after)))


def _parent_digest(child_digests: Column) -> Column:
    return F.sha2(F.concat_ws("", child_digests), 256)


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout: ``fanout`` children per parent, with one level stored every ``stride`` levels.

    A stored level has one row per node, with its ``tree``, ``position``, ``digest`` and the level's ``width``.
    """

    fanout: int = 16
    stride: int = 2

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.stride < 1:
            raise ValueError(
                f"a tree needs a fanout of at least 2 and a stride of at least 1: {self}"
            )

    @property
    def span(self) -> int:
        """Number of stored nodes in a full aligned subtree."""
        return self.fanout**self.stride

    def next_stored(self, nodes: DataFrame) -> DataFrame:
        """Compute the level ``stride`` levels up. A tree already reduced to one node keeps that node."""
        return self._subtrees(
            nodes.select("tree", "position", "digest", "width")
        ).select(
            "tree",
            "position",
            F.col(f"level_{self.stride}")[0].alias("digest"),
            F.expr(f"(width + {self.span - 1}) DIV {self.span}").alias("width"),
        )

    def hand_down(self, nodes: DataFrame, parents: DataFrame) -> DataFrame:
        """Derive each node's ``proof`` and ``subroot`` from its ancestor in the next stored level."""
        parent_proofs = parents.select(
            "tree", "position", "subroot", F.col("proof").alias("inherited")
        )
        subtrees = self._subtrees(nodes).join(parent_proofs, ["tree", "position"])

        def attach_proof_steps(node: Column, index: Column) -> Column:
            steps = F.array_compact(
                F.array(*(self._step(index, height) for height in range(self.stride)))
            )
            return F.struct(node.alias("node"), steps.alias("steps"))

        node_steps = subtrees.select(
            "tree",
            "subroot",
            "inherited",
            F.inline(F.transform("nodes", attach_proof_steps)),
        )
        return node_steps.select(
            "tree", "node.*", "subroot", F.concat("steps", "inherited").alias("proof")
        )

    def _subtrees(self, nodes: DataFrame) -> DataFrame:
        """Return one row per aligned subtree, with its ``nodes`` and the digests at each level."""
        node = F.struct("position", *nodes.drop("tree", "position", "width").columns)
        parent_position = F.expr(f"position DIV {self.span}").alias("position")
        subtrees = nodes.select("tree", "width", parent_position, node.alias("node"))
        grouped = subtrees.groupBy("tree", "position").agg(
            F.max("width").alias("width"),
            F.sort_array(F.collect_list("node")).alias("nodes"),
        )
        levels = grouped.withColumn("level_0", F.col("nodes.digest"))
        for height in range(self.stride):
            levels = with_computed_columns(
                levels, **{f"level_{height + 1}": self._level_above(height)}
            )
        return levels

    def _level_above(self, height: int) -> Column:
        level = F.col(f"level_{height}")
        group_starts = F.sequence(F.lit(1), F.size(level), F.lit(self.fanout))
        parents = F.transform(
            group_starts,
            lambda start: _parent_digest(F.slice(level, start, self.fanout)),
        )
        return F.when(self._has_parents(height), parents).otherwise(level)

    def _step(self, index: Column, height: int) -> Column:
        """Return the siblings of a node's ancestor at ``height`` in its subtree, or null if it is the tree's root."""
        level = F.col(f"level_{height}")
        ancestor = (index / self.fanout**height).cast("int")
        num_left_siblings = ancestor % self.fanout
        before = F.slice(
            level, ancestor - num_left_siblings + 1, num_left_siblings
        ).alias("before")
        after = F.slice(level, ancestor + 2, self.fanout - 1 - num_left_siblings).alias(
            "after"
        )
        return F.when(self._has_parents(height), F.struct(before, after))

    def _has_parents(self, height: int) -> Column:
        return F.col("width") > self.fanout**height


@dataclass(frozen=True)
class Manifest:
    """The stored levels of a dataset's Merkle trees. Create with ``write_manifest`` and load with ``open``."""

    folder: Location
    shape: TreeShape
    root: str | None
    """Root digest, or ``None`` for an empty dataset."""

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Manifest":
        folder = Location(spark, path)
        metadata = json.loads((folder / "manifest.json").read_text())
        return cls(folder, TreeShape(**metadata["shape"]), metadata["root"])

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return each row's id and ``keep`` columns with its ``leaf``, ``subroot``, ``root`` and inclusion ``proof``.

        A proof has one step per level from leaf to root, holding the siblings ``before`` and ``after`` the node. If
        ``ids`` (a single-column DataFrame) is given, only those rows get proofs and only their leaf-level subtrees are
        recomputed.
        """
        *lower_levels, top_level = self._stored(_SOURCES)
        proofs = top_level.withColumns(
            {"subroot": F.col("digest"), "proof": F.expr(_EMPTY_PROOF_SQL)}
        )
        for nodes in reversed(lower_levels):
            proofs = self.shape.hand_down(nodes, proofs)
        proofs = proofs.select(
            F.col("source").alias("tree"), F.lit(0).alias("position"), "digest", "proof"
        )
        proofs = proofs.withColumnRenamed("digest", "subroot")

        leaves, *upper_levels, _ = self._stored(_ROWS)
        for nodes in (*reversed(upper_levels), self._around(leaves, ids)):
            proofs = self.shape.hand_down(nodes, proofs)
        hash_cols = {
            "leaf": F.col("digest"),
            "subroot": F.col("subroot"),
            "root": F.lit(self.root).cast("string"),
        }
        return unpack_columns(
            proofs.where("is_wanted"), **hash_cols, proof=F.col("proof")
        )

    def damaged_nodes(self) -> DataFrame:
        """Return the ``level``, ``position`` and ``source`` of stored nodes that do not match their recomputed digests.

        ``forest`` is ``rows`` for a per-source tree and ``sources`` for the top-level tree. An empty result means the
        stored leaves hash to ``root``, so a trusted copy of the root kept elsewhere verifies all of them.
        """
        spark = self.folder.spark
        row_levels = self._stored(_ROWS)
        source_levels = self._stored(_SOURCES)
        root = spark.range(int(self.root is not None)).select(
            F.lit("").alias("tree"),
            F.col("id").alias("position"),
            F.lit(self.root).alias("digest"),
        )
        subroots = source_levels[0].selectExpr(
            "source AS tree", "0L AS position", "digest"
        )
        signed_dfs = []
        for forest, levels, expected_roots in (
            (_ROWS, row_levels, subroots),
            (_SOURCES, source_levels, root),
        ):
            checks = [
                (self.shape.next_stored(lower), upper)
                for lower, upper in itertools.pairwise(levels)
            ]
            for step, (recomputed, stored) in enumerate(
                [*checks, (levels[-1], expected_roots)], 1
            ):
                level = min(step, len(checks)) * self.shape.stride
                keys = (
                    f"'{forest}' AS forest",
                    f"{level} AS level",
                    "tree",
                    "position",
                    f"{step} AS step",
                    "digest",
                )
                signed_dfs += [
                    recomputed.selectExpr(*keys, "1 AS sign"),
                    stored.selectExpr(*keys, "-1 AS sign"),
                ]
        mismatches = _find_count_mismatches(
            functools.reduce(DataFrame.union, signed_dfs)
        )
        return mismatches.select(
            "forest", _decode_tree_key("tree"), "level", "position"
        ).distinct()

    def differences(self, df: DataFrame, *, source_col: str = "source") -> DataFrame:
        """Diff a dataset against the manifest, marking each differing ``source`` and id as missing, added or changed.

        ``missing_rows`` counts leaves with no matching row and ``added_rows`` counts rows with no matching leaf, so
        dropped or extra duplicates are detected too. Null ids and sources are treated as regular values. Only digests
        are shuffled.
        """
        leaves = self._stored(_ROWS)[0]
        id_col = leaves.schema["row"].dataType.names[0]
        digest = leaf_digest(
            *map(
                _quoted_column,
                json.loads((self.folder / "manifest.json").read_text())["fields"],
            )
        )
        expected = leaves.select(
            "tree", F.col("row")[id_col].alias("id"), "digest", F.lit(-1).alias("sign")
        )
        actual = df.select(
            _encode_tree_key(source_col), _quoted_column(id_col), digest, F.lit(1)
        )
        missing, added = (
            F.sum(F.greatest(sign * F.col("surplus"), F.lit(0))) for sign in (-1, 1)
        )
        status = (
            F.when(added == 0, "missing")
            .when(missing == 0, "added")
            .otherwise("changed")
        )
        groups = _find_count_mismatches(expected.union(actual)).groupBy(
            _decode_tree_key("tree"), F.col("id").alias(id_col)
        )
        return groups.agg(
            status.alias("status"),
            missing.alias("missing_rows"),
            added.alias("added_rows"),
        )

    def _around(self, leaves: DataFrame, ids: DataFrame | None) -> DataFrame:
        """Return all leaves of the subtrees that contain any of the given ids."""
        if ids is None:
            return leaves.withColumn("is_wanted", F.lit(True))
        requested_ids = ids.toDF("id").distinct().withColumn("is_wanted", F.lit(True))
        leaf_id = F.col("row")[leaves.schema["row"].dataType.names[0]]
        flagged = leaves.join(requested_ids, leaf_id == F.col("id"), "left").drop("id")
        flagged = flagged.withColumn(
            "parent", F.expr(f"position DIV {self.shape.span}")
        )
        return flagged.join(
            flagged.where("is_wanted"), ["tree", "parent"], "left_semi"
        ).drop("parent")

    def _stored(self, forest: str) -> list[DataFrame]:
        forest_dir = self.folder / forest
        return [
            forest_dir.spark.read.parquet((forest_dir / name).path)
            for name in forest_dir.find("level-*")
        ]


def write_manifest(
    df: DataFrame,
    path: str | None = None,
    *,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    keep: Sequence[str] = (),
    shape: TreeShape = TreeShape(),
    id_col: str = "doc_id",
    source_col: str = "source",
) -> Manifest:
    """Hash each row's ``fields`` into a leaf, build the Merkle trees and write them to a new folder.

    Within a source, leaves are sorted by ascending integer id. Each group of ``fanout`` consecutive nodes is reduced to
    the SHA-256 of their hex digests until one node remains; the last group may have just one node. The subroots, sorted
    by source in byte order, are reduced to the root the same way. The ``keep`` columns are stored with the leaves; all
    other columns are ignored.

    Null sources and null ids sort first. Rows with the same id are ordered by digest, and each duplicate row gets its
    own leaf. Empty and null strings hash differently. An empty input has no root and no proofs.
    """
    folder = Location(
        df.sparkSession, path or new_scratch_path(df.sparkSession, "manifest")
    )
    row_id = _quoted_column(id_col).cast("bigint")
    leaves = df.select(
        _encode_tree_key(source_col),
        row_id.isNotNull().alias("has_id"),
        F.coalesce(row_id, F.lit(0)).alias("id"),
        leaf_digest(*map(_quoted_column, fields)).alias("digest"),
        F.monotonically_increasing_id().alias("copy"),
        F.struct(*map(_quoted_column, (id_col, *keep))).alias("row"),
    )
    with Scratch() as scratch:
        indexed_leaves = _assign_leaf_positions(
            scratch.materialize(leaves), ["has_id", "id", "digest", "copy"], "row"
        )
        subroots = _write_tree_levels(indexed_leaves, folder / _ROWS, shape)
    sources = with_computed_columns(
        subroots.select(F.col("tree").alias("source"), "digest"), tree=F.lit("")
    )
    root_row = _write_tree_levels(
        _assign_leaf_positions(sources, ["source"], "source"), folder / _SOURCES, shape
    ).first()
    root = root_row.digest if root_row else None
    (folder / "manifest.json").write_text(
        json.dumps({"root": root, "shape": asdict(shape), "fields": list(fields)})
    )
    return Manifest(folder, shape, root)


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name}`")


def _encode_tree_key(source_col: str) -> Column:
    """Hex-encode the source, which preserves byte order. The prefix distinguishes an empty source from a null one."""
    return F.coalesce(
        F.concat(F.lit("x"), F.hex(_quoted_column(source_col).cast("string"))),
        F.lit(""),
    ).alias("tree")


def _decode_tree_key(tree_col: str) -> Column:
    return F.expr(f"string(unhex(substr(nullif({tree_col}, ''), 2))) AS source")


def _find_count_mismatches(df: DataFrame) -> DataFrame:
    """Sum ``sign`` per distinct row as ``surplus`` and return the rows where it is nonzero."""
    return (
        df.groupBy(df.drop("sign").columns)
        .agg(F.sum("sign").alias("surplus"))
        .where("surplus <> 0")
    )


def _assign_leaf_positions(
    leaves: DataFrame, order_cols: Sequence[str], payload_col: str
) -> DataFrame:
    """Build the leaf level of each tree. Large trees are ranked in slices so no single task handles a whole tree."""
    ranked = (
        Sequences.of(leaves, ["tree"], order_cols, least_slice_rows=_MIN_SLICE_ROWS)
        .ranked()
        .rows
    )
    return ranked.selectExpr(
        "tree", "rank - 1 AS position", "digest", "length AS width", payload_col
    )


def _write_tree_levels(
    leaves: DataFrame, folder: Location, shape: TreeShape
) -> DataFrame:
    """Write the leaves and at least one higher level, until each tree is reduced to its root. Return the roots."""

    def write_level(nodes: DataFrame, height: int) -> DataFrame:
        path = (folder / f"level-{height:03d}").path
        nodes.write.parquet(path)
        return folder.spark.read.schema(nodes.schema).parquet(path)

    nodes, height = write_level(leaves, 0), 0
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    while height == 0 or max_width > shape.fanout**height:
        height += shape.stride
        nodes = write_level(shape.next_stored(nodes), height)
    return nodes
