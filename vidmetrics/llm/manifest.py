"""Merkle tree manifest of a dataset, with per-row inclusion proofs that show whether each row is unchanged.

Each row is a leaf. The leaves of a group, such as a language, form a binary tree whose root is the group's subroot,
and the subroots form a tree under the overall root. A parent's digest is the SHA-256 of its children's hex-encoded
digests; the last node of a level may have no sibling.

Levels are stored as node rows with parent links. A recursive CTE follows those links up from every leaf, at each
node appending the sibling to the proof and folding it into the running hash of the row being verified. After the
first step, leaves that reach the same node with the same hash are grouped (`party`) and share the rest of the path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmetrics.operators.joins import lookup_join
from vidmetrics.operators.windows import (
    group_size,
    row_position,
    running_sum,
    with_distributed_window,
)
from vidmetrics.scratch import materialize, materialize_with_metrics, new_scratch_path
from vidmetrics.session import temporary_setting

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Near the root, all paths go through the same few nodes. To avoid join skew, the key is salted with a `lane` (a
# bucket of this many leaves), and each node is replicated for every lane below it.
LEAVES_PER_LANE = 32
# Spark shuffles twice per iteration of a recursive CTE, so each iteration follows several parent links.
LINKS_PER_STEP = 4

# A node id encodes the node's first leaf number and its level. Levels above the subroots start at half this value.
_MAX_LEVELS = 128

_NODE_SCHEMA = (
    "node long, digest binary, first_leaf long, last_leaf long, parent long, sibling binary, is_right boolean,"
    " is_subroot boolean"
)

_HOP_ALIASES = [f"hop{i}" for i in range(LINKS_PER_STEP)]
_HOP_LINKS_SQL = ", ".join(f"{hop}.link" for hop in _HOP_ALIASES)
_HOP_JOINS_SQL = " ".join(
    f"LEFT JOIN {{nodes}} AS {hop} ON {hop}.lane = climb.lane AND {hop}.node = {join_key}"
    for hop, join_key in zip(
        _HOP_ALIASES,
        ["climb.state.node", *(f"{hop}.link.parent" for hop in _HOP_ALIASES)],
    )
)
_PROOF_PATH_SQL = f"""
WITH RECURSIVE climb (climber, lane, step, state) MAX RECURSION LEVEL {_MAX_LEVELS} AS (
    SELECT climber, lane, 0, struct(node, folded, X'' AS proof) FROM {{climbers}}
    UNION ALL
    SELECT climb.climber, climb.lane, climb.step + 1, aggregate(
        array_compact(array({_HOP_LINKS_SQL})),
        climb.state,
        (below, link) -> struct(
            link.parent AS node,
            unhex(sha2(lower(hex(
                IF(link.is_right, concat(link.sibling, below.folded), concat(below.folded, link.sibling))
            )), 256)) AS folded,
            concat(below.proof, link.sibling) AS proof
        )
    )
    FROM climb {_HOP_JOINS_SQL}
    WHERE climb.step < {{steps}} AND climb.state.node <> {{top}}
)
SELECT climber, lane, state.* FROM climb WHERE step = {{steps}} OR state.node = {{top}} LIMIT ALL
"""


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree stored as two Parquet tables under `location`, with binary digests.

    `leaves` holds each row's `doc_id`, `leaf_no`, `node`, `digest` and its group's `tree` id. `nodes` holds each
    `node` with its `digest`, `parent`, `sibling` digest, left/right side and leaf range; the root's parent is null.
    """

    spark: SparkSession
    location: str
    fields: Sequence[str] = DOCUMENT_FIELDS

    @property
    def leaves(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/leaves")

    @property
    def nodes(self) -> DataFrame:
        return self.spark.read.schema(_NODE_SCHEMA).parquet(f"{self.location}/nodes")

    def root(self) -> str | None:
        """Return the Merkle root, or None for an empty dataset. Store it separately from the data."""
        return self._top()[1]

    def prove(self, docs: DataFrame) -> DataFrame:
        """Return each leaf's inclusion proof and whether the row with its id in `docs` still hashes to the root.

        The columns are `doc_id`, `leaf`, `subroot`, `root`, `proof` (sibling digests from the leaf up), `folded_root`
        and `verified`. If several rows share an id, the one matching the leaf is used, falling back to the smallest
        digest. If no row has the id, `folded_root` is null and `verified` is false. Ids are compared null-safely.
        """
        root_id, root_digest = self._top()
        level = F.col("node") % _MAX_LEVELS
        first_step_nodes = self.nodes.filter(
            (level < LINKS_PER_STEP) | (level >= _MAX_LEVELS // 2)
        )
        leaf_paths = _build_proof_paths(
            self._offered(docs), first_step_nodes, root_id, steps=1
        )
        lower_paths = leaf_paths.withColumn(
            "party", F.struct("climber.tree", "node", "folded")
        )

        path_groups = (
            lower_paths.groupBy("party")
            .agg(F.min("lane").alias("lane"))
            .select("*", "party.*")
        )
        subroots = (
            self.nodes.filter("is_subroot")
            .select("first_leaf", "digest")
            .toDF("tree", "subroot")
        )
        start_nodes = lookup_join(path_groups, subroots, ["tree"]).withColumn(
            "climber", F.struct("party", "subroot")
        )
        shared_paths = _build_proof_paths(
            start_nodes,
            self.nodes.filter(level >= LINKS_PER_STEP),
            root_id,
            _MAX_LEVELS // LINKS_PER_STEP,
        )
        upper_paths = shared_paths.select(
            "climber.*",
            F.col("proof").alias("rest"),
            _to_hex("folded").alias("folded_root"),
        )
        return lower_paths.join(upper_paths, "party").select(
            "climber.doc_id",
            _to_hex("climber.digest").alias("leaf"),
            _to_hex("subroot").alias("subroot"),
            F.lit(root_digest).cast("string").alias("root"),
            F.regexp_extract_all(
                _to_hex(F.concat("proof", "rest")), F.lit(".{64}"), 0
            ).alias("proof"),
            "folded_root",
            F.col("folded_root").eqNullSafe(F.lit(root_digest)).alias("verified"),
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that match no leaf, i.e. those that were added or modified."""
        leaf_digests = self.leaves.select("digest").distinct()
        hashed_docs = docs.select(
            F.struct("*").alias("row"), leaf_digest(self.fields).alias("digest")
        )
        return lookup_join(hashed_docs, leaf_digests, ["digest"], "left_anti").select(
            "row.*"
        )

    def _top(self) -> tuple[int, str | None]:
        root_rows = (
            self.nodes.filter(F.col("parent").isNull())
            .select("node", _to_hex("digest"))
            .collect()
        )
        return root_rows[0] if root_rows else (0, None)

    def _offered(self, docs: DataFrame) -> DataFrame:
        """Return the starting row of each leaf's proof path, with the current digest from `docs` as `folded`."""
        join_key = F.struct("doc_id").alias("identity")
        digest = F.col("digest")
        current_digests = docs.select(
            join_key, leaf_digest(self.fields).alias("digest")
        )
        digests_by_id, metrics = materialize_with_metrics(
            current_digests.groupBy("identity").agg(
                F.min(digest).alias("folded"), F.max(digest).alias("largest")
            ),
            ambiguous=F.count_if(F.col("folded") != F.col("largest")),
        )
        joined = lookup_join(
            self.leaves.select("*", join_key), digests_by_id, ["identity"], "left"
        )
        if metrics["ambiguous"]:
            with_exact_match = lookup_join(
                joined,
                current_digests.select(digest, digest.alias("same")).distinct(),
                ["digest"],
                "left",
            )
            joined = with_exact_match.withColumn("folded", F.coalesce("same", "folded"))
        return joined.withColumns(
            {
                "climber": F.struct("doc_id", "digest", "tree"),
                "lane": _lane_id("leaf_no"),
            }
        )


def build_manifest(
    docs: DataFrame,
    location: str | None = None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group: str = "lang",
) -> Manifest:
    """Write a manifest of the `fields` of `docs` to the new directory `location` (default: a shared scratch path).

    Leaves are sorted by `doc_id` within each `group`, and groups in byte order, both with nulls first. Rows with the
    same id are sorted by digest, and each duplicate row gets its own leaf. Null and empty strings hash differently,
    and long texts are not truncated. A single leaf is its own subroot, and a single subroot is the root. Other columns
    are ignored regardless of name, and empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    manifest = Manifest(spark, location or new_scratch_path(spark, "manifest"), fields)
    digests = docs.select(
        F.struct(group).alias("group"), "doc_id", leaf_digest(fields).alias("digest")
    )
    # A unique tie-breaker lets a heavily duplicated row be numbered across several tasks.
    digests = materialize(digests.withColumn("serial", F.monotonically_increasing_id()))
    group_sizes = digests.groupBy("group").agg(F.count("*").alias("width"))
    trees = with_distributed_window(
        group_sizes, [], ["group"], end=running_sum("width")
    ).withColumn("tree", F.expr("end - width"))
    numbered = with_distributed_window(
        digests, ["group"], ["doc_id", "digest", "serial"], place=row_position()
    )
    with_trees = lookup_join(numbered, trees, ["group"])
    leaf_no = F.col("tree") + F.col("place") - 1
    leaves = with_trees.select(
        "doc_id",
        leaf_no.alias("leaf_no"),
        _node_id(leaf_no, 0),
        "digest",
        "tree",
        "width",
    )
    leaves.write.parquet(f"{manifest.location}/leaves")

    position_cols = {
        "first_leaf": F.col("leaf_no"),
        "last_leaf": F.col("leaf_no"),
        "place": F.col("leaf_no") - F.col("tree"),
    }
    lower_levels, subroots = _build_tree_levels(
        manifest.leaves.withColumns(position_cols), level=0
    )
    ordered_subroots = with_distributed_window(
        subroots, [], ["first_leaf"], place=row_position(), width=group_size()
    )
    upper_levels, root = _build_tree_levels(
        ordered_subroots.withColumns({"tree": F.lit(0), "place": F.col("place") - 1}),
        level=_MAX_LEVELS // 2,
    )
    upper_nodes = _union_by_name([*upper_levels, root]).withColumn(
        "is_subroot", F.col("node") % _MAX_LEVELS < _MAX_LEVELS // 2
    )
    _union_by_name([*lower_levels, upper_nodes]).fillna(
        {"is_subroot": False}
    ).write.parquet(f"{manifest.location}/nodes")
    return manifest


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row's `fields`, each encoded as `<byte length>:<text>`, or `-` if null."""
    string_cols = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in string_cols
    ]
    return F.unhex(F.sha2(F.concat(*length_prefixed), 256))


def _build_proof_paths(
    start_nodes: DataFrame, nodes: DataFrame, root_id: int, steps: int
) -> DataFrame:
    """Follow parent links for up to `steps` iterations.

    Returns each path's key (`climber`), its `lane`, the `node` reached, the running hash (`folded`) and the `proof`.
    """
    spark = nodes.sparkSession
    start_nodes = materialize(start_nodes.select("climber", "lane", "node", "folded"))
    lanes = F.explode(F.sequence(_lane_id("first_leaf"), _lane_id("last_leaf"))).alias(
        "lane"
    )
    links = nodes.dropna(subset="parent").select(
        lanes, "node", F.struct("parent", "sibling", "is_right").alias("link")
    )
    # Repartition the links by lane once so that all joins in an iteration are co-partitioned. AQE is disabled because
    # checkpointing an adaptive plan loses its output partitioning.
    with (
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
        temporary_setting(
            spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
        ),
    ):
        links = materialize(
            links.repartition("lane").sortWithinPartitions("lane", "node")
        ).hint("merge")
        return materialize(
            spark.sql(
                _PROOF_PATH_SQL,
                climbers=start_nodes,
                nodes=links,
                top=root_id,
                steps=steps,
            )
        )


def _lane_id(leaf_no: str) -> Column:
    return F.expr(f"{leaf_no} DIV {LEAVES_PER_LANE}")


def _build_tree_levels(
    nodes: DataFrame, level: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build each `tree` bottom-up by pairing its `nodes` (at index `place` out of `width`) until one remains.

    Returns each level's nodes with their parent links, and the tree roots. Each level halves the rows and partitions.
    """
    node_cols = ["node", "digest", "first_leaf", "last_leaf"]
    is_root = F.col("width") == 1
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = []
    roots = [nodes.filter(is_root).select(*node_cols)]
    max_width = nodes.agg(F.max("width")).first()[0] or 0
    while max_width > 1:
        level = level + 1
        num_partitions = max(num_partitions // 2, 1)
        parent_keys = [
            F.shiftright("place", 1).alias("place"),
            F.shiftright(F.col("width") + 1, 1).alias("width"),
        ]
        pairs = nodes.filter(F.col("width") > 1).groupBy("tree", *parent_keys)
        sibling_groups = pairs.agg(
            F.sort_array(F.collect_list(F.struct(*node_cols))).alias("children")
        ).coalesce(num_partitions)
        sibling_groups, metrics = materialize_with_metrics(
            sibling_groups, widest=F.max("width"), tops=F.count_if(is_root)
        )
        digests = F.col("children.digest")
        first_leaf = F.array_min("children.first_leaf")
        parent_id = _node_id(first_leaf, level)
        children = sibling_groups.select(
            parent_id.alias("parent"),
            digests.alias("digests"),
            F.posexplode("children"),
        )
        sibling = F.coalesce(F.get("digests", 1 - F.col("pos")), F.lit(b"")).alias(
            "sibling"
        )
        levels.append(
            children.select(
                "col.*", "parent", sibling, (F.col("pos") == 1).alias("is_right")
            )
        )
        max_width = metrics["widest"]
        nodes = sibling_groups.select(
            "tree",
            "place",
            "width",
            parent_id,
            F.unhex(F.sha2(F.array_join(F.transform(digests, _to_hex), ""), 256)).alias(
                "digest"
            ),
            first_leaf.alias("first_leaf"),
            F.array_max("children.last_leaf").alias("last_leaf"),
        )
        if metrics["tops"]:
            roots.append(nodes.filter(is_root).select(*node_cols))
    return levels, _union_by_name(roots)


def _node_id(first_leaf: Column, level: int) -> Column:
    return (first_leaf * _MAX_LEVELS + level).alias("node")


def _to_hex(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
