"""Build a prefix trie over conversations and measure the text saved per branch by deduplicating shared prefixes.

A conversation may be a fork, which inherits its first turns from a base conversation. Forks are never expanded into
full text. Each stored turn gets a cumulative fingerprint of its conversation, and a fork's prefix fingerprint is the
product of the base's head and the fork's own suffix. Prefixes with the same depth and fingerprint form a node.

Every prefix references its last stored turn. A node is collision-free if its prefixes share a parent and their
references resolve to equal turns, so verification only shuffles text for nodes whose references differ.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidmetrics.llm.fingerprints import Fingerprints
from vidmetrics.llm.frames import map_partition_chunks
from vidmetrics.operators.joins import materialize_join_side, lookup_join
from vidmetrics.operators.windows import (
    group_sum,
    max_before,
    row_position,
    running_sum,
    with_distributed_window,
)
from vidmetrics.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Maximum number of conversation ids per chunk when hashing the conversations that end at a node.
IDS_PER_PIECE = 4096

_PREFIX_GROUP_KEYS = ("depth", "fingerprint")
_NODE_KEYS = ("node_id", "depth")
_DIGESTS_PER_BATCH = 10_000


def build_prefix_trie(
    turns: DataFrame,
    forks: DataFrame | None = None,
    fingerprints: Fingerprints | None = None,
) -> DataFrame:
    """Return one row per distinct conversation prefix in `turns` (`conv_id`, `turn`, `role`, `text`).

    Each node has a `depth`, `conv_id` (its smallest conversation id), `parent_conv_id` (the parent's `conv_id`),
    `n_convs` and `n_children`. `n_leaves` counts the leaves in its subtree, and `saved_tokens` counts the UTF-8 bytes
    saved in that subtree by storing shared turns once. `ends_sha256` is the digest of the sorted, comma-separated ids
    of the conversations that end at the node. The root has depth 0, no text and no parent.

    A row in `forks` (`conv_id`, `base_id`, `head_turns`) replaces a conversation's first `head_turns` turns with the
    first stored turns of its base. A shorter base contributes all its turns, and a missing base contributes none. If a
    conversation has several fork rows, the smallest is used. A null or negative `head_turns` is treated as 0.

    Turns are ordered by `turn` (nulls first), then by role and text. A null role or text is treated as empty, long
    texts are not truncated, and duplicate rows count as separate turns. Rows with a null `conv_id` and extra columns
    are ignored, and empty input yields no nodes. If `fingerprints` collide, the trie is rebuilt with more lanes, so
    collisions never affect the result.
    """
    content = F.struct(
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        )
    )
    stored_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        content.alias("content"),
    )
    turn_stats = stored_turns.groupBy("conv_id", "turn").agg(
        F.count("*").alias("rows"),
        (F.min(_content_checksum()) != F.max(_content_checksum())).alias("tied"),
    )
    turn_stats, metrics = materialize_with_metrics(
        turn_stats, turns=F.coalesce(F.sum("rows"), F.lit(0))
    )
    splices = _compute_fork_splices(
        turn_stats.groupBy("conv_id").agg(F.sum("rows").alias("stored_turns")), forks
    )
    fingerprints = fingerprints or Fingerprints.to_tell_apart(metrics["turns"])
    while True:
        cumulative_df = _compute_cumulative_fingerprints(
            _assign_turn_positions(
                stored_turns, turn_stats.filter("tied"), fingerprints
            ),
            splices,
            fingerprints,
        )
        prefixes = materialize(_build_prefixes(cumulative_df, splices, fingerprints))
        groups = materialize(_group_prefixes(prefixes))
        if _groups_are_collision_free(groups, prefixes, stored_turns):
            return _compute_node_stats(prefixes, groups)
        log.warning(
            "Fingerprints of %d lanes collided; building the trie again with more.",
            fingerprints.lanes,
        )
        fingerprints = replace(fingerprints, lanes=2 * fingerprints.lanes)


def _content_checksum() -> Column:
    return F.xxhash64("content")


def _turn_reference() -> Column:
    """Build the lookup key for a stored turn. The checksum distinguishes rows with the same turn number."""
    return F.struct("conv_id", "turn", _content_checksum().alias("checksum")).alias(
        "reference"
    )


def _compute_fork_splices(turn_counts: DataFrame, forks: DataFrame | None) -> DataFrame:
    """Count each conversation's replaced turns (`skipped`), turns from `base_id` (`borrowed`) and total `length`."""
    if forks is None:
        conversations = turn_counts.withColumns(
            {"base_id": F.col("conv_id"), "head_turns": F.lit(0)}
        )
    else:
        min_fork = F.min(
            F.struct(F.col("base_id").cast("long").alias("base_id"), "head_turns")
        ).alias("fork")
        deduped_forks = forks.groupBy(
            F.col("conv_id").cast("long").alias("conv_id")
        ).agg(min_fork)
        conversations = turn_counts.join(
            deduped_forks.select("conv_id", "fork.*"), "conv_id", "left"
        )
    head_turns = F.greatest(F.col("head_turns").cast("long"), F.lit(0))
    splices = lookup_join(
        conversations, turn_counts.toDF("base_id", "base_turns"), ["base_id"], "left"
    ).withColumns(
        {
            "skipped": F.least(head_turns, "stored_turns"),
            "borrowed": F.least(head_turns, F.coalesce("base_turns", F.lit(0))),
        }
    )
    length = F.col("borrowed") + F.col("stored_turns") - F.col("skipped")
    return materialize(
        splices.select(
            "conv_id", "base_id", "skipped", "borrowed", length.alias("length")
        )
    )


def _assign_turn_positions(
    stored_turns: DataFrame, ties: DataFrame, fingerprints: Fingerprints
) -> DataFrame:
    """Assign each turn a 1-based `position` and drop its text. Only tied turns need their text for sorting.

    A unique row id allows many duplicates of one row to be numbered across several tasks.
    """
    turn_key = F.struct("conv_id", "turn")
    turn_metadata = stored_turns.join(
        materialize_join_side(ties.select(turn_key.alias("tie"))),
        turn_key == F.col("tie"),
        "left",
    ).select(
        "conv_id",
        "turn",
        F.when(F.col("tie").isNotNull(), F.col("content")).alias("tie_break"),
        _content_checksum().alias("checksum"),
        F.octet_length("content.text").alias("bytes"),
        fingerprints.of_one("content").alias("value"),
        F.monotonically_increasing_id().alias("serial"),
    )
    numbered_turns = with_distributed_window(
        materialize(turn_metadata),
        ["conv_id"],
        ["turn", "tie_break", "serial"],
        position=row_position(),
    )
    return numbered_turns.drop("tie_break", "serial")


def _compute_cumulative_fingerprints(
    numbered_turns: DataFrame, splices: DataFrame, fingerprints: Fingerprints
) -> DataFrame:
    """Compute cumulative fingerprints per stored turn, both including and excluding that turn.

    `whole` covers all of the conversation's stored turns, and `suffix` only those after the skipped ones.
    """
    position = F.col("position")
    lanes = range(fingerprints.lanes)
    with_offsets = lookup_join(
        numbered_turns, splices.select("conv_id", "skipped"), ["conv_id"]
    ).withColumns(
        {
            "in_whole": position - 1,
            "in_suffix": F.greatest(position - F.col("skipped") - 1, F.lit(0)),
        }
    )
    suffix_term = F.when(
        position > F.col("skipped"), fingerprints.shifted("value", "in_suffix")
    )
    passthrough_cols = ["conv_id", "turn", "checksum", "position", "bytes"]
    terms = with_offsets.select(
        *passthrough_cols,
        fingerprints.shifted("value", "in_whole").alias("whole"),
        suffix_term.otherwise(fingerprints.of_nothing()).alias("suffix"),
    )
    running_sums = {
        f"{name}{lane}": running_sum(F.col(name)[lane])
        for name in ("whole", "suffix")
        for lane in lanes
    }
    fingerprint_cols = []
    for name in ("whole", "suffix"):
        inclusive_sums = [F.col(f"{name}{lane}") for lane in lanes]
        exclusive_sums = [
            total - F.col(name)[lane] for lane, total in enumerate(inclusive_sums)
        ]
        fingerprint_cols += [
            fingerprints.reduced(inclusive_sums).alias(name),
            fingerprints.reduced(exclusive_sums).alias(f"{name}_before"),
        ]
    return materialize(
        with_distributed_window(
            terms, ["conv_id"], ["position"], **running_sums
        ).select(*passthrough_cols, *fingerprint_cols)
    )


def _build_prefixes(
    cumulative_df: DataFrame, splices: DataFrame, fingerprints: Fingerprints
) -> DataFrame:
    """Return every conversation prefix with its `depth`, `fingerprint`, `parent` and a `reference` to its last turn."""
    depth = F.col("depth")
    empty_fingerprint = fingerprints.of_nothing()
    cumulative_df = cumulative_df.withColumn(
        "reference", F.struct("conv_id", "turn", "checksum")
    )
    base_renames = {
        "conv_id": "base_id",
        "position": "depth",
        "whole": "fingerprint",
        "whole_before": "parent",
    }
    base_prefixes = cumulative_df.select(
        *base_renames, "reference", "bytes"
    ).withColumnsRenamed(base_renames)
    forks = splices.filter(F.col("borrowed") > 0)
    inherited_prefixes = lookup_join(
        forks.withColumn("depth", F.explode(F.sequence(F.lit(1), "borrowed"))),
        base_prefixes,
        ["base_id", "depth"],
    )
    head_fingerprints = base_prefixes.selectExpr(
        "base_id", "depth AS borrowed", "fingerprint AS head"
    )
    splices_with_head = lookup_join(
        splices, head_fingerprints, ["base_id", "borrowed"], "left"
    )
    suffix_turns = lookup_join(cumulative_df, splices_with_head, ["conv_id"]).filter(
        F.col("position") > F.col("skipped")
    )
    own_prefixes = suffix_turns.withColumn(
        "head", F.coalesce("head", empty_fingerprint)
    ).withColumns(
        {
            "depth": F.col("borrowed") + F.col("position") - F.col("skipped"),
            "fingerprint": fingerprints.product("head", "borrowed", "suffix"),
            "parent": fingerprints.product("head", "borrowed", "suffix_before"),
        }
    )
    roots = splices.withColumns(
        {
            "depth": F.lit(0),
            "fingerprint": empty_fingerprint,
            "parent": empty_fingerprint,
            "bytes": F.lit(0),
        }
    )
    all_prefixes = inherited_prefixes.unionByName(
        own_prefixes, allowMissingColumns=True
    ).unionByName(roots, allowMissingColumns=True)
    return all_prefixes.select(
        "conv_id",
        *_PREFIX_GROUP_KEYS,
        "parent",
        "reference",
        "bytes",
        (depth == F.col("length")).alias("ends"),
    )


def _group_prefixes(prefixes: DataFrame) -> DataFrame:
    """Group prefixes by depth and fingerprint, flagging groups with more than one parent or reference."""

    def has_multiple_values(name: str) -> Column:
        return F.coalesce(F.min(name) != F.max(name), F.lit(False))

    return prefixes.groupBy(*_PREFIX_GROUP_KEYS).agg(
        F.min("conv_id").alias("node_id"),
        ((F.count("*") - 1) * F.max("bytes")).alias("saved"),
        F.bool_and("ends").alias("childless"),
        has_multiple_values("parent").alias("several_parents"),
        has_multiple_values("reference").alias("several_references"),
    )


def _groups_are_collision_free(
    groups: DataFrame, prefixes: DataFrame, stored_turns: DataFrame
) -> bool:
    """Check that all prefixes within each group are equal.

    By induction on depth, it is enough to compare each prefix's parent and last turn.
    """
    unverified_prefixes = lookup_join(
        prefixes,
        groups.filter("several_references").select(*_PREFIX_GROUP_KEYS),
        _PREFIX_GROUP_KEYS,
        "left_semi",
    )
    references = materialize(
        unverified_prefixes.select(*_PREFIX_GROUP_KEYS, "reference").distinct()
    )
    referenced_conv_ids = materialize_join_side(
        references.select("reference.conv_id").distinct()
    )
    contents = (
        stored_turns.join(referenced_conv_ids, "conv_id", "left_semi")
        .select(_turn_reference(), "content")
        .distinct()
    )
    group_contents = (
        lookup_join(references, contents, ["reference"])
        .select(*_PREFIX_GROUP_KEYS, "content")
        .distinct()
    )
    collisions = (
        group_contents.groupBy(*_PREFIX_GROUP_KEYS).count().filter(F.col("count") > 1)
    )
    return (
        collisions.select(*_PREFIX_GROUP_KEYS)
        .union(groups.filter("several_parents").select(*_PREFIX_GROUP_KEYS))
        .isEmpty()
    )


def _compute_node_stats(prefixes: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute per-node statistics without traversing the trie.

    Each node is owned by its smallest conversation id, which therefore also owns every deeper node on its path. A
    subtree total is then the sum, over the conversations in the subtree's root, of what each owns from that depth on.
    """
    is_owner = F.col("node_id") == F.col("conv_id")
    path_nodes = lookup_join(prefixes, groups, _PREFIX_GROUP_KEYS).select(
        "conv_id",
        *_NODE_KEYS,
        "ends",
        F.when(is_owner, F.col("saved")).otherwise(0).alias("saved"),
        (is_owner & F.col("childless")).cast("int").alias("leaves"),
    )
    paths = materialize(
        with_distributed_window(
            path_nodes,
            ["conv_id"],
            ["depth"],
            parent_id=max_before("node_id"),
            saved_so_far=running_sum("saved"),
            saved_in_all=group_sum("saved"),
            leaves_in_all=group_sum("leaves"),
            first_counted=group_sum((~is_owner).cast("int")),
        )
    )
    nodes = paths.groupBy(*_NODE_KEYS).agg(
        F.max("parent_id").alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if(
            ~F.col("ends") & (F.col("first_counted") <= F.col("depth") + 1)
        ).alias("n_children"),
        F.sum("leaves_in_all").alias("n_leaves"),
        F.sum(F.col("saved_in_all") - F.col("saved_so_far") + F.col("saved")).alias(
            "saved_tokens"
        ),
    )
    nodes_with_digest = nodes.join(
        _hash_terminal_ids(paths.filter("ends").select(*_NODE_KEYS, "conv_id")),
        [*_NODE_KEYS],
        "left",
    )
    return nodes_with_digest.fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    ).withColumnRenamed("node_id", "conv_id")


def _hash_terminal_ids(terminal_ids: DataFrame) -> DataFrame:
    """Hash the ids of the conversations that end at each node.

    Partial SHA-256 digests cannot be merged, so ids are sorted and concatenated in parallel, then hashed as a stream.
    """
    numbered_ids = with_distributed_window(
        terminal_ids, _NODE_KEYS, ["conv_id"], position=row_position()
    )
    ids_csv = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    id_chunks = numbered_ids.groupBy(
        *_NODE_KEYS, F.floor(F.col("position") / IDS_PER_PIECE).alias("piece")
    ).agg(ids_csv.alias("ids"))
    sorted_chunks = id_chunks.repartition(*_NODE_KEYS).sortWithinPartitions(
        *_NODE_KEYS, "piece"
    )
    return map_partition_chunks(
        sorted_chunks, _hash_id_chunks, "node_id long, depth long, ends_sha256 string"
    )


def _hash_id_chunks(chunks: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    def compute_digest(node_rows: Iterable[tuple]) -> str:
        hasher = hashlib.sha256()
        for i, (*_, ids) in enumerate(node_rows):
            hasher.update(f"{',' if i else ''}{ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for chunk in chunks
        for row in zip(*(chunk[name].to_pylist() for name in (*_NODE_KEYS, "ids")))
    )
    digests = (
        (*node_key, compute_digest(node_rows))
        for node_key, node_rows in groupby(rows, itemgetter(0, 1))
    )
    while batch := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield dict(zip((*_NODE_KEYS, "ends_sha256"), map(list, zip(*batch))))
