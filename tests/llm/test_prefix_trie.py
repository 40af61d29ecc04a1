"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from vidmetrics.llm import prefix_trie as trie
from vidmetrics.llm.fingerprints import Fingerprints
from vidmetrics.llm.prefix_trie import build_prefix_trie

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FORKS_SCHEMA = "conv_id long, base_id long, head_turns long"


def hash_ids(*ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def brute_force_trie(turns, forks=()):
    turns_by_conv = defaultdict(list)
    sortable_turns = (
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in turns
    )
    for conv_id, _, _, *content in sorted(sortable_turns):
        turns_by_conv[conv_id].append(tuple(content))
    resolved_forks = {
        fork_id: turns_by_conv.get(base_id, [])[:head_turns]
        + turns_by_conv[fork_id][head_turns:]
        for fork_id, base_id, head_turns in forks
        if fork_id in turns_by_conv
    }
    conversations = turns_by_conv | resolved_forks
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, path in sorted(conversations.items()):
        for depth in range(len(path) + 1):
            ids_by_prefix[tuple(path[:depth])].append(conv_id)
            if depth:
                children[tuple(path[: depth - 1])].add(tuple(path[:depth]))
    leaf_counts = {}
    saved_bytes = {}
    nodes = Counter()
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(map(leaf_counts.get, child_nodes)) or 1
        saved_bytes[node] = sum(map(saved_bytes.get, child_nodes)) + (
            (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
        )
        terminal_ids_hash = hash_ids(
            *(conv_id for conv_id in ids if len(conversations[conv_id]) == len(node))
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        nodes[
            ids[0],
            len(node),
            parent_id,
            len(ids),
            len(child_nodes),
            leaf_counts[node],
            saved_bytes[node],
            terminal_ids_hash,
        ] += 1
    return nodes


def generate_conversations(count, seed=1):
    rng = random.Random(seed)
    turns = [
        (
            conv_id,
            turn * 3,
            rng.choice(["user", "user", "bot"]),
            rng.choice(["hi", "hi", "né"]),
        )
        for conv_id in range(-5, count)
        for turn in range(rng.randint(1, 6))
    ]
    return turns, [
        (conv_id, rng.randrange(count + 9), rng.randrange(8))
        for conv_id in range(count + 3)
    ]


def collect_trie_nodes(spark, turns, forks=None, **kwargs):
    input_dfs = [
        spark.createDataFrame(turns, TURNS_SCHEMA),
        *([spark.createDataFrame(forks, FORKS_SCHEMA)] if forks else []),
    ]
    input_dfs = [with_conflicting_columns(df.coalesce(2)) for df in input_dfs]
    return Counter(map(tuple, build_prefix_trie(*input_dfs, **kwargs).collect()))


def test_matches_hand_computed_trie(spark):
    turns = [
        (10, 0, "user", "héllo"),
        (9, 0, "user", "héllo"),
        (2, 0, "user", "héllo"),
        (2, 1, "bot", "yes"),
    ]
    assert set(collect_trie_nodes(spark, [*turns, (1, 0, "userhé", "llo")])) == {
        (1, 0, None, 4, 2, 2, 12, hash_ids()),
        (1, 1, 1, 1, 0, 1, 0, hash_ids(1)),
        (2, 1, 1, 3, 1, 1, 12, hash_ids(9, 10)),
        (2, 2, 2, 1, 0, 1, 0, hash_ids(2)),
    }


def test_matches_brute_force_with_forks_long_conversations_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(trie, "IDS_PER_PIECE", 7)
    turns, forks = generate_conversations(150)
    turns += [(1000, turn, "user", str(turn % 7)) for turn in range(300)]
    turns += [
        (1001, turn, "user", str(turn % 7) if turn >= 270 else "replaced")
        for turn in range(290)
    ]
    turns += [(conv_id, 0, "user", "copy") for conv_id in range(950, 1000)]
    forks.append((1001, 1000, 270))
    assert collect_trie_nodes(spark, turns, forks) == brute_force_trie(turns, forks)


def test_fingerprint_collisions_are_logged_and_do_not_affect_result(spark, caplog):
    turns = [(conv_id, 0, "user", f"text {conv_id}") for conv_id in range(260)]
    assert collect_trie_nodes(
        spark, turns, fingerprints=Fingerprints(1, prime=1009)
    ) == brute_force_trie(turns)
    assert "collided" in caplog.text


def test_fingerprint_product_is_associative_and_not_commutative(spark):
    fingerprints = Fingerprints(2)
    element_fingerprints = {name: fingerprints.of_one(F.lit(name)) for name in "abc"}
    elements_df = spark.range(1).withColumns(
        {
            **element_fingerprints,
            "one": F.lit(1),
            "many": F.lit(70_000),
            "more": F.lit(70_001),
        }
    )
    pairs_df = elements_df.withColumns(
        {
            "ab": fingerprints.product("a", "many", "b"),
            "bc": fingerprints.product("b", "one", "c"),
        }
    )
    product_args = [
        ("ab", "more", "c"),
        ("a", "many", "bc"),
        ("a", "one", "b"),
        ("b", "one", "a"),
    ]
    left, right, ab, ba = pairs_df.select(
        *(fingerprints.product(*args).alias("print") for args in product_args)
    ).first()
    assert left == right and ab != ba


def test_handles_edge_case_rows(spark):
    long_text = "x" * 3_000_000
    turns = [
        (1, 0, None, None),
        (2, 0, "", ""),
        (3, 5, "user", "b"),
        (3, None, "user", "z"),
        (3, None, "user", "a"),
    ]
    turns += [
        (4, 0, "user", "a"),
        (4, 1, "user", "z"),
        (5, 0, "user", "a"),
        (5, 0, "user", "a"),
    ]
    turns += [
        (6, 0, "user", long_text),
        (7, 0, "user", long_text),
        (8, 0, "user", "gone"),
    ]
    forks = [(8, None, 3), (7, 6, None), (6, 1, -1), (None, 1, 1), (5, 4, 1), (5, 4, 2)]
    assert collect_trie_nodes(
        spark, [*turns, (None, 0, "user", "a")], forks
    ) == brute_force_trie(turns, [(8, None, 3), (5, 4, 1)])


def test_empty_input_returns_no_nodes(spark):
    assert not collect_trie_nodes(spark, [], [(1, 2, 3)])
