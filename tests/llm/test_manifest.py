from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from vidmetrics.llm.manifest import LEAVES_PER_LANE, Manifest, build_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes):
    """Return the Merkle root and each leaf's audit path as (left, right) sibling digests per level."""
    paths, height = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, path in enumerate(paths):
            node_index = leaf_index >> height
            path.append(
                (nodes[node_index - 1 : node_index], [])
                if node_index % 2
                else ([], nodes[node_index + 1 : node_index + 2])
            )
        nodes, height = [
            sha256_hex(*nodes[start : start + 2]) for start in range(0, len(nodes), 2)
        ], height + 1
    return nodes[0], paths


def brute_force_proofs(rows, transform=lambda row: row):
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    trees = [build_merkle_tree(list(map(leaf_of, group))) for group in groups]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in trees])
    for group, (subroot, paths), upper_path in zip(groups, trees, upper_paths):
        for row, path in zip(group, paths):
            computed_root = leaf_of(transform(row))
            for left, right in path + upper_path:
                computed_root = sha256_hex(*left, computed_root, *right)
            proof = tuple(
                sibling for left, right in path + upper_path for sibling in left + right
            )
            yield row[0], leaf_of(
                row
            ), subroot, root, proof, computed_root, computed_root == root


def collect_proofs(manifest, docs):
    return Counter(
        (*row[:4], tuple(row.proof), *row[5:]) for row in manifest.prove(docs).collect()
    )


def test_proofs_match_brute_force_and_flag_only_modified_rows(spark, tmp_path):
    rows_per_lang = {None: 1, "": 2, "de": 3, "en": 70, "é": 16, "￿": 5, "𝕫": 1}
    ids = iter(random.Random(1).sample(range(-500, 500), sum(rows_per_lang.values())))
    rows = [
        (next(ids), "web", lang, index, f"text ü{index}")
        for lang, size in rows_per_lang.items()
        for index in range(size)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    build_manifest(docs, str(tmp_path / "manifest"))

    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.cteRecursionRowLimit", 10)
    stored_manifest = Manifest(reader_session, str(tmp_path / "manifest"))

    def modify_row(row):
        return (*row[:4], "changed") if row[0] % 4 == 0 else row

    modified_df = reader_session.createDataFrame(list(map(modify_row, rows)), SCHEMA)
    proofs = collect_proofs(stored_manifest, modified_df)
    assert proofs == Counter(brute_force_proofs(rows, modify_row))
    assert {row[0] for row in proofs if not row[-1]} == {
        row.doc_id for row in stored_manifest.unlisted(modified_df).collect()
    }
    assert {row[3] for row in proofs} == {stored_manifest.root()}
    assert len(rows) > 3 * LEAVES_PER_LANE, "the leaves climb in several lanes"


def test_single_row_root_equals_leaf_hash(spark):
    row = (1, "web", "en", 2, "hi")
    docs = spark.createDataFrame([row], SCHEMA)
    leaf = sha256_hex("1:1", "3:web", "2:en", "1:2", "2:hi")
    assert list(collect_proofs(build_manifest(docs), docs)) == [
        (1, leaf, leaf, leaf, (), leaf, True)
    ]


def test_edge_case_rows_pass_verification_and_missing_row_fails(spark):
    rows = [
        (None,) * 5,
        (1, None, "en", None, None),
        (2, "-", "en", 0, ""),
        (3, "a", "en", 1, "x" * 3_000_000),
    ]
    rows += [(4, "a", "en", 1, "same")] * 2 + [(4, "a", "en", 1, "other")]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).withColumn(
        "digest", F.lit(1)
    )
    manifest = build_manifest(docs)
    expected = [
        (*row[:5], None, False) if row[0] == 2 else row
        for row in brute_force_proofs(rows)
    ]
    assert collect_proofs(
        manifest, docs.filter("doc_id IS DISTINCT FROM 2")
    ) == Counter(expected)
    assert manifest.unlisted(docs).columns == docs.columns


def test_empty_input_produces_empty_manifest(spark):
    docs = spark.createDataFrame([], SCHEMA)
    manifest = build_manifest(docs)
    assert (manifest.root(), manifest.prove(docs).collect()) == (None, [])
