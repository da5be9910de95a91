"""Test manifests against a reference Merkle tree implementation. All documents are synthetic."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows_equal, settings
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tilth.llm import merkle, queries

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(nodes, fanout):
    """Return the root hash and each leaf's inclusion proof, as (left siblings, right siblings) per level."""
    leaf_proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, (group_idx, pos) in zip(
            leaf_proofs, (divmod(pos, fanout) for pos in positions)
        ):
            proof.append((groups[group_idx][:pos], groups[group_idx][pos + 1 :]))
        nodes, positions = [digest(*group) for group in groups], [
            pos // fanout for pos in positions
        ]
    return nodes[0], leaf_proofs


def reference_manifest(rows, fanout=8):
    """Yield (row, leaf hash, subroot, root, proof) for each row."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0], reference_leaf_hash(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    subtrees = [
        reference_merkle_tree([reference_leaf_hash(row) for row in group], fanout)
        for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    for group, (subroot, leaf_proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        yield from (
            (row, reference_leaf_hash(row), subroot, root, proof + subroot_proof)
            for row, proof in zip(group, leaf_proofs)
        )


def reference_proof_checks(rows, get_text):
    for row, leaf, subroot, root, proof in reference_manifest(rows):
        computed_hash = reference_leaf_hash((*row[:-1], get_text(row)))
        for left, right in proof:
            computed_hash = digest(*left, computed_hash, *right)
        siblings = itertools.chain(*(left + right for left, right in proof))
        yield row[0], leaf, subroot, root, digest(
            *siblings
        ), computed_hash, computed_hash == root


def make_corpus(**sizes):
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    return [
        (i * 37 % 1009 - 500, "web", lang, 3, generate_text(i, 3))
        for i, lang in enumerate(langs)
    ]


def assert_manifest_matches_reference(table, rows, fanout, block_levels):
    docs = (
        with_conflicting_columns(table(SCHEMA, *rows))
        .withColumns({"hash": F.lit(1), "tree": F.lit(2)})
        .repartition(3)
    )
    expected = [
        (row[0], *digests, [{"left": left, "right": right} for left, right in proof])
        for row, *digests, proof in reference_manifest(rows, fanout)
    ]
    assert_rows_equal(
        merkle.build_manifest(docs, fanout=fanout, block_levels=block_levels), expected
    )


@pytest.mark.parametrize("fanout, block_levels", [(8, 4), (8, 1), (2, 3)])
def test_group_sizes_near_powers_of_fanout_match_reference(
    spark, table, fanout, block_levels
):
    rows = make_corpus(
        a=1,
        b=2,
        B=7,
        c=8,
        d=9,
        z=64,
        hot=257,
        **{"é": 63, "試": 65, "\uff5a": 1, "\U00010400": 1},
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_manifest_matches_reference(table, rows, fanout, block_levels)


def test_edge_case_rows_match_reference(table):
    rows = [
        (doc_id, source, source, len(text) if text else None, text)
        for doc_id, text, source in make_edge_case_rows()
    ]
    assert_manifest_matches_reference(
        table,
        [
            *rows,
            (1, "1:a", "a", 0, "-"),
            (1, None, "a", 0, "-"),
            *[(2, "", "a", -1, "")] * 9,
        ],
        3,
        2,
    )


def test_single_leaf_is_root_and_empty_input_returns_no_rows(table):
    assert_manifest_matches_reference(table, make_corpus(en=1), 8, 4)
    assert merkle.build_manifest(table(SCHEMA)).isEmpty()


def test_only_unmodified_texts_pass_verification(table):
    rows = [
        *make_corpus(en=70, fr=9),
        (7_000, None, None, None, None),
        (7_002, "web", "fr", 5, "QUIET"),
    ]
    tampered_text = F.when(
        F.col("doc_id") % 2 == 0, F.translate("text", "a", "A")
    ).otherwise(F.col("text"))
    expected = list(
        reference_proof_checks(
            rows,
            lambda row: (
                row[4].replace("a", "A") if row[4] and row[0] % 2 == 0 else row[4]
            ),
        )
    )
    assert_rows_equal(
        queries.verify_document_proofs(table(SCHEMA, *rows), tampered_text), expected
    )
    assert {row[-1] for row in expected} == {True, False}


def test_manifest_plan_has_only_the_two_ranking_joins(table):
    plan = merkle.build_manifest(
        table(SCHEMA, *make_corpus(en=70, fr=9)), block_levels=1
    )._jdf.queryExecution()
    joins = [
        line for line in plan.optimizedPlan().toString().splitlines() if "Join " in line
    ]
    assert len(joins) == 2 and all("range" in join for join in joins)


def test_audit_reports_status_of_each_document(table):
    rows = [(doc_id, "web", "en", 1, "x") for doc_id in range(6)]
    manifest = merkle.build_manifest(table(SCHEMA, *rows))
    edited = [(doc_id, "web", "en", 1, "y") for doc_id in (1, 2, 6)]
    forged = manifest.withColumn(
        "leaf",
        F.when(F.col("doc_id") == 2, reference_leaf_hash(edited[1])).otherwise(
            F.col("leaf")
        ),
    )
    current_docs = table(SCHEMA, rows[0], *edited, rows[4], rows[4], rows[5])
    expected = enumerate(
        ["intact", "changed", "forged", "removed", "changed", "intact", "added"]
    )
    assert_rows_equal(
        merkle.audit_documents(current_docs, forged, next(reference_manifest(rows))[3]),
        list(expected),
    )


def reference_manifest_gaps(full_manifest, provided_rows):
    """Traverse the tree of ``full_manifest``, yielding subtrees missing from ``provided_rows`` and duplicate leaves."""

    def get_path(proof):
        return tuple(len(left) for left, _ in reversed(proof))

    hashes_by_path = {}
    provided_paths = [get_path(proof) for _, proof in provided_rows]
    for node_hash, proof in full_manifest:
        hashes_by_path[get_path(proof)] = node_hash
        for level, (left, right) in enumerate(proof, 1):
            hashes_by_path[get_path(proof[level:])] = node_hash = digest(
                *left, node_hash, *right
            )
    covered_paths = {
        path[:depth] for path in provided_paths for depth in range(len(path) + 1)
    }
    for path, node_hash in hashes_by_path.items():
        if path not in covered_paths and (not path or path[:-1] in covered_paths):
            yield list(path), node_hash, "withheld"
        elif provided_paths.count(path) > 1:
            yield list(path), node_hash, "repeated"


@pytest.fixture(scope="module")
def proofs(table):
    rows = [*make_corpus(en=30, fr=4, de=1), *[(5_000, None, None, None, None)] * 2]
    manifest = merkle.build_manifest(table(SCHEMA, *rows), fanout=3).collect()
    return manifest[0].root, sorted(
        (row.leaf, [tuple(step) for step in row.proof]) for row in manifest
    )


def run_gap_check(table, rows, root):
    return merkle.find_manifest_gaps(
        table(f"leaf string, proof {merkle.PROOF_SCHEMA}", *rows).withColumn(
            "place", F.lit(1)
        ),
        root,
    )


@pytest.mark.parametrize("times", [[1], [0], [1, 1, 0, 2], [0, 0, 0, 0, 0, 0, 0, 3]])
def test_detects_missing_and_duplicate_manifest_rows(table, proofs, times):
    root, full_manifest = proofs
    provided_rows = [
        row
        for row, count in zip(full_manifest, itertools.cycle(times))
        for _ in range(count)
    ]
    expected = list(reference_manifest_gaps(full_manifest, provided_rows))
    assert bool(expected) == (times != [1])
    assert_rows_equal(run_gap_check(table, provided_rows, root), expected)


def test_gap_check_ignores_forged_null_and_malformed_proofs(table, proofs):
    root, full_manifest = proofs
    leaf, ((left, right), *upper_steps) = removed_row = next(
        row for row in full_manifest if len(row[1][0][1]) == 2
    )
    valid_rows = [row for row in full_manifest if row != removed_row]
    invalid_rows = [
        (digest("other"), removed_row[1]),
        (leaf, None),
        (None, None),
        (leaf, [(left, ["".join(right)]), *upper_steps]),
    ]
    assert_rows_equal(
        run_gap_check(table, valid_rows + invalid_rows, root),
        list(reference_manifest_gaps(full_manifest, valid_rows)),
    )
