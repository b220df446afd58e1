"""Pure-Python reference implementation of the Merkle manifest, built level by level."""

from __future__ import annotations

import hashlib
from collections import defaultdict


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: dict) -> str:
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_tree(
    leaves: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's inclusion proof: its left and right siblings at each level."""
    level, positions, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fan_out
            proof.append(
                (
                    "".join(level[start:position]),
                    "".join(level[position + 1 : start + fan_out]),
                )
            )
        level = [
            digest(*level[start : start + fan_out])
            for start in range(0, len(level), fan_out)
        ]
        positions = [position // fan_out for position in positions]
    return level[0], proofs


def build_manifest(rows: list[dict], fan_out: int = 2) -> list[tuple]:
    """Return (doc_id, part, leaf, subroot, root, proof) tuples sorted by doc_id."""
    rows_by_lang = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        rows_by_lang[row["lang"]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    trees = [
        build_tree([hash_leaf(row) for row in rows_by_lang[lang]], fan_out)
        for lang in langs
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in trees], fan_out)
    return sorted(
        (row["doc_id"], lang, hash_leaf(row), subroot, root, proof + subroot_proof)
        for lang, (subroot, proofs), subroot_proof in zip(langs, trees, subroot_proofs)
        for row, proof in zip(rows_by_lang[lang], proofs)
    )


def compute_root_from_proof(leaf: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        leaf = digest(left_siblings, leaf, right_siblings)
    return leaf
