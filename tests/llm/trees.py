"""Reference implementations of the conversation trie and the Merkle manifest."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256


def digest(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated strings."""
    return sha256("".join(parts).encode()).hexdigest()


def expected_trie_rows(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    """Return one row per distinct conversation prefix. Each turn is a ``(role, text)`` pair."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    rows = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        rows.append(
            (
                ids[0],
                len(prefix),
                ids_by_prefix[prefix[:-1]][0] if prefix else None,
                len(ids),
                child_counts[prefix],
                sum(not child_counts[node] for node in subtree),
                sum(
                    (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                    for node in subtree
                    if node
                ),
                digest(
                    ",".join(
                        str(n) for n in ids if len(conversations[n]) == len(prefix)
                    )
                ),
            )
        )
    return rows


def leaf_of(record: Sequence) -> str:
    """Return the Merkle leaf hash of a ``(doc_id, source, lang, n_chars, text)`` record."""
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in record)
    )


def expected_manifest_rows(
    records: Sequence[tuple], edit: Callable[[tuple], tuple]
) -> list[tuple]:
    """Build each record's Merkle proof and use it to recompute the root from the edited record."""
    records_by_source = defaultdict(list)
    for record in sorted(
        records, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))
    ):
        records_by_source[record[1]].append(record)
    sources = sorted(
        records_by_source,
        key=lambda source: (source is not None, (source or "").encode()),
    )
    trees = [
        _build_merkle_levels(list(map(leaf_of, records_by_source[source])))
        for source in sources
    ]
    top_tree = _build_merkle_levels([tree[-1][0] for tree in trees])

    rows = []
    for source_index, (source, tree) in enumerate(zip(sources, trees)):
        for position, record in enumerate(records_by_source[source]):
            computed_hash, proof = leaf_of(edit(record)), []
            for left, right in _get_merkle_siblings(
                tree, position
            ) + _get_merkle_siblings(top_tree, source_index):
                computed_hash = digest(*left, computed_hash, *right)
                proof += left + right
            original_hashes = (
                leaf_of(record),
                tree[-1][0],
                top_tree[-1][0],
                digest(*proof),
            )
            rows.append(
                (
                    record[0],
                    *original_hashes,
                    computed_hash,
                    computed_hash == top_tree[-1][0],
                )
            )
    return rows


def _build_merkle_levels(nodes: list[str]) -> list[list[str]]:
    if len(nodes) <= 1:
        return [nodes]
    return [
        nodes,
        *_build_merkle_levels(
            [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        ),
    ]


def _get_merkle_siblings(
    levels: list[list[str]], position: int
) -> list[tuple[list[str], list[str]]]:
    siblings = []
    for nodes in levels[:-1]:
        group_start = position - position % 16
        siblings.append(
            (nodes[group_start:position], nodes[position + 1 : group_start + 16])
        )
        position //= 16
    return siblings
