"""Brute-force reference implementations of the operators, intended for small inputs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, groupby

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def build_shingles(text: str | None, shingle_size: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def find_jaccard_components(
    rows: list[tuple], shingle_size: int = 5, threshold_percent: int = 75
) -> list[tuple[int, int, int]]:
    shingle_sets = [
        (doc_id, build_shingles(text, shingle_size)) for doc_id, text in rows
    ]
    edges = (
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if not left.isdisjoint(right)
        and 100 * len(left & right) >= threshold_percent * len(left | right)
    )
    component_ids = find_connected_components((doc_id for doc_id, _ in rows), edges)
    return sorted(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )


def remove_duplicate_spans(
    texts: list[str | None], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed duplicate spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window_size]
        for data in encoded
        for start in range(len(data) - window_size + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if counts[data[start : start + window_size]] > 1:
                removal_mask[start : start + window_size] = b"\x01" * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        results.append(
            (
                [(run[0], run[-1] + 1) for run in runs],
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        previous_row, row = row, [i]
        for target_char, diagonal, upper in zip(target, previous_row, previous_row[1:]):
            row.append(
                min(row[-1] + 1, upper + 1, diagonal + (source_char != target_char))
            )
    return row[-1]


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(character) for character in value if character.isdigit()]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 9 <= len(digits) <= 15

    matches = (
        (pii_type, match)
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (pii_type, *match.span())
            for pii_type, match in matches
            if is_valid(pii_type, match[0])
        ),
        key=lambda span: span[1],
    )
