"""Brute-force reference implementations used to verify the library's algorithms."""


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance using row-by-row dynamic programming."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            substitution_cost = prev_row[j - 1] + (left_char != right_char)
            row.append(min(substitution_cost, prev_row[j] + 1, row[-1] + 1))
    return row[-1]


def smallest_connected(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
