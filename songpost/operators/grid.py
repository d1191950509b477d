"""Connected-component labelling of grid cells. Runs inside a single task, on the cells of one map."""

import numpy as np

# Offsets to four of a cell's eight neighbours; the other four are covered by symmetry.
_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def label_connected_components(columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Label each cell with the smallest index in its connected component. Cells must be distinct."""
    src, dst = _find_adjacent_pairs(columns, rows)
    root = np.arange(len(columns))
    while (unmerged := root[src] != root[dst]).any():
        src_roots = root[src[unmerged]]
        dst_roots = root[dst[unmerged]]
        np.minimum.at(
            root, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
    return root


def _find_adjacent_pairs(
    columns: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of cells that share an edge or a corner, as two index arrays."""
    # Pad by one row so that the top of a column is not treated as adjacent to the bottom of the next.
    height = rows.max() - rows.min() + 2
    cell_keys = columns * height + rows
    sort_order = np.argsort(cell_keys)
    neighbour_keys = cell_keys[:, None] + np.array(
        [dx * height + dy for dx, dy in _NEIGHBOURS]
    )
    candidates = sort_order[
        np.searchsorted(cell_keys, neighbour_keys, sorter=sort_order).clip(
            max=len(cell_keys) - 1
        )
    ]
    is_match = cell_keys[candidates] == neighbour_keys
    return is_match.nonzero()[0], candidates[is_match]
