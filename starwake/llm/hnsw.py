"""Per-shard HNSW index (Malkov and Yashunin, 2018) for maximum inner product search.

Nodes are numbered from the highest level down, so layer l consists of the first `layer_sizes[l]` nodes and all
layers fit in one flat adjacency array. Both searches and insertions are batched so that the per-node work is
vectorized in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starwake.llm.arrays import changes, lengths_to_offsets, positions_in_runs

NO_NODE = -1

_BATCH_SIZE = 256
_NODES_PER_STEP = 4
_CACHED_VALUES = 2**16
# The bit that marks a node in a beam as not yet expanded.
_UNEXPANDED_BIT = 1


@dataclass(frozen=True)
class HnswGraph:
    """Hierarchical navigable small-world graph with fixed-width adjacency lists, padded with NO_NODE.

    Each node has `2 * links` neighbour slots in the bottom layer and `links` in upper layers, plus `spare` extra
    slots. During construction, the extra slots buffer new edges to reduce pruning. A built graph has one extra
    slot, which points to the next node in the layer, forming a ring that keeps every node reachable.
    """

    vectors: np.ndarray
    links: int
    layer_sizes: np.ndarray
    neighbours: np.ndarray
    spare: int = 1

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> HnswGraph:
        """Build a graph from float32 `vectors`. They must be in random order, as the first get the highest levels."""
        sizes = [len(vectors)]
        while sizes[-1] >= links:
            sizes.append(sizes[-1] // links)
        num_slots = (2 * sum(sizes) + sizes[0]) * links
        graph = cls(
            vectors,
            links,
            np.array(sizes),
            np.full(num_slots, NO_NODE, np.int32),
            spare=links,
        )
        inserted = 1
        while inserted < len(vectors):
            batch = np.arange(
                inserted,
                min(2 * inserted, inserted + _BATCH_SIZE, len(vectors)),
                dtype=np.int32,
            )
            graph._insert(batch, beam)
            inserted += len(batch)
        final_layers = []
        for layer in graph.layers:
            nodes = np.arange(len(layer), dtype=np.int32)
            graph._prune(layer, nodes, layer)
            final_layers.append(
                np.column_stack([layer[:, : -graph.spare], np.roll(nodes, -1)]).ravel()
            )
        return cls(vectors, links, graph.layer_sizes, np.concatenate(final_layers))

    @property
    def layers(self) -> list[np.ndarray]:
        """A view of each layer, bottom first, with one row of neighbours per node."""
        widths = (
            np.where(np.arange(len(self.layer_sizes)) == 0, 2 * self.links, self.links)
            + self.spare
        )
        parts = np.split(
            self.neighbours, lengths_to_offsets(self.layer_sizes * widths)[1:-1]
        )
        return [part.reshape(-1, width) for part, width in zip(parts, widths)]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top `beam` nodes found for each query, best first, or all nodes if there are at most `beam`."""
        results, (bottom, *upper) = [], self.layers
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            entry_points = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(upper):
                entry_points = self._search_layer(
                    layer, batch, entry_points, _NODES_PER_STEP
                )
            results.append(
                self._search_layer(bottom, batch, entry_points, min(beam, len(bottom)))
            )
        return np.concatenate(results)

    def _insert(self, nodes: np.ndarray, beam: int) -> None:
        entry_points = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            new_nodes = nodes[nodes < len(layer)]
            entry_points = self._search_layer(
                layer,
                self.vectors[nodes],
                entry_points,
                beam if len(new_nodes) else _NODES_PER_STEP,
            )
            if len(new_nodes):
                # Nodes in the same batch aren't reachable through the graph yet, so compare them directly.
                pairwise_scores = self.vectors[new_nodes] @ self.vectors[new_nodes].T
                batch_neighbours = new_nodes[
                    np.argsort(-pairwise_scores, axis=1)[:, : self.links]
                ]
                self._link(
                    layer,
                    new_nodes,
                    np.hstack([entry_points[: len(new_nodes)], batch_neighbours]),
                )
                self._link_back(layer, new_nodes)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run beam search on one layer, expanding each query's best unexpanded nodes until none remain."""
        width = max(beam, entry_points.shape[1])
        entry_points = np.pad(
            entry_points,
            [(0, 0), (0, width - entry_points.shape[1])],
            constant_values=NO_NODE,
        )
        beams = _pack_sort_keys(self._scores(queries, entry_points), entry_points)
        # Each query has one visited flag for NO_NODE, followed by one per node.
        visited = np.zeros(len(queries) * (len(layer) + 1), bool)
        visited_offsets = np.arange(len(queries))[:, None] * (len(layer) + 1) - NO_NODE
        visited[visited_offsets + entry_points] = visited[visited_offsets + NO_NODE] = (
            True
        )

        while len(active := np.flatnonzero((beams & _UNEXPANDED_BIT).any(axis=1))):
            sort_keys = beams[active]
            offsets = visited_offsets[active]
            rows = np.arange(len(active))[:, None]
            selected = np.argsort(
                (sort_keys & _UNEXPANDED_BIT) == 0, axis=1, kind="stable"
            )[:, :_NODES_PER_STEP]
            expanded = sort_keys[rows, selected]
            sort_keys[rows, selected] = expanded & ~_UNEXPANDED_BIT
            candidates = layer[_unpack_nodes(expanded)]
            candidates[(expanded & _UNEXPANDED_BIT) == 0] = NO_NODE
            candidates = candidates.reshape(len(active), -1)
            candidates = _deduplicate_nodes(
                _mask_nodes(candidates, visited.take(offsets + candidates))
            )
            visited[offsets + candidates] = True

            merged = np.hstack(
                [
                    sort_keys,
                    _pack_sort_keys(
                        self._scores(queries[active], candidates), candidates
                    ),
                ]
            )
            merged.sort(axis=1)
            beams[active] = merged[:, :width]
        return _unpack_nodes(beams[:, :beam])

    def _link(
        self, layer: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Select neighbours closer to the node than to any already selected, then backfill with the nearest others."""
        degree = layer.shape[1] - self.spare
        candidates = _deduplicate_nodes(
            _mask_nodes(candidates, candidates == nodes[:, None])
        )
        scores = self._scores(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)

        is_diverse = np.empty((*candidates.shape, candidates.shape[1]), bool)
        for rows, vectors in self._gathered(candidates):
            np.less_equal(
                vectors @ vectors.transpose(0, 2, 1).copy(),
                scores[rows, None, :],
                out=is_diverse[rows],
            )
        is_diverse |= np.tri(candidates.shape[1], dtype=bool)
        is_selected = candidates != NO_NODE
        for rank in range(candidates.shape[1]):
            is_selected &= is_diverse[:, rank] | ~is_selected[:, rank, None]
        selected = np.take_along_axis(
            candidates, np.argsort(~is_selected, axis=1, kind="stable")[:, :degree], 1
        )
        layer[nodes] = np.pad(
            selected,
            [(0, 0), (0, layer.shape[1] - selected.shape[1])],
            constant_values=NO_NODE,
        )

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray) -> None:
        """Add reverse edges for the new nodes, up to `spare` per adjacency list at a time, pruning on overflow."""
        row, slot = np.nonzero(layer[nodes] != NO_NODE)
        order = np.argsort(layer[nodes[row], slot], kind="stable")
        sources = nodes[row][order]
        targets = layer[nodes[row], slot][order]
        batch_ids, columns = np.divmod(positions_in_runs(changes(targets)), self.spare)
        for batch_id in np.unique(batch_ids):
            batch_targets, target_idx = np.unique(
                targets[batch_ids == batch_id], return_inverse=True
            )
            new_neighbours = np.full(
                (len(batch_targets), self.spare), NO_NODE, np.int32
            )
            new_neighbours[target_idx, columns[batch_ids == batch_id]] = sources[
                batch_ids == batch_id
            ]
            merged = np.sort(np.hstack([layer[batch_targets], new_neighbours]), axis=1)
            layer[batch_targets] = merged[:, self.spare :]
            overflows = merged[:, self.spare - 1] != NO_NODE
            self._prune(layer, batch_targets[overflows], merged[overflows])

    def _prune(
        self, layer: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
    ) -> None:
        for start in range(0, len(nodes), _BATCH_SIZE):
            self._link(
                layer,
                nodes[start : start + _BATCH_SIZE],
                candidates[start : start + _BATCH_SIZE],
            )

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = np.empty((*nodes.shape, 1), np.float32)
        for rows, vectors in self._gathered(nodes):
            np.matmul(vectors, queries[rows, :, None], out=products[rows])
        return np.where(nodes == NO_NODE, -np.inf, products[:, :, 0])

    def _gathered(self, nodes: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (row slice, node vectors) in small chunks so the vectors are still in the CPU cache when used."""
        step = 1 + _CACHED_VALUES // max(nodes.shape[1] * self.vectors.shape[1], 1)
        for start in range(0, len(nodes), step):
            yield slice(start, start + step), self.vectors.take(
                nodes[start : start + step], axis=0
            )


def _pack_sort_keys(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack score, node and _UNEXPANDED_BIT into an int64 that sorts nearest first, so one sort updates a beam."""
    bits = (-scores).view(np.int32)
    sortable_bits = bits ^ (bits >> 31 & 0x7FFFFFFF)
    return sortable_bits.astype(np.int64) << 32 | (
        (nodes - NO_NODE) << 1 | (nodes != NO_NODE)
    )


def _unpack_nodes(sort_keys: np.ndarray) -> np.ndarray:
    return (sort_keys.astype(np.int32) >> 1) + NO_NODE


def _mask_nodes(nodes: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Replace masked nodes with NO_NODE. It has every bit set, so a bitwise OR does this without branching."""
    return nodes | -mask.view(np.int8)


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    """Deduplicate the nodes in each row and drop columns that contain only padding."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, 1:] = _mask_nodes(nodes[:, 1:], nodes[:, 1:] == nodes[:, :-1])
    nodes.sort(axis=1)
    return nodes[:, np.count_nonzero(nodes.max(axis=0) == NO_NODE) :]
