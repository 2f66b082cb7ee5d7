"""Task-level k-nearest-neighbour search on one tile of query rows and donors."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotwise.operators.kdtree import BoundingBoxes, PointIndex, to_points

# Fetch a few extra candidates so that one search covers all value columns that are mostly non-null.
_EXTRA_CANDIDATES = 2
# For the rare row that still has too few neighbours, a wider search is cheaper than building another index.
_SEARCH_EXPANSION_FACTOR = 8


@dataclass(frozen=True)
class TileSearch:
    """A neighbour search over records with `groups`, `id`, `axes`, `cell`, `is_donor` and, for donors, `values`."""

    groups: list[str]
    axes: list[str]
    values: list[str]
    k: int
    include_self: bool

    @property
    def candidates(self) -> int:
        """Return the number of donors to fetch so that `k` remain if the self-match is excluded."""
        return self.k if self.include_self else self.k + 1

    @property
    def kept(self) -> list[str]:
        """Return the input columns that are passed through to the result."""
        return [*self.groups, "id", *self.axes, "cell", "donor_slices"]

    def search(
        self,
        tile: Iterator[pa.RecordBatch],
        bounding_boxes: Mapping[tuple, BoundingBoxes] | None,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the query rows with a neighbour list per value column, and `visits`: the other cells to search.

        `bounding_boxes` holds the cell bounds per group and value column. Without it, `visits` is empty.
        """
        batches = list(tile)
        donor_batches = [
            batch.select(["id", *self.axes, *self.values]).filter(batch["is_donor"])
            for batch in batches
        ]
        donors = _Donors(
            self, self._thinned(pa.Table.from_batches(donor_batches).sort_by("id"))
        )
        for batch in batches:
            query_batch = batch.filter(pc.invert(batch["is_donor"]))
            if query_batch.num_rows:
                yield self._search_batch(query_batch, donors, bounding_boxes)

    def _thinned(self, donors: pa.Table) -> pa.Table:
        """Keep the first `candidates` donors for each combination of coordinates and null pattern."""
        dedup_keys = np.array(
            [
                *to_points(donors, self.axes),
                *(np.isnan(donors[name].to_numpy()) for name in self.values),
            ]
        )
        # Duplicate keys have equal sums, so only donors with a frequent sum need the full sort.
        _, sum_indices, counts = np.unique(
            sum(dedup_keys), return_inverse=True, return_counts=True
        )
        possible_duplicates = np.flatnonzero(counts[sum_indices] > self.candidates)
        order = possible_duplicates[np.lexsort(dedup_keys[:, possible_duplicates])]
        lagged = order[: -self.candidates]
        current = order[self.candidates :]
        keep_mask = np.ones(len(sum_indices), bool)
        keep_mask[current] = (dedup_keys[:, lagged] != dedup_keys[:, current]).any(
            axis=0
        )
        return donors.filter(keep_mask)

    def _search_batch(
        self, batch: pa.RecordBatch, donors: "_Donors", bounding_boxes: Mapping | None
    ) -> pa.RecordBatch:
        first_row = batch.slice(0, 1).to_pylist()[0]
        points = to_points(batch, self.axes)
        result = batch.select(self.kept)
        visits = [np.empty((2, 0), dtype=np.int64)]
        for name, indices, sq_distances in donors.nearest(
            points, batch["id"].to_numpy()
        ):
            is_valid = indices >= 0
            fields = [
                sq_distances[is_valid],
                donors.ids[indices[is_valid]],
                donors.values[name][indices[is_valid]],
            ]
            neighbors = pa.StructArray.from_arrays(
                fields, ["squared_distance", "id", "value"]
            )
            result = result.append_column(
                name, _to_list_array(is_valid.sum(axis=1), neighbors)
            )
            # Any slice of a cell's donors gives a valid search radius, so only the first computes `visits`.
            if bounding_boxes and first_row["donor_slice"] == 0:
                group_boxes = bounding_boxes[
                    (*(first_row[group] for group in self.groups), name)
                ]
                for row_indices, cell_ids in group_boxes.within(
                    points, sq_distances[:, -1], self.candidates
                ):
                    visits.append(
                        np.array([row_indices, cell_ids])[
                            :, cell_ids != first_row["cell"]
                        ]
                    )

        row_indices, cell_ids = np.unique(np.hstack(visits), axis=1)
        return result.append_column(
            "visits",
            _to_list_array(
                np.bincount(row_indices, minlength=len(batch)),
                pa.array(cell_ids, pa.int32()),
            ),
        )


class _Donors:
    """A tile's donors sorted by id, with a shared spatial index and lazily built indexes per value column."""

    def __init__(self, search: TileSearch, table: pa.Table):
        self.search = search
        self.ids = table["id"].to_numpy()
        self.points = to_points(table, search.axes)
        self.values = {name: table[name].to_numpy() for name in search.values}
        self.index = PointIndex(self.points)
        self.by_value: dict[str, tuple[np.ndarray, PointIndex]] = {}

    def nearest(
        self, points: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Yield each value column's name with the indices and squared distances of every row's nearest donors."""
        num_extra = _EXTRA_CANDIDATES if len(self.values) > 1 else 0
        candidates, candidate_sq_distances = self.index.nearest(
            points, self.search.candidates + num_extra
        )
        is_allowed = self._allowed(candidates, ids)
        for name, values in self.values.items():
            indices, sq_distances = self._first_usable(
                candidates,
                candidate_sq_distances,
                is_allowed & ~np.isnan(values[candidates]),
            )
            if (
                len(incomplete := np.flatnonzero(indices[:, -1] < 0))
                and np.isnan(values).mean() < 0.5
            ):
                indices[incomplete], sq_distances[incomplete] = self._among_more(
                    values, points[:, incomplete], ids[incomplete]
                )
            if len(incomplete := np.flatnonzero(indices[:, -1] < 0)):
                indices[incomplete], sq_distances[incomplete] = self._nearest_with(
                    name, points[:, incomplete], ids[incomplete]
                )
            yield name, indices, sq_distances

    def _among_more(
        self, values: np.ndarray, points: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates, sq_distances = self.index.nearest(
            points, _SEARCH_EXPANSION_FACTOR * self.search.candidates
        )
        return self._first_usable(
            candidates,
            sq_distances,
            self._allowed(candidates, ids) & ~np.isnan(values[candidates]),
        )

    def _nearest_with(
        self, name: str, points: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if name not in self.by_value:
            non_null_indices = np.flatnonzero(~np.isnan(self.values[name]))
            self.by_value[name] = non_null_indices, PointIndex(
                self.points[:, non_null_indices]
            )
        non_null_indices, index = self.by_value[name]
        candidates, sq_distances = index.nearest(points, self.search.candidates)
        return self._first_usable(
            non_null_indices[candidates],
            sq_distances,
            self._allowed(non_null_indices[candidates], ids),
        )

    def _allowed(self, candidates: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return (self.ids[candidates] != ids[:, None]) | self.search.include_self

    def _first_usable(
        self, candidates: np.ndarray, sq_distances: np.ndarray, is_valid: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Keep each row's first `k` valid candidates, padding with index -1 and infinite distance."""
        keep_mask = is_valid & (
            is_valid.cumsum(axis=1, dtype=np.int32) <= self.search.k
        )
        output_mask = np.arange(self.search.k) < keep_mask.sum(axis=1)[:, None]
        top_indices = np.full(output_mask.shape, -1)
        top_sq_distances = np.full(output_mask.shape, np.inf)
        top_indices[output_mask], top_sq_distances[output_mask] = (
            candidates[keep_mask],
            sq_distances[keep_mask],
        )
        return top_indices, top_sq_distances


def _to_list_array(lengths: np.ndarray, items: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), items
    )
