"""Per-task logic that scans a slice of page outlines to find each page's neighbours."""

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from operator import and_
from os.path import commonprefix
from typing import Any

import pyarrow as pa

from tallyboard.llm.alignment import find_lcs_indices
from tallyboard.llm.tasks import iter_rows

_SearchState = dict[str, Any]

_NEIGHBOUR_TYPE = pa.struct(
    {
        "path": pa.string(),
        "content": pa.binary(),
        "closeness": pa.int32(),
        "places": pa.list_(pa.int32()),
    }
)
_SEARCH_SCHEMA = pa.schema(
    {
        "page": pa.binary(),
        "is_marked": pa.bool_(),
        "step": pa.int32(),
        "visited": pa.int64(),
        "has_news": pa.bool_(),
        "next": pa.int64(),
        "partners": pa.list_(_NEIGHBOUR_TYPE),
    }
)
_SIGNATURE_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "kind": pa.string(),
        "trait": pa.binary(),
        "first": pa.int64(),
        "last": pa.int64(),
    }
)


class _Slice:
    """Page outlines at positions ``first`` to ``last``; ``core`` counts the lines common to all."""

    def __init__(self, outlines: pa.Table) -> None:
        outlines = outlines.sort_by("position")
        first_row = outlines.slice(0, 1).to_pylist()[0]
        self.number = first_row["slice"]
        self.first = first_row["position"]
        self.last = self.first + len(outlines) - 1
        self.stretches = {
            run["kind"]: run["ends"] for run in first_row.get("stretches") or []
        }
        self.hosts = outlines["host"].to_pylist()
        self.paths = outlines["path"].to_pylist()
        self.hashes = outlines["hashes"].to_numpy()
        self.contents = [_digest(hashes.tobytes()) for hashes in self.hashes]
        self.core = reduce(and_, (Counter(hashes.tolist()) for hashes in self.hashes))
        self.is_one_path = (self.hosts[0], self.paths[0]) == (
            self.hosts[-1],
            self.paths[-1],
        )

    def advance(
        self, search: _SearchState, max_neighbours: int, duplicate_ratio: float
    ) -> _SearchState:
        """Scan this slice and return the new state. ``has_news`` flags a new neighbour or completion."""
        neighbours = list(search["partners"])
        next_position = self._walk(search, neighbours, max_neighbours, duplicate_ratio)
        return {
            **{name: search[name] for name in ("page", "is_marked", "step")},
            "visited": self.number,
            "has_news": next_position is None
            or len(neighbours) > len(search["partners"]),
            "next": next_position,
            "partners": neighbours,
        }

    def _walk(
        self,
        search: _SearchState,
        neighbours: list,
        max_neighbours: int,
        duplicate_ratio: float,
    ) -> int | None:
        """Append to ``neighbours`` and return the position to resume from, or ``None`` if done."""
        step = search["step"]
        start = search["next"] - self.first
        rows = range(len(self.paths))
        candidates = (
            rows[max(start, 0) :] if step > 0 else rows[: max(start + 1, 0)][::-1]
        )
        if not candidates or self.hosts[candidates[0]] != search["host"]:
            return None

        page_lines = Counter(search["hashes"])
        sizes = dict(zip(search["hashes"], search["sizes"]))
        min_overlap = sum(search["sizes"]) * (
            duplicate_ratio if search["is_marked"] else 1
        )

        def is_duplicate(lines: Counter) -> bool:
            return (
                sum(sizes[line] * count for line, count in (lines & page_lines).items())
                >= min_overlap
            )

        used_paths = {search["path"], *(neighbour["path"] for neighbour in neighbours)}
        if self.is_one_path and self.paths[0] in used_paths:
            return self._beyond(step, "path")
        if is_duplicate(self.core):
            return self._beyond(step, "core")

        seen_digests = {neighbour["content"] for neighbour in neighbours}
        for row in candidates:
            path, digest = self.paths[row], self.contents[row]
            if self.hosts[row] != search["host"]:
                return None
            if path in used_paths or digest in seen_digests:
                continue
            seen_digests.add(digest)
            hashes = self.hashes[row].tolist()
            if is_duplicate(Counter(hashes)):
                continue
            used_paths.add(path)
            prefix_length = len(commonprefix([path, search["path"]]))
            lcs_indices = find_lcs_indices(search["hashes"], hashes)
            neighbours.append(
                {
                    "path": path,
                    "content": digest,
                    "closeness": prefix_length,
                    "places": lcs_indices,
                }
            )
            if len(neighbours) >= max_neighbours:
                return None
        return self._beyond(step)

    def _beyond(self, step: int, run_kind: str | None = None) -> int:
        first, last = self.stretches.get(run_kind, (self.first, self.last))
        return last + 1 if step > 0 else first - 1


def start_searches(
    outlines: pa.Table, max_neighbours: int, duplicate_ratio: float
) -> pa.Table:
    """Search in both directions from each page the slice owns, up to the slice boundaries."""
    searches = (
        {**page, "step": step, "next": page["position"], "partners": []}
        for page in iter_rows(outlines.to_batches())
        if max_neighbours and not page["is_borrowed"]
        for step in (-1, 1)
    )
    return _advance_searches(searches, outlines, max_neighbours, duplicate_ratio)


def resume_searches(
    searches: pa.Table, outlines: pa.Table, max_neighbours: int, duplicate_ratio: float
) -> pa.Table:
    """Resume searches in another slice. An empty slice is out of range and terminates them."""
    states = iter_rows(searches.to_batches())
    if len(outlines):
        return _advance_searches(states, outlines, max_neighbours, duplicate_ratio)
    terminal_fields = {"has_news": True, "next": None}
    finished = [
        {**state, **terminal_fields, "visited": state["slice"]} for state in states
    ]
    return pa.Table.from_pylist(finished, _SEARCH_SCHEMA)


def compute_slice_signatures(outlines: pa.Table) -> pa.Table:
    """Return digests of the ``path`` and ``core`` lines shared by all pages in a slice, if any."""
    page_slice, shared_values = _Slice(outlines), {}
    if page_slice.is_one_path:
        shared_values["path"] = (page_slice.hosts[0], page_slice.paths[0])
    if page_slice.core:
        shared_values["core"] = sorted(page_slice.core.items())
    bounds = {
        "slice": page_slice.number,
        "first": page_slice.first,
        "last": page_slice.last,
    }
    signatures = [
        {**bounds, "kind": kind, "trait": _digest(repr(value).encode())}
        for kind, value in shared_values.items()
    ]
    return pa.Table.from_pylist(signatures, _SIGNATURE_SCHEMA)


def _advance_searches(
    searches: Iterator[_SearchState],
    outlines: pa.Table,
    max_neighbours: int,
    duplicate_ratio: float,
) -> pa.Table:
    page_slice = _Slice(outlines)
    states = [
        page_slice.advance(search, max_neighbours, duplicate_ratio)
        for search in searches
    ]
    return pa.Table.from_pylist(states, _SEARCH_SCHEMA)


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()
