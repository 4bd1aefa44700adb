"""Brute-force reference implementations of queries SQL cannot express. Each takes a DuckDB connection to the tables."""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from datetime import datetime
from fractions import Fraction
from itertools import count, pairwise, product
from xml.etree import ElementTree

import duckdb
import numpy as np
from duckdb import DuckDBPyConnection as Duck

from tests.support import create_arrow_table, to_coordinates, run_reference_sql, run_sql
from trailspark.functions.markings import COLOURS, KCT_COLUMNS
from trailspark.queries import render_definition_sql
from trailspark.schemas import ELEMENT_TABLES

Point = tuple[float, float]


def length(points: Sequence[Point]) -> float:
    return sum((math.dist(a, b) for a, b in pairwise(points)), 0.0)


def area(ring: Sequence[Point]) -> float:
    exact_ring = [(Fraction(x), Fraction(y)) for x, y in ring]
    return float(
        abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in pairwise(exact_ring))) / 2
    )


def distance_to_segment(point: Point, a: Point, b: Point) -> float:
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = (
        ((point[0] - a[0]) * dx + (point[1] - a[1]) * dy) / (dx * dx + dy * dy)
        if a != b
        else 0
    )
    t = min(1, max(0, t))
    return math.dist(point, (a[0] + t * dx, a[1] + t * dy))


def find_connected_components(
    keys_by_item: Mapping[Hashable, Iterable[Hashable]],
) -> list[set]:
    """Return the sets of items connected through shared keys, using flood fill."""
    items_by_key = defaultdict(list)
    for item, keys in keys_by_item.items():
        for key in keys:
            items_by_key[key].append(item)
    components, unvisited = [], set(keys_by_item)
    while unvisited:
        stack = [unvisited.pop()]
        components.append(set(stack))
        while stack:
            neighbours = {
                other
                for key in keys_by_item[stack.pop()]
                for other in items_by_key.pop(key, ())
            } & unvisited
            unvisited -= neighbours
            components[-1] |= neighbours
            stack += neighbours
    return components


def chains(ends: Sequence[tuple[Hashable, Hashable]]) -> list[tuple[set[int], bool]]:
    """Chain pieces where exactly two endpoints meet, and return (piece indices, is closed) for each chain."""
    degree = Counter(end for pair in ends for end in pair)
    join_keys = {
        piece: [end for end in pair if degree[end] == 2]
        for piece, pair in enumerate(ends)
    }
    return [
        (group, all(len(join_keys[piece]) == 2 for piece in group))
        for group in find_connected_components(join_keys)
    ]


def _group_shapes_by_way(rows: Iterable[dict]) -> dict[int, set[tuple[Point, ...]]]:
    shapes = defaultdict(set)
    for row in rows:
        shapes[row["osm_id"]].add(tuple(to_coordinates(row["way"])))
    return dict(shapes)


def _group_connected_ways(shapes: Mapping[int, set]) -> list[tuple[set[int], float]]:
    groups = find_connected_components(
        {way: [p for shape in parts for p in shape] for way, parts in shapes.items()}
    )
    return [
        (group, sum(length(shape) for way in group for shape in shapes[way]))
        for group in groups
    ]


def trail_network_components(duck: Duck) -> list[dict]:
    return [
        {
            "osm_id": way,
            "network_id": network_id,
            "n_ways": len(group),
            "network_m": length_m,
        }
        for group, length_m in _group_connected_ways(
            _group_shapes_by_way(run_reference_sql(duck, "track_piece_rows"))
        )
        for network_id in [min(group)]
        for way in group
    ]


def route_continuity(duck: Duck) -> list[dict]:
    shapes = _group_shapes_by_way(
        run_sql(duck, "SELECT osm_id, way FROM planet_osm_line WHERE len(way) >= 2")
    )
    routes = defaultdict(dict)
    for row in run_reference_sql(duck, "route_way_rows"):
        if row["osm_id"] in shapes:
            routes[row["rel_id"]][row["osm_id"]] = shapes[row["osm_id"]]
    return [
        {
            "rel_id": route,
            "n_ways": len(ways),
            "n_sections": len(sections),
            "longest_m": max(m for _, m in sections),
        }
        for route, ways in routes.items()
        for sections in [_group_connected_ways(ways)]
    ]


def merge_track_chains(duck: Duck) -> list[dict]:
    tracks = (
        row
        for row in run_reference_sql(duck, "full_track_rows")
        if row["n_points"] >= 2
    )
    pieces = list(
        {
            (
                r["osm_id"],
                tuple(r[c] for c in KCT_COLUMNS),
                tuple(to_coordinates(r["way"])),
            )
            for r in tracks
        }
    )
    return [
        {
            "min_osm_id": min(pieces[i][0] for i in group),
            **dict(zip(KCT_COLUMNS, pieces[min(group)][1])),
            "n_pieces": len(group),
            "length_m": sum(length(pieces[i][2]) for i in group),
            "closed": closed,
        }
        for group, closed in chains(
            [((markings, way[0]), (markings, way[-1])) for _, markings, way in pieces]
        )
    ]


def signpost_times(duck: Duck) -> list[dict]:
    graph = defaultdict(lambda: defaultdict(set))
    for row in run_reference_sql(duck, "full_track_rows"):
        for a, b in pairwise(to_coordinates(row["way"] or [])):
            if a != b:
                graph[b][a] = graph[a][b] = graph[a][b] | {
                    name for name in KCT_COLUMNS if row[name] is not None
                }
    points_sql = f"SELECT unnest(way, recursive := true) FROM ({render_definition_sql('track_piece_rows')})"
    draped_points = run_sql(
        duck,
        f"WITH points AS ({points_sql}) FROM ({render_definition_sql('draped_points')})",
    )
    heights = {(row["x"], row["y"]): row["ground"] for row in draped_points}

    def trace_leg(path: list[Point]) -> dict:
        while len(graph[path[-1]]) == 2:
            path += graph[path[-1]].keys() - {path[-2]}
        segments = [
            (
                math.dist(a, b),
                0 if None in (heights[a], heights[b]) else heights[b] - heights[a],
            )
            for a, b in pairwise(path)
        ]
        speeds_kmh = [
            6 * math.exp(-3.5 * abs(min(1, max(-1, rise / run)) + 0.05))
            for run, rise in segments
        ]
        return {
            **dict(zip(("from_x", "from_y", "to_x", "to_y"), path[0] + path[-1])),
            "ascent_m": sum((rise for _, rise in segments if rise >= 1e-6), 0.0),
            "minutes": sum(
                0.06 * run / speed for (run, _), speed in zip(segments, speeds_kmh)
            ),
            "length_m": length(path),
            "unknown_m": sum(
                (
                    math.dist(a, b)
                    for a, b in pairwise(path)
                    if None in (heights[a], heights[b])
                ),
                0.0,
            ),
            "colours": ",".join(
                c
                for c in COLOURS
                if any(f"kct_{c}" in graph[a][b] for a, b in pairwise(path))
            ),
        }

    return [
        trace_leg([start, node])
        for start, adjacent in graph.items()
        if len(adjacent) != 2
        for node in adjacent
    ]


def merge_contour_pieces(duck: Duck) -> list[dict]:
    rows = run_sql(duck, "FROM contour WHERE height IS NOT NULL AND len(the_geom) >= 2")
    ways = [to_coordinates(row["the_geom"]) for row in rows]
    return [
        {
            "gid": min(rows[i]["gid"] for i in group),
            "height": rows[min(group)]["height"],
            "n_pieces": len(group),
            "length_m": sum(length(ways[i]) for i in group),
            "closed": closed,
        }
        for group, closed in chains(
            [((r["height"], w[0]), (r["height"], w[-1])) for r, w in zip(rows, ways)]
        )
    ]


def assemble_route_lines(duck: Duck) -> list[dict]:
    ways = {
        row["id"]: to_coordinates(row["way"])
        for row in run_reference_sql(duck, "assembled_way_rows")
    }
    members = (
        m
        for m in run_reference_sql(duck, "relation_member_rows")
        if (m["tags"] or {}).get("type") == "route"
    )
    pieces = sorted(
        {
            (m["rel_id"], m["ref"])
            for m in members
            if m["type"] == "way" and m["ref"] in ways
        }
    )
    return [
        {
            "rel_id": pieces[min(group)][0],
            "first_way": pieces[min(group)][1],
            "closed": closed,
            "n_ways": len(group),
            "length_m": sum(length(ways[pieces[i][1]]) for i in group),
        }
        for group, closed in chains(
            [((route, ways[way][0]), (route, ways[way][-1])) for route, way in pieces]
        )
    ]


def _merge_contour_segments(segments: list[dict]) -> list[dict]:
    midpoints = {"S": (0.5, 0), "E": (1, 0.5), "N": (0.5, 1), "W": (0, 0.5)}

    def get_endpoint_key(s: dict, end: str) -> tuple:
        return (
            s["height"],
            s["grid_col"] + midpoints[s[end]][0],
            s["grid_row"] + midpoints[s[end]][1],
        )

    lines = []
    for group, closed in chains(
        [
            (get_endpoint_key(s, "from_side"), get_endpoint_key(s, "to_side"))
            for s in segments
        ]
    ):
        chain = [segments[i] for i in group]
        xs, ys = ([s[axis + end] for s in chain for end in "01"] for axis in "xy")
        length_m = sum(math.hypot(s["x1"] - s["x0"], s["y1"] - s["y0"]) for s in chain)
        bbox = {"xmin": min(xs), "ymin": min(ys), "xmax": max(xs), "ymax": max(ys)}
        lines.append(
            {
                "height": chain[0]["height"],
                "closed": closed,
                "n_segments": len(chain),
                "length_m": length_m,
                **bbox,
            }
        )
    return lines


def generate_contours(duck: Duck) -> list[dict]:
    return _merge_contour_segments(run_reference_sql(duck, "contour_segments"))


stitch_contours = generate_contours


def build_contour_map(duck: Duck) -> list[dict]:
    # The SQL assumes 50 m grid spacing, so its lengths must be doubled for this 100 m grid.
    segments_sql = f"WITH dem AS ({render_definition_sql('prepare_dem')}) FROM ({render_definition_sql('contour_segments')})"
    by_height = defaultdict(list)
    for contour in _merge_contour_segments(run_sql(duck, segments_sql)):
        by_height[contour["height"]].append(contour)
    heights_sql = f"SELECT h AS gid, h AS height, [{{x: 0, y: 0}}] AS the_geom FROM unnest({list(by_height)}::INT[]) t (h)"
    return [
        {
            **{
                name: rule[name]
                for name in ("map_scale", "height", "layer", "width", "labelled")
            },
            "n_lines": len(lines),
            "n_rings": sum(contour["closed"] for contour in lines),
            "length_m": 2 * sum(contour["length_m"] for contour in lines),
        }
        for rule in run_sql(
            duck,
            f"WITH contour AS ({heights_sql}) FROM ({render_definition_sql('contour_map')})",
        )
        if rule["map_scale"] in (10_000, 25_000, 50_000)
        for lines in [by_height[rule["height"]]]
    ]


def _assemble_rings(ways: list[list[int]]) -> list[list[int]] | None:
    if any(
        degree != 2
        for degree in Counter(end for way in ways for end in (way[0], way[-1])).values()
    ):
        return None
    rings = []
    while ways:
        ring = ways.pop()
        while ring[0] != ring[-1]:
            way = ways.pop(
                next(i for i, way in enumerate(ways) if ring[-1] in (way[0], way[-1]))
            )
            ring = ring + (way if way[0] == ring[-1] else way[::-1])[1:]
        rings.append(ring)
    return rings


def _build_multipolygons(duck: Duck) -> dict[int, list[list[list[Point]]] | None]:
    """Map each multipolygon relation id to its outer and inner rings, or to None if it is invalid."""
    coords = {
        row["id"]: (row["x"], row["y"])
        for row in run_reference_sql(duck, "project_coordinates")
    }
    ways = run_sql(duck, "SELECT id, refs FROM osm_ways WHERE len(refs) >= 2")
    refs = {
        way["id"]: way["refs"]
        for way in ways
        if all(ref in coords for ref in way["refs"])
    }
    result = {}
    relations_sql = "SELECT DISTINCT id, members FROM osm_relations WHERE tags['type'] = 'multipolygon'"
    for relation in run_sql(duck, relations_sql):
        members = {
            (m["ref"], m["role"] == "inner")
            for m in relation["members"] or ()
            if m["type"] == "way"
        }
        result[relation["id"]] = None
        if all(way in refs for way, _ in members):
            outer, inner = (
                _assemble_rings(
                    [refs[way] for way, is_inner in members if is_inner == role]
                )
                for role in (0, 1)
            )
            if outer and inner is not None:
                result[relation["id"]] = [
                    [[coords[node] for node in ring] for ring in rings]
                    for rings in (outer, inner)
                ]
    return result


def assemble_multipolygons(duck: Duck) -> list[dict]:
    result = []
    for relation, rings in _build_multipolygons(duck).items():
        row = {
            "id": relation,
            "assembled": False,
            "n_outer": None,
            "n_inner": None,
            "way_area": None,
        }
        if rings:
            outer_m2, inner_m2 = (sum(map(area, group)) for group in rings)
            row |= {
                "assembled": True,
                "n_outer": len(rings[0]),
                "n_inner": len(rings[1]),
                "way_area": outer_m2 - inner_m2,
            }
        result.append(row)
    return result


def _split_at_tile_borders(
    points: Sequence[Point], size: float
) -> Iterable[tuple[Point, Point]]:
    for a, b in pairwise(points):
        borders = [
            (k, size * n)
            for k in (0, 1)
            for n in range(*sorted(int(end[k] // size) + 1 for end in (a, b)))
        ]
        splits = sorted(
            {0, 1, *((border - a[k]) / (b[k] - a[k]) for k, border in borders)}
        )
        yield from pairwise(
            (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])) for t in splits
        )


def compute_area_per_tile(
    ring: Sequence[Point], size: float
) -> dict[tuple[int, int], float]:
    """Compute the ring's area in each tile by summing the signed tile area south of each edge."""
    areas = defaultdict(float)
    min_row = int(min(y for _, y in ring) // size)
    for (x0, y0), (x1, y1) in _split_at_tile_borders(ring, size):
        for row in range(min_row, int((y0 + y1) / 2 // size) + 1):
            areas[int((x0 + x1) / 2 // size), row] += (x0 - x1) * min(
                size, (y0 + y1) / 2 - row * size
            )
    return {
        tile: -value if sum(areas.values()) < -1e-6 else value
        for tile, value in areas.items()
    }


def build_base_map(duck: Duck, size: float = 1000.0) -> list[dict]:
    lengths = defaultdict(float)
    areas = defaultdict(float)
    rings = []
    for row in run_sql(
        duck,
        f"SELECT id, way, is_polygon FROM ({render_definition_sql('feature_rows')})",
    ):
        if row["is_polygon"]:
            rings.append(("polygon", row["id"], 1, to_coordinates(row["way"])))
        elif row["is_polygon"] is not None:
            for a, b in _split_at_tile_borders(to_coordinates(row["way"]), size):
                lengths[
                    *(int((a[k] + b[k]) / 2 // size) for k in (0, 1)), "line", row["id"]
                ] += math.dist(a, b)
    for relation, groups in _build_multipolygons(duck).items():
        rings += [
            ("multipolygon", relation, sign, ring)
            for sign, group in zip((1, -1), groups or ())
            for ring in group
        ]
    for kind, feature_id, sign, ring in rings:
        for tile, value in compute_area_per_tile(ring, size).items():
            areas[*tile, kind, feature_id] += sign * value
    points = run_reference_sql(duck, "import_points")
    rows = [
        (
            int(row["x"] // size),
            int(row["y"] // size),
            "point",
            row["osm_id"],
            None,
            None,
        )
        for row in points
    ]
    rows += [(*key, value, None) for key, value in lengths.items() if value > 0.001]
    rows += [(*key, None, value) for key, value in areas.items() if value > 0.01]
    return [
        dict(zip(("tile_x", "tile_y", "kind", "id", "length_m", "area_m2"), row))
        for row in rows
    ]


def select_name_labels(duck: Duck) -> list[dict]:
    def sort_key(point: dict) -> tuple:
        ele_match = re.fullmatch(
            r" *(-?[0-9]+(?:[.,][0-9]+)?)(?: ?m)? *", point["ele"] or ""
        )
        sort_values = (
            point["population"],
            ele_match and float(ele_match[1].replace(",", ".")),
        )
        return (
            *(math.inf if value is None else -value for value in sort_values),
            point["osm_id"],
        )

    candidates = sorted(
        (
            row
            for row in run_reference_sql(duck, "import_points")
            if (row["name"] or "").strip(" ")
        ),
        key=sort_key,
    )
    result = []
    for scale in (10_000, 25_000, 50_000, 100_000):
        shown = {}
        for point in candidates:
            coords = point["x"], point["y"]
            hidden_by = next(
                (
                    other
                    for other in shown
                    if math.dist(coords, shown[other]) < scale / 100
                ),
                None,
            )
            if hidden_by is None:
                shown[point["osm_id"]] = coords
            attributes = {name: point[name] for name in ("osm_id", "name")}
            result.append(
                {
                    "map_scale": scale,
                    **attributes,
                    "shown": hidden_by is None,
                    "hidden_by": hidden_by,
                }
            )
    return result


def find_nearest_sources(
    edges: Iterable[tuple[int, int, float]], sources: Iterable[int]
) -> dict[int, tuple]:
    """Map each node to (distance, nearest source) using Dijkstra's algorithm."""
    neighbours = defaultdict(list)
    for a, b, length_m in edges:
        neighbours[a].append((b, length_m))
        neighbours[b].append((a, length_m))
    queue = sorted((0.0, node, node) for node in sources if node in neighbours)
    nearest = {}
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in nearest:
            nearest[node] = distance, source
            for neighbour, length_m in neighbours[node]:
                heapq.heappush(queue, (distance + length_m, source, neighbour))
    return {node: nearest.get(node, (None, None)) for node in neighbours}


def distance_to_shelter(duck: Duck) -> list[dict]:
    coords = {
        row["id"]: (row["x"], row["y"])
        for row in run_reference_sql(duck, "project_coordinates")
    }
    edges = (
        (a, b, math.dist(coords[a], coords[b]))
        for way in run_sql(
            duck, "SELECT refs FROM osm_ways WHERE tags['highway'] IS NOT NULL"
        )
        for a, b in pairwise(way["refs"] or ())
        if a != b and a in coords and b in coords
    )
    shelters_sql = "SELECT id FROM osm_nodes WHERE tags['amenity'] = 'shelter' OR tags['tourism'] = 'alpine_hut'"
    nearest = find_nearest_sources(
        edges, [row["id"] for row in run_sql(duck, shelters_sql)]
    )
    return [
        {"node_id": node, "distance_m": dist, "shelter_id": source}
        for node, (dist, source) in nearest.items()
    ]


def _load_elevation_grid(duck: Duck) -> dict[tuple[int, int], float | None]:
    cells = duck.execute(
        "SELECT grid_col, grid_row, nullif(elevation, -9999) FROM dem"
    ).fetchall()
    return {(col, row): z for col, row, z in cells}


def _get_neighbours(cell: tuple[int, int]) -> list[tuple[int, int]]:
    return [
        (cell[0] + dx, cell[1] + dy)
        for dx, dy in product((-1, 0, 1), repeat=2)
        if dx or dy
    ]


def fill_dem_voids(duck: Duck) -> list[dict]:
    heights = _load_elevation_grid(duck)
    fill_rounds = {cell: None for cell, z in heights.items() if z is None}
    for fill_round in count(1):
        voids = (cell for cell, filled_at in fill_rounds.items() if not filled_at)
        samples = {
            cell: [
                heights[n] for n in _get_neighbours(cell) if heights.get(n) is not None
            ]
            for cell in voids
        }
        means = {
            cell: sum(values) / len(values)
            for cell, values in samples.items()
            if values
        }
        if not means:
            break
        heights |= means
        fill_rounds |= dict.fromkeys(means, fill_round)
    return [
        {
            "grid_col": col,
            "grid_row": row,
            "fill_round": fill_round,
            "elevation": heights[col, row],
        }
        for (col, row), fill_round in fill_rounds.items()
    ]


def summit_prominence(duck: Duck) -> list[dict]:
    heights = {
        cell: z for cell, z in _load_elevation_grid(duck).items() if z is not None
    }

    def find_saddle_height(summit: tuple[int, int]) -> float | None:
        """Search highest-first from the summit until a higher cell is found; return the minimum height visited."""
        min_height = heights[summit]
        seen = {summit}
        frontier = [(-heights[summit], summit)]
        while frontier:
            _, cell = heapq.heappop(frontier)
            if heights[cell] > heights[summit]:
                return min_height
            min_height = min(min_height, heights[cell])
            for neighbour in _get_neighbours(cell):
                if neighbour in heights and neighbour not in seen:
                    seen.add(neighbour)
                    heapq.heappush(frontier, (-heights[neighbour], neighbour))
        return None

    return [
        {
            "grid_col": cell[0],
            "grid_row": cell[1],
            "elevation": z,
            "saddle_m": (saddle_height := find_saddle_height(cell)),
            "prominence_m": None if saddle_height is None else z - saddle_height,
        }
        for cell, z in heights.items()
        if all(
            heights.get(neighbour, -math.inf) < z for neighbour in _get_neighbours(cell)
        )
    ]


def route_elevation_profile(duck: Duck) -> list[dict]:
    heights = _load_elevation_grid(duck)
    ways = {
        row["id"]: to_coordinates(row["way"])
        for row in run_reference_sql(duck, "assembled_way_rows")
    }

    def interpolate(x: float, y: float) -> float | None:
        corners = list(product((x // 50, x // 50 + 1), (y // 50, y // 50 + 1)))
        if any(heights.get(corner) is None for corner in corners):
            return None
        return sum(
            heights[col, row] * (1 - abs(x / 50 - col)) * (1 - abs(y / 50 - row))
            for col, row in corners
        )

    result = []
    for route in run_sql(
        duck,
        "SELECT DISTINCT id, members FROM osm_relations WHERE tags['type'] = 'route'",
    ):
        refs = [
            (i, m["ref"])
            for i, m in enumerate(route["members"] or ())
            if m["type"] == "way" and m["ref"] in ways
        ]
        prev_end, distance_m = None, 0.0
        for pos, way in refs:
            first, last = ways[way][0], ways[way][-1]
            if prev_end:
                is_reversed = math.dist(prev_end, last) < math.dist(prev_end, first)
            else:
                next_ends = [
                    ways[next_way][end] for _, next_way in refs[1:2] for end in (0, -1)
                ]
                is_reversed = first in next_ends and last not in next_ends
            start, end = (last, first) if is_reversed else (first, last)
            distance_m += length(ways[way])
            fields = {
                "reversed": is_reversed,
                "after_gap": prev_end not in (None, start),
                "distance_m": distance_m,
            }
            result.append(
                {
                    "rel_id": route["id"],
                    "pos": pos,
                    "way_id": way,
                    **fields,
                    "elevation_m": interpolate(*end),
                }
            )
            prev_end = end
    return result


def length_inside(way: Sequence[Point], ring: Sequence[Point]) -> float:
    """Return the length of a line inside a ring or on its boundary, clipping with exact arithmetic."""

    def cross(o: tuple, a: tuple, b: tuple) -> Fraction:
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])

    def to_fractions(*points: Point) -> list[tuple]:
        return [(Fraction(x), Fraction(y)) for x, y in points]

    xmin = min(x for x, _ in ring)
    xmax = max(x for x, _ in ring)
    total = 0.0
    for start, end in pairwise(way):
        if start == end or max(start[0], end[0]) < xmin or min(start[0], end[0]) > xmax:
            continue
        ymin, ymax = sorted((start[1], end[1]))
        edges = [
            to_fractions(c, d)
            for c, d in pairwise(ring)
            if min(c[1], d[1]) <= ymax and max(c[1], d[1]) >= ymin
        ]
        a, b = to_fractions(start, end)
        axis = 0 if a[0] != b[0] else 1
        splits = {Fraction(0), Fraction(1)}
        for c, d in edges:
            if cross(a, b, c) * cross(a, b, d) < 0:
                splits.add(cross(c, d, a) / (cross(c, d, a) - cross(c, d, b)))
            splits |= {
                (p[axis] - a[axis]) / (b[axis] - a[axis])
                for p in (c, d)
                if cross(a, b, p) == 0
            }
        for t0, t1 in pairwise(sorted(t for t in splits if 0 <= t <= 1)):
            p = tuple(a[i] + (t0 + t1) / 2 * (b[i] - a[i]) for i in (0, 1))
            on_edge = any(
                cross(c, d, p) == 0 and min(c, d) <= p <= max(c, d) for c, d in edges
            )
            spanning = ((c, d) for c, d in edges if (c[1] > p[1]) != (d[1] > p[1]))
            if (
                on_edge
                or sum(
                    p[0] < c[0] + (p[1] - c[1]) * (d[0] - c[0]) / (d[1] - c[1])
                    for c, d in spanning
                )
                % 2
            ):
                total += float(t1 - t0) * math.dist(start, end)
    return total


def trail_length_in_reserves(duck: Duck) -> list[dict]:
    shapes = _group_shapes_by_way(run_reference_sql(duck, "track_piece_rows"))
    result = []
    for reserve in run_reference_sql(duck, "feature_rows"):
        if reserve["is_polygon"] and reserve["tags"].get("leisure") == "nature_reserve":
            ring = to_coordinates(reserve["way"])
            lengths = [
                sum(length_inside(shape, ring) for shape in parts)
                for parts in shapes.values()
            ]
            totals = {
                "n_ways": sum(length_m > 0.01 for length_m in lengths),
                "length_m": sum(lengths, 0.0),
            }
            result.append(
                {
                    "reserve_id": reserve["id"],
                    "name": reserve["tags"].get("name"),
                    **totals,
                }
            )
    return result


def _parse_integer(text: str | None, bits: int = 64) -> int | None:
    is_integer = text is not None and re.fullmatch(r" *[+-]?[0-9]+ *", text)
    return (
        int(text)
        if is_integer and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
        else None
    )


def _try_parse(parse, text: str | None):
    try:
        return parse(text)
    except (TypeError, ValueError, ElementTree.ParseError):
        return None


def xml_elements(duck: Duck) -> list[dict]:
    """Return the latest version of each element in the XML files, with the columns of all three element tables."""
    records = []
    for file in run_sql(duck, "FROM osm_xml_files ORDER BY file_id"):
        root = _try_parse(ElementTree.fromstring, file["xml_text"])
        for element in root if root is not None and root.tag == "osm" else ():
            lon, lat = (
                _try_parse(float, element.get(name)) if element.tag == "node" else None
                for name in ("lon", "lat")
            )
            has_valid_coords = (
                lon is not None
                and lat is not None
                and abs(lon) <= 180
                and abs(lat) <= 90
            )
            if (_parse_integer(element.get("id")) or 0) <= 0 or not (
                has_valid_coords or element.tag in ("way", "relation")
            ):
                continue
            members = [
                {
                    "type": child.get("type", ""),
                    "ref": _parse_integer(child.get("ref")),
                    "role": child.get("role", ""),
                }
                for child in element
                if (element.tag, child.tag) in (("way", "nd"), ("relation", "member"))
                and _parse_integer(child.get("ref")) is not None
            ]
            records.append(
                {
                    "element_type": element.tag,
                    **{
                        name: _parse_integer(element.get(name))
                        for name in ("id", "changeset", "uid")
                    },
                    "file_id": file["file_id"],
                    "version": _parse_integer(element.get("version"), 32),
                    "edited_at": _try_parse(
                        datetime.fromisoformat, element.get("timestamp")
                    ),
                    "lon": lon,
                    "lat": lat,
                    "members": members,
                    "refs": [member["ref"] for member in members],
                    "tags": {
                        t.get("k"): t.get("v")
                        for t in element.findall("tag")
                        if {"k", "v"} <= set(t.attrib)
                    },
                }
            )
    records.sort(
        key=lambda record: -math.inf if record["version"] is None else record["version"]
    )
    return list(
        {(record["element_type"], record["id"]): record for record in records}.values()
    )


def read_osm_xml(duck: Duck) -> list[dict]:
    return [
        {
            **{
                name: e[name]
                for name in (
                    "element_type",
                    "id",
                    "file_id",
                    "version",
                    "edited_at",
                    "lon",
                    "lat",
                )
            },
            "n_refs": len(e["refs"]),
            "first_ref": (e["refs"] or [None])[0],
            "last_ref": (e["refs"] or [None])[-1],
            "n_tags": len(e["tags"]),
            "name": e["tags"].get("name"),
        }
        for e in xml_elements(duck)
    ]


def import_osm_extract(duck: Duck) -> list[dict]:
    elements = xml_elements(duck)
    parsed_db = duckdb.connect()
    for element_type, table in ELEMENT_TABLES.items():
        rows = (
            {name: e[name] for name in table.schema.names}
            for e in elements
            if e["element_type"] == element_type
        )
        parsed_db.register(table.name, create_arrow_table(table, rows))
    return run_sql(
        parsed_db,
        f"""
        SELECT 'point' AS target, osm_id, name, 1 AS n_items, x, y FROM ({render_definition_sql("import_points")})
        UNION ALL BY NAME
        SELECT 'line' AS target, osm_id, tags['name'] AS name, n_points AS n_items, way[1].x AS x, way[1].y AS y
        FROM ({render_definition_sql("imported_line_rows")})
        UNION ALL BY NAME
        SELECT 'polygon' AS target, id AS osm_id, tags['name'] AS name, n_points AS n_items, unnest(way[1]), way_area
        FROM ({render_definition_sql("feature_rows")}) WHERE is_polygon
        UNION ALL BY NAME
        SELECT 'rels' AS target, id AS osm_id, n_parts AS n_items FROM ({render_definition_sql("import_relation_parts")})
        """,
    )


def douglas_peucker_count(points: Sequence[Point], tolerance: float) -> int:
    n_vertices, spans = 2, [(0, len(points) - 1)]
    while spans:
        first, last = spans.pop()
        distances = (
            (distance_to_segment(points[i], points[first], points[last]), i)
            for i in range(first + 1, last)
        )
        max_distance, farthest = max(distances, default=(0, None))
        if max_distance > tolerance:
            n_vertices += 1
            spans += [(first, farthest), (farthest, last)]
    return n_vertices


def _project_to_epsg2180(lon_lat: np.ndarray) -> np.ndarray:
    """Project `lon + i lat` to `x + i y` in EPSG:2180 using Krüger's series with published GRS80 coefficients."""
    e = 0.0818191910428158
    lon = np.radians(lon_lat.real - 19)
    sin_lat = np.sin(np.radians(lon_lat.imag))
    spherical = np.arctan(
        np.sinh(np.arctanh(sin_lat) - e * np.arctanh(e * sin_lat) + 1j * lon)
    )
    coeffs = {
        2: 8.377318247344e-4,
        4: 7.608527788826e-7,
        6: 1.197638019173e-9,
        8: 2.443376242510e-12,
    }
    projected = (
        0.9993
        * 6367449.14577105
        * (spherical + sum(a * np.sin(k * spherical) for k, a in coeffs.items()))
    )
    return 500_000 + projected.imag + 1j * (projected.real - 5_300_000)


def resample_dem(
    duck: Duck, cell_size: float = 25.0, spacing: Point = (2.5, 1.5)
) -> list[dict]:
    lon_step, lat_step = (arcseconds / 3600 for arcseconds in spacing)
    samples = defaultdict(list)
    for row in run_sql(duck, "FROM elevation_samples WHERE elevation != -32768"):
        samples[round(row["lon"] / lon_step), round(row["lat"] / lat_step)].append(
            row["elevation"]
        )
    raster = {cell: sum(values) / len(values) for cell, values in samples.items()}

    snapped = np.round(
        _project_to_epsg2180(
            np.array([complex(e * lon_step, n * lat_step) for e, n in raster])
        )
        / cell_size
    )
    radius = math.ceil(35 * max(spacing) / cell_size)
    cells = np.unique(
        snapped[:, None]
        + [complex(*offset) for offset in product(range(-radius, radius + 1), repeat=2)]
    )
    lon_lat = np.full(len(cells), 19 + 52j)
    for _ in range(30):
        residual = (cells * cell_size - _project_to_epsg2180(lon_lat)) / 111_200
        lon_lat += residual.real / np.cos(np.radians(lon_lat.imag)) + 1j * residual.imag

    rows = []
    for cell, east, north in zip(
        cells, lon_lat.real / lon_step, lon_lat.imag / lat_step
    ):
        corners = [
            (math.floor(east) + e, math.floor(north) + n)
            for e, n in product((0, 1), repeat=2)
        ]
        if all(corner in raster for corner in corners):
            height = sum(
                raster[e, n] * (1 - abs(east - e)) * (1 - abs(north - n))
                for e, n in corners
            )
            rows.append(
                {
                    "grid_col": int(cell.real),
                    "grid_row": int(cell.imag),
                    "elevation": float(height),
                }
            )
    return rows
