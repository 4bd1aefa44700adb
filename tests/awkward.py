"""Generate small, random synthetic test tables that cover the edge cases the schemas allow.

Coordinates come from a coarse grid around the origin, so lines share points, overlap, tie in distance, and
follow tile borders. The data includes duplicate ids, conflicting tags, dangling references, and nulls throughout.
"""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import product
from pathlib import Path
from xml.sax.saxutils import quoteattr

from tests.support import SAMPLE_TIMESTAMP, append_input_file, make_line
from trailspark import schemas
from trailspark.functions.markings import COLOURS, KCT_COLUMNS

_NAMES = [
    "",
    " ",
    "A",
    "a",
    "Żleb",
    "Żleb",
    "￮",
    "\U0001f97e",
    'it\'s "x" \\ <&>',
    "A - B",
]
_KINDS = ["yes", "major", "local", "bicycle", "no", "", "Major"]
_TRAIL_TAGS = {
    "route": (0.7, ["hiking", "bicycle", "foot", "ski", "bus", "Hiking", ""]),
    "name": (0.6, _NAMES),
    "ref": (0.4, ["1", "2", ""]),
    "network": (0.5, ["iwn", "rwn", "e-road", "lcn", "nwn", "iwn "]),
    "complete": (0.2, ["no", "yes", "No"]),
    "abandoned": (0.2, ["no", "yes"]),
    **dict.fromkeys(KCT_COLUMNS, (0.05, _KINDS)),
    **{f"marked_trail_{colour}": (0.05, _KINDS) for colour in COLOURS},
    "marked_trail": (0.15, [*COLOURS, "red", "pink"]),
    "osmc:symbol": (
        0.15,
        ["red:white:red_bar", "white:orange:white_bar", "blue:white:blue_L", "red", ""],
    ),
    "colour": (0.15, ["red", "#0000ff", "#00FF00", "#FFff00", "black"]),
    "highway": (0.6, ["path", "track", "residential", ""]),
    "surface": (0.6, ["asphalt", "gravel", " Gravel ", "", "gravel;grass"]),
}
_NODE_TAGS = {
    "name": (0.3, _NAMES),
    "natural": (0.4, ["peak", "peak", "peak", "coastline", "wood"]),
    "ele": (0.6, ["5", "5.0", "12,5 m", " -3m ", "40", "7", "high", "1e3", "5  m", ""]),
    "amenity": (0.05, ["shelter", "bench"]),
    "tourism": (0.05, ["alpine_hut", ""]),
    "population": (0.1, ["12", " +7 ", "12.0", "3 000", "2147483648", "-0", "١٢"]),
    "leisure": (0.1, ["nature_reserve", "park"]),
    "area": (0.1, ["yes", "1", "no"]),
    "bridge": (0.1, ["yes", "Yes"]),
    "z_order": (0.1, ["9"]),
    "note": (0.2, ["", "x"]),
}
_NUMBERS = ["1", "-2.5", "+3.", ".5", "1e2", "-1E-2"] * 8 + [
    "nan",
    "1e999",
    "1,5",
    "0x1",
    "",
    "1 1",
    "1d",
]
_LARGE_ID = 2**53 + 1
_NODE_AREA_POINT = (251_000, 200_500)


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick, self.number = self.random.choice, self.random.randint

    def maybe(self, value, probability: float = 0.92):
        return value if self.random.random() < probability else None

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 6)
        return self.random.sample(rows, len(rows))

    def tags(self, *tag_specs: dict) -> dict:
        options = {key: option for spec in tag_specs for key, option in spec.items()}
        return {
            key: self.pick(values)
            for key, (prob, values) in options.items()
            if self.maybe(True, prob)
        }

    def time(self):
        return SAMPLE_TIMESTAMP + timedelta(
            minutes=30 * self.number(-60, 60), microseconds=self.pick([0, 0, 1])
        )

    def shape(self, spacing: float) -> list | None:
        x, y = self.number(-5, 5), self.number(-5, 5)
        if self.maybe(True, 0.25):
            r = self.pick([0.25, 0.5, 1, 3, 5])
            points = [
                (x - r, y - r),
                (x + r, y - r),
                (x + r, y + r),
                (x - r, y + r),
                (x - r, y - r),
            ]
        else:
            points = [
                (x := x + self.number(-2, 2), y := y + self.number(-2, 2))
                for _ in range(self.number(0, 4))
            ]
        if points and self.maybe(True, 0.15):
            points[-1] = (
                points[-1][0] + self.pick([3, 4.5, 6]) / spacing,
                points[-1][1],
            )
        origin_x, origin_y = self.pick([(0, 0), (0, 0), _NODE_AREA_POINT])
        points = [(origin_x + spacing * x, origin_y + spacing * y) for x, y in points]
        return self.maybe(make_line(*points[:: self.pick([1, -1])]))

    def lines(self) -> list:
        ids = [*range(-14, 0), *range(1, 70), _LARGE_ID]
        rows = [
            {"osm_id": self.pick(ids), "way": self.shape(250)}
            | {
                key.replace(":", "_"): value
                for key, value in self.tags(_TRAIL_TAGS).items()
            }
            for _ in range(170)
        ]
        return self.with_copies(rows)

    def rels(self) -> list:
        def make_parts() -> list | None:
            return self.maybe(
                self.random.choices([*range(1, 76), _LARGE_ID], k=self.number(0, 12))
            )

        rows = [(rel_id, make_parts()) for rel_id in range(2, 11)]
        return rows + [
            (rel_id, (self.pick(rows)[1] or [])[::-1] + [80][: rel_id & 1])
            for rel_id in range(11, 19)
        ]

    def state(self, element_type: str) -> dict:
        metadata = {"version": self.number(1, 4), "edited_at": self.time()}
        metadata |= {
            "changeset": self.maybe(self.number(1, 9)),
            "uid": self.maybe(self.number(1, 3)),
        }
        if element_type == "node":
            coords = {
                "lon": 15.545 + self.random.random() / 50,
                "lat": 49.615 + self.random.random() / 80,
            }
            return metadata | coords | {"tags": self.maybe(self.tags(_NODE_TAGS))}
        if element_type == "way":
            refs = [
                self.number(1, self.pick([8, 104])) for _ in range(self.number(0, 5))
            ]
            refs += refs[: self.number(0, 1)]
            return metadata | {
                "refs": self.maybe(refs),
                "tags": self.maybe(self.tags(_TRAIL_TAGS, _NODE_TAGS)),
            }
        kind = self.pick(
            ["route", "route", "superroute", "multipolygon", "multipolygon", "Route"]
        )
        members = [
            {
                "type": self.pick(["way"] * 4 + ["relation", "node"]),
                "ref": self.number(1, 64),
                "role": role,
            }
            for role in self.random.choices(
                ["", "outer", "inner"], k=self.number(0, 2 if kind[0] == "m" else 9)
            )
        ]
        return metadata | {
            "members": self.maybe(members),
            "tags": self.maybe(self.tags(_TRAIL_TAGS) | {"type": kind}),
        }

    def elements(self, element_type: str, count: int) -> list:
        return self.with_copies(
            [{"id": i, **self.state(element_type)} for i in range(1, count + 1)]
        )

    def changes(self) -> list:
        rows = []
        for change_id in range(1, 140):
            element_type = self.pick(list(schemas.ELEMENT_TABLES))
            row = {
                "change_id": change_id,
                "received_at": self.time(),
                "element_type": element_type,
            }
            row |= {
                "element_id": self.number(1, 66),
                "change_type": self.pick(["create", "modify", "delete"]),
            }
            row |= self.state(element_type)
            if row["change_type"] == "delete":
                row |= dict.fromkeys(("lon", "lat", "refs", "members", "tags"))
            rows.append(row | {"lon": self.maybe(row.get("lon"))})
        return self.with_copies(rows)

    def xml_files(self) -> list:
        def to_xml(name: str, attributes: dict, children: str = "") -> str:
            pairs = (
                f"{k}={quoteattr(str(v))}"
                for k, v in attributes.items()
                if self.maybe(v is not None, 0.97)
            )
            return f"<{name} {' '.join(pairs)}>{children}</{name}>"

        def make_elem(element_type: str) -> str:
            fields = self.state(element_type)
            children = [
                to_xml("tag", {"k": k, "v": v})
                for k, v in (fields.pop("tags") or {}).items()
            ]
            children += [to_xml("tag", {"k": "name", "v": "again"})] * self.number(0, 1)
            children += [
                to_xml("nd", {"ref": self.maybe(ref) or "x"})
                for ref in fields.pop("refs", None) or ()
            ]
            children += [
                to_xml("member", member) for member in fields.pop("members", None) or ()
            ]
            fields["timestamp"] = (
                self.maybe(fields.pop("edited_at").isoformat()) or "yesterday"
            )
            fields["id"] = self.maybe(self.number(1, 64)) or self.pick(
                ["0", "-4", "1.0", str(2**63)]
            )
            return to_xml(element_type, fields, "".join(children))

        def make_doc() -> str:
            types = self.random.choices(list(schemas.ELEMENT_TABLES), [3, 2, 1], k=50)
            return f"<?xml version='1.0'?><osm><!-- <way id='1'/> --><bounds/>{''.join(map(make_elem, types))}</osm>"

        invalid_docs = [
            None,
            "",
            make_doc()[:-3],
            make_doc() + "<osm/>",
            make_doc().replace("osm>", "html>"),
        ]
        texts = self.with_copies([make_doc() for _ in range(7)] + invalid_docs)
        return [
            (file_id, f"{file_id}.osm", text) for file_id, text in enumerate(texts, 1)
        ]

    def dem(self) -> list:
        def make_grid(cols: range, rows: range) -> list:
            heights = [-10.0, 0.0, 5.0, 10.0, 10.0, 12.5, 20.0, 31.0, 47.0, -9999.0]
            cells = (cell for cell in product(cols, rows) if self.maybe(True, 0.97))
            return [(*cell, self.maybe(self.pick(heights), 0.97)) for cell in cells]

        return self.with_copies(
            make_grid(range(-12, 12), range(-12, 12))
            + make_grid(range(5002, 5030), range(3998, 4020))
        )

    def samples(self) -> list:
        def make_sample() -> tuple:
            coords = (
                15.543 + self.random.random() / 80,
                49.617 + self.random.random() / 120,
            )
            return (
                self.pick("abc"),
                *coords,
                self.maybe(self.pick([-20, 0, 10, 50, 100, 130, -32768])),
            )

        return self.with_copies([make_sample() for _ in range(400)])

    def contours(self) -> list:
        heights = [
            0.0,
            10.0,
            10.0,
            10.0,
            9.6,
            10.5,
            19.5,
            -20.0,
            50.0,
            100.0,
            15.0,
            3e9,
            None,
        ]
        shapes = self.with_copies(
            [(self.pick(heights), self.shape(250)) for _ in range(130)]
        )
        return [(gid, height, shape) for gid, (height, shape) in enumerate(shapes, 1)]

    def contour_text(self) -> list:
        def make_padding() -> str:
            return self.pick(["", "", " ", "\t", "\r\n "])

        def make_point() -> str:
            return f"{make_padding()}{self.pick(_NUMBERS)} {make_padding()}{self.pick(_NUMBERS)}{make_padding()}"

        def make_points() -> str:
            return f"{make_padding()}({','.join(make_point() for _ in range(self.number(1, 3)))}){make_padding()}"

        def make_wkt() -> str:
            wkts = [
                f"LINESTRING{make_points()}",
                f"{make_padding()}lineString{make_points()}",
                f"MULTILINESTRING({make_points()},{make_points()})",
            ]
            return self.pick(
                wkts * 3
                + [
                    f"POLYGON({make_points()})",
                    "LINESTRING EMPTY",
                    wkts[0][:-2],
                    wkts[0] + "x",
                ]
            )

        return [
            (fid, self.maybe(10.0 * fid), self.maybe(make_wkt()))
            for fid in range(1, 120)
        ]

    def windows(self) -> list:
        def make_window(window_id: int) -> tuple:
            x = self.number(-6, 6)
            y = self.number(-6, 6)
            scale = self.pick([4999, 5000, 25000, 50000, 199999, 200000])
            radius = self.pick([0, 0, 1, 2, -1, 100, 1e7, 1e300])
            bbox = (
                self.maybe(250.0 * bound, 0.98)
                for bound in (x - radius, y - radius, x + radius, y + radius)
            )
            return window_id, self.time(), self.maybe(scale), *bbox

        return self.with_copies([make_window(window_id) for window_id in range(1, 50)])


def write_tables(folder: Path, seed: int, keep_rows: bool = True) -> str:
    """Write every input table to `folder`. If `keep_rows` is false, write them empty."""
    generator = _TableGenerator(seed)
    tables = [
        (schemas.LINES_WITH_SURFACE, generator.lines()),
        (schemas.RELS, generator.rels()),
        (schemas.NODES, generator.elements("node", 100)),
        (schemas.WAYS, generator.elements("way", 60)),
        (schemas.RELATIONS, generator.elements("relation", 60)),
        (schemas.CHANGES, generator.changes()),
        (schemas.XML_FILES, generator.xml_files()),
        (schemas.DEM, generator.dem()),
        (schemas.SAMPLES, generator.samples()),
        (schemas.CONTOURS, generator.contours()),
        (schemas.CONTOUR_TEXT, generator.contour_text()),
        (schemas.WINDOWS, generator.windows()),
    ]
    for table, rows in tables:
        append_input_file(folder, table, rows if keep_rows else [])
    return str(folder)
