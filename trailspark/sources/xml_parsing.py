"""Executor-side validation, splitting and parsing of OpenStreetMap XML documents.

All processing is streamed, so memory use stays close to the size of the raw input document.
"""

from __future__ import annotations

import bz2
import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple
from xml.parsers.expat import ExpatError, ParserCreate

import pyarrow as pa
import pyarrow.compute as pc

_ATTRIBUTES = ("id", "lon", "lat", "version", "timestamp", "changeset", "uid")
ELEMENT_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "file_error": pa.string(),
        "byte_offset": pa.int64(),
        "element_type": pa.string(),
        "attributes": pa.struct(dict.fromkeys(_ATTRIBUTES, pa.string())),
        "tags": pa.map_(pa.string(), pa.string()),
        "members": pa.list_(
            pa.struct(dict.fromkeys(("type", "ref", "role"), pa.string()))
        ),
    }
)

ELEMENT_START = re.compile(rb"<(?:node|way|relation)[\s/>]")

_MEMBER_CHILD = {"node": None, "way": "nd", "relation": "member"}
_ROOT_END = b"</osm>"
_CHUNK_BYTES = 1 << 20
_ROWS_PER_BATCH = 10_000

# Parser states: 0 = element content, 1 = comment, 2 = CDATA section, 3 = processing instruction.
_SECTION_ENDS = (b"-->", b"]]>", b"?>")
_SECTION = re.compile(
    rb"<(?:!--.*?(?:-->|\Z())|!\[CDATA\[.*?(?:]]>|\Z())|\?.*?(?:\?>|\Z()))", re.DOTALL
)
_TAG = re.compile(rb"""<[^<>"']*+(?:(?:"[^<"]*+"|'[^<']*+')[^<>"']*+)*+>""")
_EMPTY_TAG = re.compile(_TAG.pattern + rb"(?<=/>)")
IDENTITY_TRANSITIONS = [(state, 0) for state in range(4)]


class Document(NamedTuple):
    """An XML file or part of one. `encoding` overrides the declared one; `shift` maps positions to file offsets."""

    file_id: int
    file_name: str
    content: bytes | None
    encoding: str | None
    shift: int
    damage: str | None = None

    def chunks(self, size: int = _CHUNK_BYTES) -> Iterator[bytes]:
        stream = io.BytesIO(self.content)
        if self.content.startswith(b"\x1f\x8b"):
            stream = gzip.open(stream)
        elif self.content.startswith(b"BZh"):
            stream = bz2.open(stream)
        return iter(lambda: stream.read(size), b"")

    def error(self) -> str | None:
        """Return the document-level validation error, or None. Much faster than extracting the elements."""
        if self.damage:
            return f"not well-formed: {self.damage}"
        if not self.content:
            return "empty file"
        parser, roots = ParserCreate(self.encoding), []

        def capture_root(name: str, _attributes: dict) -> None:
            roots.append(name)
            parser.StartElementHandler = None

        parser.StartElementHandler = capture_root
        try:
            for chunk in self.chunks():
                parser.Parse(chunk)
            parser.Parse(b"", True)
        except (
            ExpatError,
            EOFError,
            OSError,
            LookupError,
            ValueError,
            zlib.error,
        ) as error:
            return f"not well-formed: {error}"
        return None if roots == ["osm"] else f"root is {roots[0]}, not osm"

    def parts(self, size: int) -> Iterator[Document]:
        """Split a valid document into parts of about `size` bytes, each with a copy of the header.

        An apparent start tag may be nested or inside a comment. It is a safe split point only if
        closing the root there produces a valid document.
        """
        header, body, start = b"", b"", 0

        def build_part(end: int | None) -> Document:
            footer = b"" if end is None else _ROOT_END
            return self._replace(
                content=header + body[:end] + footer, shift=start - len(header)
            )

        search_offset = 0
        for chunk in self.chunks(size):
            body += chunk
            while match := ELEMENT_START.search(body, search_offset):
                if (candidate := build_part(match.start())).error():
                    search_offset = match.start() + (size if header else 1)
                    continue
                if header:
                    yield candidate
                header, body, start = (
                    header or body[: match.start()],
                    body[match.start() :],
                    start + match.start(),
                )
                search_offset = size
        yield build_part(None)

    def elements(self) -> Iterator[dict]:
        """Yield the nodes, ways and relations directly under the root, each with its tags and members."""
        parser = ParserCreate(self.encoding)
        parsed_elements: list[dict] = []
        element: dict | None = None
        depth = 0

        def handle_start(name: str, attributes: dict) -> None:
            nonlocal element, depth
            depth += 1
            if depth == 2 and name in _MEMBER_CHILD:
                element = {
                    "file_id": self.file_id,
                    "file_name": self.file_name,
                    "byte_offset": parser.CurrentByteIndex + self.shift,
                    "element_type": name,
                    "attributes": attributes,
                    "tags": {},
                    "members": [],
                }
            elif depth == 3 and element:
                if name == _MEMBER_CHILD[element["element_type"]]:
                    element["members"].append(attributes)
                elif name == "tag" and "k" in attributes and "v" in attributes:
                    element["tags"][attributes["k"]] = attributes["v"]

        def handle_end(_name: str) -> None:
            nonlocal element, depth
            depth -= 1
            if depth == 1 and element:
                parsed_elements.append(element)
                element = None

        parser.StartElementHandler, parser.EndElementHandler = handle_start, handle_end
        for chunk in self.chunks():
            parser.Parse(chunk)
            yield from parsed_elements
            parsed_elements.clear()
        parser.Parse(b"", True)
        yield from parsed_elements


def find_root(head: bytes, is_whole: bool) -> tuple[bytes, bytes] | None:
    """Return the file prefix through the root start tag and the matching end tag, or None if `head` is too short.

    Both are empty if the file is malformed before that point or its encoding is not ASCII-compatible.
    """
    parser, roots = ParserCreate(), []

    def capture_root(name: str, _attributes: dict) -> None:
        roots.append((parser.CurrentByteIndex, name.encode()))
        parser.StartElementHandler = None

    parser.StartElementHandler = capture_root
    try:
        parser.Parse(head, is_whole)
    except (ExpatError, LookupError, ValueError):
        is_whole = True
    if not roots:
        return (b"", b"") if is_whole else None
    ((start, name),) = roots
    if not head.startswith(b"<" + name, start):
        return b"", b""
    return head[: _TAG.match(head, start).end()], b"</" + name + b">"


def compute_state_transitions(text: bytes) -> list[tuple[int, int]]:
    """Return the end state and change in nesting depth after `text`, for each initial parser state."""

    def scan_content(content: bytes) -> tuple[int, int]:
        state = max(
            (section.lastindex or 0 for section in _SECTION.finditer(content)),
            default=0,
        )
        tags = _SECTION.sub(b"", content)
        return state, tags.count(b"<") - 2 * tags.count(b"</") - len(
            _EMPTY_TAG.findall(tags)
        )

    section_transitions = (
        (
            scan_content(text.partition(terminator)[2])
            if terminator in text
            else (state, 0)
        )
        for state, terminator in enumerate(_SECTION_ENDS, 1)
    )
    return [scan_content(text), *section_transitions]


def _iter_documents(batch: pa.RecordBatch) -> Iterator[Document]:
    return (Document(*(value.as_py() for value in row)) for row in zip(*batch.columns))


def split_documents(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split large `Document` rows into parts. Invalid documents are left unsplit so they are rejected in full."""
    for batch in batches:
        is_large = pc.greater(pc.binary_length(batch["content"]), size).fill_null(False)
        yield batch.filter(pc.invert(is_large))
        for document in _iter_documents(batch.filter(is_large)):
            for part in [document] if document.error() else document.parts(size):
                yield pa.RecordBatch.from_pylist([part._asdict()], batch.schema)


def list_elements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse `Document` rows into `ELEMENT_SCHEMA` rows: one per element, or one error row per invalid file."""

    def parse_document(document: Document) -> Iterable[dict]:
        if error := document.error():
            return [
                {
                    "file_id": document.file_id,
                    "file_name": document.file_name,
                    "file_error": error,
                }
            ]
        return document.elements()

    rows = (
        row
        for batch in batches
        for document in _iter_documents(batch)
        for row in parse_document(document)
    )
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, ELEMENT_SCHEMA)
