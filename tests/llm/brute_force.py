"""Brute-force Python reference implementations of the text operators, written from their definitions."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from trailspark.llm.tokenizing import tokenizer_file


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def compute_quality_metrics(text: str | None) -> dict:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def _extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def _is_luhn_valid(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 16 <= len(_extract_digits(m)) <= 19
        and _is_luhn_valid(_extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 8 <= len(_extract_digits(m)) <= 15,
    ),
}


def find_validated_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def normalised_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_contamination(
    texts: list[str | None], items: list[tuple], ngram_size: int = 10
) -> list[dict]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = normalised_words(text)
        for start in range(max(1, len(words) - ngram_size + 1) if words else 0):
            ngram_index[tuple(words[start : start + ngram_size])].add(
                "" if item_id is None else str(item_id)
            )
    sizes = {len(ngram) for ngram in ngram_index}
    results = []
    for words in map(normalised_words, texts):
        hit_positions, matched_ids = set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            {
                "n_words": len(words),
                "n_hit": len(hit_positions),
                "item_ids": sorted(matched_ids),
            }
        )
    return results


def by_id(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id


def repeated_passages(docs: list[tuple], min_bytes: int = 50) -> list[dict]:
    docs = sorted(
        {(doc_id, (text or "").encode()) for doc_id, text in docs},
        key=lambda doc: by_id(doc[0]),
    )
    first_doc_by_window, results = {}, []
    for doc_id, data in docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (
                first_doc_by_window.setdefault(data[start : start + min_bytes], doc_id)
                != doc_id
            ):
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "removed": spans,
                "kept": retained_bytes,
            }
        )
    return results


def build_shingles(text: str | None) -> frozenset:
    words = normalised_words(text)
    if not words:
        return frozenset([text or ""])
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def cluster_by_jaccard(docs: list[tuple], threshold: float = 0.8) -> list[dict]:
    docs = sorted(
        {(doc_id, text or "") for doc_id, text in docs}, key=lambda doc: by_id(doc[0])
    )
    shingles = [build_shingles(text) for _, text in docs]
    degrees = Counter()
    clusters = [{i} for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size / max_size >= threshold
            and (intersection_size := len(shingles[a] & shingles[b]))
            / (min_size + max_size - intersection_size)
            >= threshold
        ):
            degrees.update((a, b))
            if clusters[a] is not clusters[b]:
                clusters[a] |= clusters[b]
                for member in clusters[b]:
                    clusters[member] = clusters[a]
    return [
        {
            "doc_id": doc_id,
            "class_id": docs[min(members)][0],
            "class_size": len(members),
            "n_links": degrees[i],
        }
        for i, ((doc_id, _), members) in enumerate(zip(docs, clusters))
    ]


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
