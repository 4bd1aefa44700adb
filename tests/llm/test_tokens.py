"""Tests for tokenization, sequence packing and token files, using whole-text tokenizer output as the reference."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from tests.llm import brute_force
from tests.llm.brute_force import token_ids
from tests.llm.support import (
    to_multiset,
    documents,
    create_numbered_documents,
    make_edge_case_rows,
    generate_text,
    read_texts_by_id,
    with_clashing_columns,
)
from tests.support import configured, physical_plan, rows_of
from trailspark.llm import queries
from trailspark.llm.packing import assemble_sequences, pack_documents
from trailspark.llm.packing_plan import (
    greedy_patterns,
    least_squares_patterns,
    non_negative_least_squares,
)
from trailspark.llm.token_files import TokenFiles, train_dictionary, write_token_files
from trailspark.llm.tokenizing import Encoder, id_lists, tokenizer_file

EOS_ID = 1


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, tokenizer_file(), EOS_ID)


def _unpack_token_ids(row):
    return np.frombuffer(row["ids"], "<u2").tolist()


def _check_sequence_lengths(pieces, window):
    """Assert that sequences have contiguous IDs and offsets and fit the window, then return their token counts."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(lengths) == list(range(len(lengths))) and max(lengths.values()) <= window
    )
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


@pytest.mark.parametrize(
    ("name", "end_id"), [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 70_000)]
)
def test_chunked_encoding_matches_whole_text_encoding(spark, name, end_id):
    fragments = [
        *"aZ1 ,.'s\n\t×é😀東  \x85\x1c\0",
        "  ",
        " the",
        "'ll",
        "\r\n",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    encoder = Encoder(spark, tokenizer_file(name), end_id)
    for _ in range(2):
        encoded = id_lists(
            encoder.encode(pa.array(texts)), encoder.id_bytes
        ).to_pylist()
        assert encoded == [token_ids(text, name) + [end_id] for text in texts]


def test_least_squares_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    for _ in range(20):
        matrix = rng.integers(0, 3, (12, 40)).astype(float)
        target = rng.normal(20, 30, 12)
        solution = non_negative_least_squares(matrix, target)
        neg_gradient = (target - matrix @ solution) @ matrix
        assert (
            solution.min() >= 0
            and neg_gradient.max() < 1e-5
            and np.abs(neg_gradient[solution > 0]).max() < 1e-5
        )


def test_least_squares_finds_optimal_packing_where_greedy_does_not():
    histogram = {44: 10**9, 30: 10**9, 26: 10**9, 36: 10**9, 32: 2 * 10**9}
    remaining = Counter(histogram)
    assert (
        sum(pattern.repeats for pattern in least_squares_patterns(remaining, 100))
        == 2 * 10**9
        and not +remaining
    )
    assert (
        sum(pattern.repeats for pattern in greedy_patterns(Counter(histogram), 100))
        > 2.1 * 10**9
    )


def test_sequences_contain_each_token_exactly_once(spark, encoder):
    texts = [generate_text(seed, seed % 37) for seed in range(200)]
    pieces = pack_documents(create_numbered_documents(spark, texts), encoder, window=60)
    rows = sorted(rows_of(pieces), key=lambda piece: (piece["doc_id"], piece["start"]))
    assert min(_check_sequence_lengths(rows, 60)[:-1]) >= 59
    ids_by_doc = defaultdict(list)
    for piece in rows:
        assert (piece["start"], piece["length"]) == (
            len(ids_by_doc[piece["doc_id"]]),
            len(_unpack_token_ids(piece)),
        )
        ids_by_doc[piece["doc_id"]] += _unpack_token_ids(piece)
    assert list(ids_by_doc.values()) == [token_ids(text) + [EOS_ID] for text in texts]

    sequences = {
        row["sequence_id"]: row
        for row in rows_of(assemble_sequences(pieces, 2, window=60, pad_id=-1))
    }
    for piece in rows:
        assert sequences[piece["sequence_id"]]["input_ids"][piece["offset"] :][
            : piece["length"]
        ] == _unpack_token_ids(piece)
    for sequence in sequences.values():
        n_tokens = sum(sequence["lengths"])
        assert sequence["input_ids"][n_tokens:] == [-1] * (
            0 if n_tokens.bit_count() == 1 else 60 - n_tokens
        )


def test_poorly_fitting_documents_are_split_only_when_padding_is_limited(
    spark, encoder
):
    docs = create_numbered_documents(spark, [" a" * 59] * 10)
    assert (
        _check_sequence_lengths(
            rows_of(pack_documents(docs, encoder, window=100, max_padding=1)), 100
        )
        == [60] * 10
    )
    assert (
        _check_sequence_lengths(rows_of(pack_documents(docs, encoder, window=100)), 100)
        == [100] * 6
    )


def test_packing_handles_edge_case_rows_and_column_name_collisions(spark, encoder):
    pieces = rows_of(
        pack_documents(
            with_clashing_columns(documents(spark, make_edge_case_rows())), encoder
        )
    )
    _check_sequence_lengths(pieces, 2048)
    packed = Counter(
        (piece["doc_id"], *entry)
        for piece in pieces
        for entry in enumerate(_unpack_token_ids(piece), piece["start"])
    )
    assert packed == Counter(
        (doc_id, *entry)
        for doc_id, text in make_edge_case_rows()
        for entry in enumerate(token_ids(text) + [EOS_ID])
    )
    assert rows_of(pack_documents(documents(spark, []), encoder)) == []


def test_sample_documents_are_packed_densely_without_token_loss(spark, data):
    texts = read_texts_by_id(data)
    pieces = rows_of(queries.packed_pieces(spark, data))
    assert np.mean(_check_sequence_lengths(pieces, 2048)) > 0.985 * 2048
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = token_ids(texts[piece["doc_id"]]) + [1]
        assert (piece["start"], piece["doc_tokens"]) == (
            token_counts[piece["doc_id"]],
            len(ids),
        )
        assert piece["ids_crc32"] == brute_force.ids_crc32(
            ids[piece["start"] :][: piece["length"]]
        )
        token_counts[piece["doc_id"]] += piece["length"]
    assert token_counts == {
        doc_id: len(token_ids(text)) + 1 for doc_id, text in texts.items()
    }


def test_token_files_round_trip_edge_case_rows_in_doc_id_order(
    spark, encoder, tmp_path
):
    rows = make_edge_case_rows() + [
        (100 - seed, generate_text(seed, 20)) for seed in range(50)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            with_clashing_columns(documents(spark, rows)), str(tmp_path), encoder
        )
    files = TokenFiles(spark, str(tmp_path))
    loaded = sorted(rows_of(files.read()), key=lambda row: row["start"])
    assert to_multiset(
        (row["doc_id"], _unpack_token_ids(row)) for row in loaded
    ) == to_multiset((doc_id, token_ids(text) + [EOS_ID]) for doc_id, text in rows)
    assert [row["doc_id"] for row in loaded] == sorted(
        (doc_id for doc_id, _ in rows), key=brute_force.by_id
    )
    assert [row["start"] for row in loaded] == [
        0,
        *accumulate(row["n_tokens"] for row in loaded[:-1]),
    ]

    filtered_df = files.read([77, 2, 1234])
    assert to_multiset(rows_of(filtered_df)) == to_multiset(
        row for row in loaded if row["doc_id"] in (2, 77)
    )
    assert "LessThanOrEqual(first_doc_id,77)" in physical_plan(filtered_df)


def test_empty_table_produces_empty_token_files(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), encoder)
    assert rows_of(TokenFiles(spark, str(tmp_path)).read()) == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(tmp_path), encoder)


def test_rejects_dictionary_that_does_not_match_manifest(spark, encoder, tmp_path):
    write_token_files(
        create_numbered_documents(spark, ["one"]),
        str(tmp_path),
        encoder,
        dictionary=b"the original",
    )
    (tmp_path / ".dictionary.zstd.crc").unlink()
    (tmp_path / "dictionary.zstd").write_bytes(b"made up to be the wrong one")
    with pytest.raises(ValueError, match="manifest"):
        TokenFiles(spark, str(tmp_path))


def test_dictionary_improves_compression_of_short_documents(spark, encoder):
    dictionary = train_dictionary(
        create_numbered_documents(
            spark, [generate_text(seed, 30) for seed in range(500)]
        ),
        encoder,
        size=8192,
    )
    held_out = encoder.encode(
        pa.array([generate_text(seed, 30) for seed in range(500, 600)])
    ).to_pylist()
    size_without_dict, size_with_dict = (
        sum(
            map(
                len,
                map(zstandard.ZstdCompressor(dict_data=dict_data).compress, held_out),
            )
        )
        for dict_data in (None, zstandard.ZstdCompressionDict(dictionary))
    )
    assert size_with_dict < 0.8 * size_without_dict


def test_token_files_round_trip_sample_documents(spark, data, tmp_path):
    rows = sorted(
        tuple(row.values())
        for row in rows_of(queries.token_file_round_trip(spark, data, str(tmp_path)))
    )
    ids_by_doc = {
        doc_id: token_ids(text) + [2]
        for doc_id, text in sorted(read_texts_by_id(data).items())
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    assert rows == [
        (doc_id, start, len(ids), brute_force.ids_crc32(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert pq.read_table(tmp_path / "blocks")[
        "doc_ids"
    ].combine_chunks().flatten().to_pylist() == list(ids_by_doc)
