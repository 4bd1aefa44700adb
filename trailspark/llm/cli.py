"""Command-line interface: `python -m trailspark.llm <job> SOURCE TARGET [options]`.

Each job reads one Parquet table and writes a new directory for downstream jobs or other tools to read.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from trailspark.llm import (
    chat,
    decontamination,
    language_id,
    near_duplicates,
    packing,
    pii,
    quality,
)
from trailspark.llm.lsh_forest import ForestConfig
from trailspark.llm.repeated_passages import MIN_BYTES, cut_repeated_passages
from trailspark.llm.sharding import assign_shards
from trailspark.llm.token_files import write_token_files
from trailspark.llm.tokenizing import Encoder
from trailspark.session import build_session
from trailspark.sources.files import Files
from trailspark.staging import temporary_staging

Job = Callable[[DataFrame, Namespace], None]

_OPTIONS: dict[str, dict[str, Any]] = {
    "--report": {
        "action": "store_true",
        "help": "write the findings for every row instead of acting on them",
    },
    "--labelled": {
        "help": "a table of text and lang to learn from; by default the source"
    },
    "--benchmark": {"required": True, "help": "a table of item_id and text"},
    "--cut": {
        "action": "store_true",
        "help": "remove only the quoted passages, not their documents",
    },
    "--window-words": {
        "type": int,
        "default": decontamination.WINDOW_WORDS,
        "help": "words that make a quotation",
    },
    "--shards": {"type": int, "required": True, "help": "the number of shards"},
    "--stratum": {
        "default": "source",
        "help": "the column whose mixture every shard has",
    },
    "--seed": {"type": int, "default": 0, "help": "another seed gives another order"},
    "--loss-roles": {
        "nargs": "+",
        "default": ["assistant"],
        "help": "the roles whose turns are trained on",
    },
    "--min-bytes": {
        "type": int,
        "default": MIN_BYTES,
        "help": "the shortest passage that counts as repeated",
    },
    "--shingle-words": {
        "type": int,
        "default": ForestConfig.shingle_words,
        "help": "words per shingle",
    },
    "--threshold": {
        "type": float,
        "default": ForestConfig.threshold,
        "help": "the least similarity of near duplicates",
    },
    "--tokenizer": {"required": True, "help": "a JSON file of the tokenizers library"},
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that ends each document",
    },
    "--pad-id": {"type": int, "default": 0, "help": "the id that fills up a sequence"},
    "--window": {"type": int, "default": packing.WINDOW, "help": "ids per sequence"},
}
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = job, options
        return job

    return register


@_register_job("languages", "--labelled")
def _detect_languages(docs: DataFrame, args: Namespace) -> None:
    """Add the language of each text and of its stretches."""
    model = language_id.train_language_model(
        docs.sparkSession.read.parquet(args.labelled or args.source)
    )
    language_id.identify_languages(docs, model).write.parquet(args.target)


@_register_job("quality", "--report")
def _filter_by_quality(docs: DataFrame, args: Namespace) -> None:
    """Drop the documents that the quality rules reject."""
    operator = quality.judge_quality if args.report else quality.drop_low_quality
    operator(docs).write.parquet(args.target)


@_register_job("redact", "--report")
def _redact(docs: DataFrame, args: Namespace) -> None:
    """Replace personal data and credentials by placeholders."""
    operator = pii.find_personal_data if args.report else pii.redact_personal_data
    operator(docs).write.parquet(args.target)


@_register_job("decontaminate", "--benchmark", "--window-words", "--cut", "--report")
def _decontaminate(docs: DataFrame, args: Namespace) -> None:
    """Drop the documents that quote a test set."""
    remove = (
        decontamination.cut_contamination
        if args.cut
        else decontamination.drop_contaminated
    )
    operator = decontamination.find_contamination if args.report else remove
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    operator(docs, benchmark, window_words=args.window_words).write.parquet(args.target)


@_register_job("near-duplicates", "--shingle-words", "--threshold", "--report")
def _deduplicate_documents(docs: DataFrame, args: Namespace) -> None:
    """Keep one document of each class of copies and near copies."""
    operator = (
        near_duplicates.jaccard_join
        if args.report
        else near_duplicates.drop_near_duplicates
    )
    operator(docs, ForestConfig(args.shingle_words, args.threshold)).write.parquet(
        args.target
    )


@_register_job("repeated-passages", "--min-bytes")
def _deduplicate_passages(docs: DataFrame, args: Namespace) -> None:
    """Cut from each text the passages that a document with a smaller id has."""
    cut_repeated_passages(docs, min_bytes=args.min_bytes).write.parquet(args.target)


@_register_job("shard", "--shards", "--stratum", "--seed")
def _shard(docs: DataFrame, args: Namespace) -> None:
    """Write one folder per shard, each with the same mixture and in order of slot."""
    sharded = assign_shards(docs, args.shards, args.stratum, args.seed)
    sharded.orderBy("shard", "slot").write.parquet(args.target, partitionBy="shard")


@_register_job("chats", "--loss-roles")
def _format_chats(turns: DataFrame, args: Namespace) -> None:
    """Format a table of conv_id, turn, role and text as training text with a loss mask."""
    chat.format_chats(turns, args.loss_roles).write.parquet(args.target)


@_register_job("pack", "--tokenizer", "--end-id", "--pad-id", "--window")
def _pack_sequences(docs: DataFrame, args: Namespace) -> None:
    """Tokenize the texts and pack their ids into training sequences."""
    encoder = Encoder(docs.sparkSession, args.tokenizer, args.end_id)
    chunks = packing.pack_documents(docs, encoder, args.window)
    packing.assemble_sequences(
        chunks, encoder.id_bytes, args.window, args.pad_id
    ).write.parquet(args.target)


@_register_job("tokens", "--tokenizer", "--end-id")
def _tokenize(docs: DataFrame, args: Namespace) -> None:
    """Tokenize the texts into compressed files from which single documents can be read."""
    write_token_files(
        docs, args.target, Encoder(docs.sparkSession, args.tokenizer, args.end_id)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="trailspark.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("source", help="a Parquet file or folder")
        subparser.add_argument("target", help="a folder that does not exist yet")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"trailspark {args.job}")
    if Files(spark, args.target).exists(args.target):
        parser.error(f"{args.target} exists already")
    job, _ = _JOBS[args.job]
    with temporary_staging():
        job(spark.read.parquet(args.source), args)
