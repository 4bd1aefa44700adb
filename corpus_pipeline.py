"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages but the last
preserve their input columns, including any extra ones. Empty input produces empty output at every stage, and
nulls in columns other than `doc_id` and `text` are passed through.

    python corpus_pipeline.py SOURCE TARGET
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trailspark.llm.decontamination import drop_contaminated
from trailspark.llm.near_duplicates import drop_near_duplicates
from trailspark.llm.packing import pack_documents
from trailspark.llm.pii import redact_personal_data
from trailspark.llm.quality import drop_low_quality
from trailspark.llm.queries import PACKING_END_ID, piece_report, read_documents
from trailspark.llm.tokenizing import Encoder, tokenizer_file
from trailspark.plans.stages import resume_or_build
from trailspark.session import build_session
from trailspark.sources.folder import TableFolder
from trailspark.staging import make_staging_path, temporary_staging


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules or have null or empty text. Duplicate rows pass or fail together."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the `benchmark` table in `sf_dir`. Null and empty texts never match."""
    return drop_contaminated(docs, TableFolder(spark, sf_dir).read("benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`. No rows are dropped, and null text stays null."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its packed pieces with ids and positions. Null text yields only the end token."""
    encoder = Encoder(spark, tokenizer_file(), PACKING_END_ID)
    return piece_report(pack_documents(docs, encoder), encoder.id_bytes)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply `STAGES` to the `documents` table in `sf_dir` and return the packed pieces.

    Each stage is written as Parquet to `output`, by default a new folder under `spark.checkpoint.dir`, and read
    back by the next. Its staging tables are removed as soon as it is written. Rerunning with the same `output`
    resumes an interrupted run after its last completed stage. Changes to the input tables trigger a full rebuild,
    and rebuilding a stage also rebuilds all downstream stages.
    """
    target = TableFolder(spark, output or make_staging_path(spark, "corpus"))
    docs = read_documents(spark, sf_dir)
    input_fingerprint = TableFolder(spark, sf_dir).fingerprint(
        ["documents", "benchmark"], tokenizer_file()
    )
    for name, stage in STAGES:

        @temporary_staging()
        def build_stage(properties: dict) -> DataFrame:
            return target.replace(
                name, stage(spark, docs, sf_dir), properties=properties
            )

        docs = resume_or_build(target, name, input_fingerprint, build_stage)
        input_fingerprint = target.fingerprint([name])
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, then print each stage's row count and output location."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "source", help="the folder of the tables documents and benchmark"
    )
    parser.add_argument("target", help="the folder for one table per stage")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("trailspark corpus")
    run(spark, args.source, args.target)
    target = TableFolder(spark, args.target)
    for name, _ in STAGES:
        print(name, target.read(name).count(), target.location(name), sep="\t")


if __name__ == "__main__":
    main()
