"""Test every CLI job on a small set of documents. All texts and email addresses are synthetic."""

import uuid

import pytest

from tests.llm import brute_force
from tests.llm.support import generate_text
from tests.support import create_df, rows_of
from trailspark.llm.cli import main
from trailspark.llm.token_files import TokenFiles
from trailspark.llm.tokenizing import tokenizer_file

QUOTATION = generate_text(7, 12)
TEXTS = [
    generate_text(1, 200),
    generate_text(1, 200) + " and more",
    "too short",
    generate_text(2, 60, "zy xw qv hj fg") + " quindle@example.org",
    f"{generate_text(3, 40)} {QUOTATION}",
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a job (on `TEXTS` by default) and returns its output directory."""
    rows = [
        (doc_id, text, "zy" if doc_id == 3 else "ba", "web")
        for doc_id, text in enumerate(TEXTS)
    ]
    create_df(
        spark, "doc_id long, text string, lang string, source string", rows
    ).write.parquet(str(tmp_path / "docs"))

    def run_job(job, *options, source=tmp_path / "docs"):
        output_dir = str(tmp_path / uuid.uuid4().hex)
        main([job, str(source), output_dir, *map(str, options)])
        return output_dir

    return run_job


@pytest.fixture
def column(spark):
    return lambda path, name: [
        row[name] for row in rows_of(spark.read.parquet(path).orderBy("doc_id"))
    ]


def test_filter_jobs_can_be_chained(run, column):
    filtered_dir = run("quality")
    deduplicated_dir = run("near-duplicates", source=filtered_dir)
    redacted_dir = run("redact", source=deduplicated_dir)
    assert column(filtered_dir, "doc_id") == [0, 1, 3, 4]
    assert column(redacted_dir, "text") == [
        TEXTS[0],
        TEXTS[3].replace("quindle@example.org", "[EMAIL]"),
        TEXTS[4],
    ]


def test_decontaminate_supports_report_cut_and_drop_modes(spark, tmp_path, run, column):
    create_df(spark, "item_id long, text string", [(1, QUOTATION)]).write.parquet(
        str(tmp_path / "items")
    )
    job_args = ["decontaminate", "--benchmark", tmp_path / "items"]
    assert column(run(*job_args, "--report"), "n_hit") == [0, 0, 0, 0, 12]
    assert column(run(*job_args, "--cut"), "text") == [
        text.replace(QUOTATION, "") for text in TEXTS
    ]
    assert column(run(*job_args), "doc_id") == [0, 1, 2, 3]


def test_languages_repeated_passages_and_shard_jobs(run, column):
    assert column(run("languages"), "lang_pred")[::3] == ["ba", "zy"]
    assert column(run("repeated-passages"), "text") == [
        TEXTS[0],
        " and more",
        *TEXTS[2:],
    ]
    assert sorted(column(run("shard", "--shards", 2), "shard")) == [0, 0, 0, 1, 1]


def test_pack_and_tokens_jobs_preserve_token_counts(spark, run):
    options = ["--tokenizer", tokenizer_file(), "--end-id", 9]
    token_counts = [len(brute_force.token_ids(text)) + 1 for text in TEXTS]
    sequences = rows_of(spark.read.parquet(run("pack", *options, "--window", 256)))
    assert sum(sum(row["lengths"]) for row in sequences) == sum(token_counts)
    assert max(len(row["input_ids"]) for row in sequences) == 256
    tokens_df = TokenFiles(spark, run("tokens", *options)).read().orderBy("doc_id")
    assert [row["n_tokens"] for row in rows_of(tokens_df)] == token_counts


def test_chats_are_formatted(spark, tmp_path, run):
    turns_df = create_df(
        spark,
        "conv_id long, turn int, role string, text string",
        [(1, 0, "user", "Hi")],
    )
    turns_df.write.parquet(str(tmp_path / "turns"))
    (row,) = rows_of(
        spark.read.parquet(
            run("chats", "--loss-roles", "user", source=tmp_path / "turns")
        )
    )
    assert (row["text"], row["loss_spans"]) == (
        "<|im_start|>user\nHi<|im_end|>\n",
        [{"start": 17, "end": 19}],
    )


def test_fails_fast_if_target_exists(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["quality", str(tmp_path / "absent"), str(tmp_path)])
    assert "exists already" in capsys.readouterr().err
