"""End-to-end tests for the command-line interface."""

import pytest

from kgrank.cli import main
from kgrank.sources.tables import SCHEMAS
from kgrank.streaming.changes import LiveTriples
from kgrank.streaming.dumps import TermDegrees
from tests.comparing import assert_rows, read_report, read_text_lines
from tests.samples import SOCIAL_GRAPH_TRIPLES, feed_timestamp


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def inputs(table, tmp_path):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "friends.nt").write_text(
        "".join(f"{' '.join(t)} .\n" for t in SOCIAL_GRAPH_TRIPLES)
    )
    table(SOCIAL_GRAPH_TRIPLES).write.parquet(str(tmp_path / "table"))
    changes_df = table(
        [(1, "delete", *SOCIAL_GRAPH_TRIPLES[4], feed_timestamp(0), feed_timestamp(0))],
        SCHEMAS["triple_changes"],
    )
    changes_df.write.parquet(str(tmp_path / "feed"))
    return tmp_path


def test_prepare_rank_merge_and_rerank(run, inputs, capsys):
    base_dir = inputs / "base"
    assert "friends.nt" in run("validate", inputs / "dump", inputs / "validation")
    run("prepare", inputs / "dump", base_dir)
    assert (
        run("audit", base_dir / "graph/v00000000/export", inputs / "audit")
        == "0 faulty ids"
    )
    assert read_report(run("walk", base_dir, "--max-steps", 2))["Iterations"] == "2"
    assert main(["walk", str(base_dir)]) == 1
    assert "will not be overwritten" in capsys.readouterr().err

    run("merge", inputs / "feed", base_dir)
    assert (
        len(read_text_lines(run("pagerank", base_dir, "--max-steps", 2) + "/triples"))
        == 4
    )
    assert run("resume", base_dir, "--max-steps", 2, "--halt-after", 1) == "halted"
    assert run("resume", base_dir, "--max-steps", 2) == "finished"


def test_streaming_commands(spark, run, inputs):
    run("follow-dump", inputs / "dump", inputs / "degrees", "--keep", "degrees")
    assert TermDegrees(spark, str(inputs / "degrees")).table.read().count() == 8
    run(
        "follow-changes",
        inputs / "feed",
        inputs / "live",
        "--initial",
        inputs / "table",
    )
    assert_rows(
        LiveTriples(spark, str(inputs / "live")).read().select("s", "p", "o"),
        SOCIAL_GRAPH_TRIPLES[:4],
    )


def test_query(spark, run, small_tables, tmp_path):
    run("query", "matrix_shape", small_tables, tmp_path / "shapes")
    assert spark.read.parquet(str(tmp_path / "shapes")).count() == 2
