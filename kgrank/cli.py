"""Rank the terms and facts of RDF knowledge graphs on Apache Spark."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kgrank.analysis import search
from kgrank.jobs import connect, prepare, rank, update
from kgrank.jobs.resume import ResumableWalk
from kgrank.operators.chains import spell_out
from kgrank.operators.fixed_point import PRECISE
from kgrank.operators.ranking import DEFAULT_SETTINGS, NotConvergedError, RankSettings
from kgrank.operators.scores import TOP_K
from kgrank.plans.checkpoints import temporary_checkpoints
from kgrank.queries.catalog import all_queries
from kgrank.session import build_session
from kgrank.sources.files import InvalidInputError, publishing
from kgrank.sources.ntriples import read_numbered_lines
from kgrank.streaming.changes import HourlyActivity, LiveRanking, LiveTriples
from kgrank.streaming.dumps import TermDegrees, TripleCounts
from kgrank.streaming.feeds import stream_changes, stream_dump

Command = Callable[[SparkSession, Namespace], None]

_BASE_HELP = "folder of the prepared graph and its results"
_DUMP_HELP = "N-Triples file, folder or glob"
_TABLE_HELP = "Parquet table with the columns s, p and o"
_STRICT_HELP = "fail on invalid input instead of quarantining it"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kgrank").setLevel(
        logging.WARNING if options.quiet else logging.INFO
    )
    try:
        with temporary_checkpoints():
            options.run(build_session(f"kgrank {options.command}"), options)
    except (
        FileExistsError,
        FileNotFoundError,
        InvalidInputError,
        NotConvergedError,
    ) as error:
        print(f"kgrank: {error}", file=sys.stderr)
        return 1
    return 0


def _validate(spark: SparkSession, options: Namespace) -> None:
    """Count the good and bad lines of each N-Triples file, and set the bad ones aside."""
    counts = prepare.validate_dump(
        read_numbered_lines(spark, options.source), options.output
    )
    counts.orderBy(counts["n_malformed"].desc(), "file_name").show(truncate=False)


def _audit(spark: SparkSession, options: Namespace) -> None:
    """List the ids of a text export whose matrix rows or labels are unsound."""
    print(
        f"{prepare.audit_export(spark, options.export, options.output).count()} faulty ids"
    )


def _prepare(spark: SparkSession, options: Namespace) -> None:
    """Store a graph's dictionaries and matrices, with their text export and a report."""
    prepare_kwargs = {"strict": options.strict, "export": not options.no_export}
    if options.parquet:
        prepare.prepare_table(
            spark.read.parquet(options.source), options.base, **prepare_kwargs
        )
    else:
        prepare.prepare_dump(spark, options.source, options.base, **prepare_kwargs)


def _walk(spark: SparkSession, options: Namespace) -> None:
    """Walk a prepared graph, and write its above-average terms, triples and subgraph."""
    settings = _settings(options)
    print(
        rank.run_walk(
            spark, options.base, options.output, settings, options.single_file
        )
    )


def _pagerank(spark: SparkSession, options: Namespace) -> None:
    """Run PageRank on a prepared graph or a text export, and write the best terms and triples."""
    common_args = (spark, options.base, options.output, _settings(options), options.top)
    if options.from_export:
        print(rank.run_pagerank_on_export(*common_args, strict=options.strict))
    else:
        print(rank.run_pagerank(*common_args))


def _run_both_rankers(spark: SparkSession, options: Namespace) -> None:
    """Prepare a table and run both rankers, skipping the stages that have finished."""
    rank.rank_both(
        spark.read.parquet(options.table), options.base, _settings(options)
    ).show()


def _resume(spark: SparkSession, options: Namespace) -> None:
    """Start or continue a walk that saves its progress."""
    walk = ResumableWalk(spark, options.base, options.output, _settings(options))
    print("finished" if walk.run(options.save_every, options.halt_after) else "halted")


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge added and deleted triples into a prepared graph, as its next version."""
    update.merge_feed(spark.read.parquet(options.feed), options.base, options.strict)


def _extend_dictionary(spark: SparkSession, options: Namespace) -> None:
    """Give ids to a table's unknown terms, keeping all that were handed out before."""
    n_added = update.StoredDictionary(spark, options.folder).extend(
        spark.read.parquet(options.table)
    )
    print(f"{n_added} new terms")


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Store a table's limiting scores, starting from those stored before."""
    update.refresh_scores(
        spark.read.parquet(options.table), options.folder, _settings(options)
    )


def _build_index(spark: SparkSession, options: Namespace) -> None:
    """Write a keyword index of a table's literals, with each word's best subjects first."""
    search.index_keywords(
        spark.read.parquet(options.table), options.output, _settings(options)
    )


def _find_topic_paths(spark: SparkSession, options: Namespace) -> None:
    """Write the likeliest chain of facts from each topic's terms to every term."""
    triples = spark.read.parquet(options.table)
    topics = spark.read.parquet(options.topics)
    connect.connect_topics(triples, topics, options.output, options.strict)


def _explain_path(spark: SparkSession, options: Namespace) -> None:
    """Print the facts by which each topic reaches a term."""
    target_term = spark.range(1).select(F.lit(options.term).alias("term"))
    hops = spell_out(connect.read_chains(spark, options.chains), target_term).orderBy(
        "topic", "hop"
    )
    for row in hops.toLocalIterator():
        print(f"{row.topic}\t{row.hop}\t{row.chance:.3g}\t{row.s} {row.p} {row.o}")


def _stream_dump(spark: SparkSession, options: Namespace) -> None:
    """Keep counted triples, or term ids and degrees, current as N-Triples files arrive."""
    job = {"triples": TripleCounts, "degrees": TermDegrees}[options.keep](
        spark, options.folder
    )
    lines = stream_dump(spark, options.source, options.files_per_batch)
    job.start(lines, options.interval).awaitTermination()


def _stream_changes(spark: SparkSession, options: Namespace) -> None:
    """Keep a triple table, its ranking or its hourly activity current as changes arrive."""
    if options.keep == "activity":
        job = HourlyActivity(spark, options.folder)
    else:
        job = {"triples": LiveTriples, "ranking": LiveRanking}[options.keep](
            spark, options.folder
        )
        if options.initial:
            job.initialize(spark.read.parquet(options.initial))
    changes = stream_changes(spark, options.source, options.files_per_batch)
    job.start(changes, options.interval).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a folder of tables, and write its result as Parquet."""
    with publishing(spark, options.output) as staging_dir:
        all_queries()[options.name](spark, options.tables).write.parquet(staging_dir)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kgrank", description=__doc__)
    parser.add_argument("--quiet", action="store_true", help="do not log progress")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Command, **path_args: str) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for arg_name, help_text in path_args.items():
            command.add_argument(arg_name, help=help_text)
        return command

    _add_graph_commands(add_command)
    _add_ranking_commands(add_command)
    _add_streaming_commands(add_command)
    _add_query_command(add_command)
    return parser


def _add_graph_commands(add_command: Callable[..., ArgumentParser]) -> None:
    add_command(
        "validate", _validate, source=_DUMP_HELP, output="new folder for the findings"
    )
    add_command(
        "audit",
        _audit,
        export="folder of a text export",
        output="new folder for the findings",
    )

    command = add_command("prepare", _prepare, source=_DUMP_HELP, base=_BASE_HELP)
    command.add_argument(
        "--parquet", action="store_true", help=f"the source is a {_TABLE_HELP}"
    )
    command.add_argument(
        "--no-export", action="store_true", help="skip the text export"
    )
    command.add_argument("--strict", action="store_true", help=_STRICT_HELP)

    command = add_command(
        "merge", _merge, feed="Parquet table of changes", base=_BASE_HELP
    )
    command.add_argument("--strict", action="store_true", help=_STRICT_HELP)

    add_command(
        "extend-dictionary",
        _extend_dictionary,
        table=_TABLE_HELP,
        folder="folder of the dictionary",
    )

    topics_help = "Parquet table with the columns topic, term and weight"
    command = add_command(
        "connect",
        _find_topic_paths,
        table=_TABLE_HELP,
        topics=topics_help,
        output="new folder",
    )
    command.add_argument("--strict", action="store_true", help=_STRICT_HELP)
    add_command(
        "explain-chain",
        _explain_path,
        chains="folder that connect wrote",
        term="term to reach",
    )


def _add_ranking_commands(add_command: Callable[..., ArgumentParser]) -> None:
    walk = add_command("walk", _walk, base=_BASE_HELP)
    walk.add_argument(
        "--single-file", action="store_true", help="write each list as one file"
    )

    pagerank = add_command("pagerank", _pagerank, base=_BASE_HELP)
    pagerank.add_argument("--top", type=int, default=TOP_K, help="length of each list")
    pagerank.add_argument(
        "--from-export", action="store_true", help="the base is a text export"
    )
    pagerank.add_argument("--strict", action="store_true", help=_STRICT_HELP)

    resume = add_command("resume", _resume, base=_BASE_HELP)
    resume.add_argument(
        "--save-every", type=int, default=5, help="steps between saved states"
    )
    resume.add_argument("--halt-after", type=int, help="stop this run after that step")

    for command in (walk, pagerank, resume):
        command.add_argument(
            "--output", help="result folder; by default one under the base"
        )
        _add_settings_arguments(command, DEFAULT_SETTINGS)
    _add_settings_arguments(
        add_command("rank-both", _run_both_rankers, table=_TABLE_HELP, base=_BASE_HELP),
        DEFAULT_SETTINGS,
    )
    _add_settings_arguments(
        add_command(
            "refresh", _refresh, table=_TABLE_HELP, folder="folder of the scores"
        ),
        PRECISE,
    )
    _add_settings_arguments(
        add_command("index", _build_index, table=_TABLE_HELP, output="new folder"),
        DEFAULT_SETTINGS,
    )


def _add_streaming_commands(add_command: Callable[..., ArgumentParser]) -> None:
    path_args = {
        "source": "folder in which files arrive",
        "folder": "folder of the job's tables",
    }
    follow_dump = add_command("follow-dump", _stream_dump, **path_args)
    follow_dump.add_argument(
        "--keep", choices=["triples", "degrees"], default="triples"
    )

    follow_changes = add_command("follow-changes", _stream_changes, **path_args)
    follow_changes.add_argument(
        "--keep", choices=["triples", "ranking", "activity"], default="triples"
    )
    follow_changes.add_argument(
        "--initial", help=f"{_TABLE_HELP} that the feed starts from"
    )

    for command in (follow_dump, follow_changes):
        command.add_argument(
            "--files-per-batch", type=int, help="by default all that are there"
        )
        command.add_argument(
            "--interval", help="keep running, and look for files this often"
        )


def _add_query_command(add_command: Callable[..., ArgumentParser]) -> None:
    queries = all_queries()
    command = add_command("query", _query)
    command.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    command.add_argument(
        "tables", help="folder that holds the tables as <table>.parquet"
    )
    command.add_argument("output", help="new folder for the result")
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name:26} {inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries.items()
    )


def _add_settings_arguments(command: ArgumentParser, defaults: RankSettings) -> None:
    for flag, default, help_text in (
        ("--damping", defaults.damping, "chance of following a link"),
        ("--tolerance", defaults.tolerance, "stop once the scores are this settled"),
        ("--max-steps", defaults.max_steps, "stop after this step in any case"),
    ):
        description = f"{help_text} (default {default})"
        command.add_argument(
            flag, type=type(default), default=default, help=description
        )


def _settings(options: Namespace) -> RankSettings:
    return RankSettings(options.damping, options.tolerance, options.max_steps)
