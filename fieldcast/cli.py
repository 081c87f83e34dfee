"""Load job exports and sensor files, train models on them, and score batches or streams."""

import argparse
import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fieldcast.columns import FEATURES, UnusableColumn
from fieldcast.jobs.declared_schema import DeclaredSchemaJob
from fieldcast.jobs.durations import DurationJob, DurationResult
from fieldcast.jobs.export_load import LoadFailed, load_exports, load_exports_strictly
from fieldcast.jobs.failure_chain import (
    fit_failure_pipeline,
    publish_pipeline,
    score_exports,
)
from fieldcast.jobs.failures import FailureJob, NoEncodingChosen, publish_live_forest
from fieldcast.jobs.named_regression import NamedRegressionJob, RegressorSpec
from fieldcast.operators.class_metrics import MEASURES
from fieldcast.operators.cleaning import ColumnRoles
from fieldcast.operators.horizon import (
    DEFAULT_RULE,
    DEFAULT_LABEL_COLUMNS,
    FailureRule,
    LabelColumns,
)
from fieldcast.operators.linear import LinearModel
from fieldcast.operators.trees import TreeModel
from fieldcast.plans import (
    categories,
    duration_trees,
    failure_forests,
    features,
    ingest,
    linear_models,
    measures,
    preparation,
)
from fieldcast.session import start_session
from fieldcast.sources.quoted_csv import audit_files, read_records
from fieldcast.sources.tables import SENSOR_FIELDS
from fieldcast.sources.text_lines import read_lines
from fieldcast.sources.versioned import VersionedFolder
from fieldcast.streaming import backfills, job_feeds, sensor_feeds
from fieldcast.streaming.inbox import Inbox

QUERY_MODULES = (
    ingest,
    preparation,
    categories,
    features,
    measures,
    linear_models,
    duration_trees,
    failure_forests,
    backfills,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules, by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    run = discover_queries()[args.name]
    if args.store and "store" not in inspect.signature(run).parameters:
        sys.exit(f"{args.name} keeps nothing between runs and takes no --store.")
    rows = run(spark, args.data_dir, **_drop_unset_options(store=args.store))
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show()


def load_jobs(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of job exports into a typed table, with a quarantine for refused lines."""
    if args.strict:
        whole_run = args.strict == "run"
        report = load_exports_strictly(
            spark, args.source, args.output, all_or_nothing=whole_run
        )
        report.show(truncate=False)
    else:
        load_exports(spark, args.source, args.output)


def load_sensors(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of sensor CSV files into a typed table, with an audit of each file."""
    lines = read_lines(spark, args.source)
    for name, read in {"readings": read_records, "audit": audit_files}.items():
        VersionedFolder(spark, f"{args.output}/{name}").write(
            read(spark, lines, SENSOR_FIELDS)
        )


def train_durations(spark: SparkSession, args: Namespace) -> None:
    """Train a model of tool days on a folder of job exports, and store it with its predictions."""
    job = DurationJob(args.source, strict=args.strict, seed=args.seed, label=args.label)
    shape = _drop_unset_options(max_depth=args.depth, max_bins=args.bins)
    if args.model == "boosting":
        boosted = job.run_boosting(
            spark, **shape, **_drop_unset_options(rounds=args.trees)
        )
        results = {f"boosted_{name}": result for name, result in boosted.items()}
    elif args.model == "linear":
        results = {"linear": job.run_linear(spark)}
    else:
        results = {
            "forest": job.run_forest(
                spark, **shape, **_drop_unset_options(num_trees=args.trees)
            )
        }
    _publish_regressors(spark, results, args.output)


def train_regressors(spark: SparkSession, args: Namespace) -> None:
    """Train tree regressors on a folder of exports, with columns chosen by their header names."""
    models = {
        f"{number}_{spec.kind}": spec for number, spec in enumerate(args.model, 1)
    }
    job = NamedRegressionJob(
        args.source,
        models,
        args.categories,
        args.numbers,
        strict=args.strict,
        seed=args.seed,
    )
    _publish_regressors(spark, job.run(spark), args.output)


def train_failures(spark: SparkSession, args: Namespace) -> None:
    """Train the failure forest on a folder of sensor files, and store it with its predictions."""
    rule = FailureRule(args.classes, args.horizon_seconds)
    job = FailureJob(
        args.source,
        one_hot_output=f"{args.output}/one_hot",
        vector_index_output=f"{args.output}/vector_index",
        rule=rule,
        do_one_hot=args.one_hot,
        do_vector_index=args.vector_index,
        seed=args.seed,
        fields=args.fields or SENSOR_FIELDS,
    )
    if args.live_features and (args.dry_run or args.fields):
        sys.exit(
            "--live-features trains one fixed forest and takes no --dry-run or --fields."
        )
    if args.dry_run:
        job.dry_run(spark).show()
        return
    if args.live_features:
        result = publish_live_forest(
            spark, args.source, f"{args.output}/live", rule, args.seed
        )
    elif args.untuned:
        result = job.run_untuned(spark, single_file=args.single_file)
    else:
        result = job.run(spark, measure=args.measure)
    result.preview().show()


def train_classifier(spark: SparkSession, args: Namespace) -> None:
    """Train a failure forest on CSV files with your own schema, healthy recordings included."""
    features = (*args.numbers, *args.flags, *args.categories)
    job = DeclaredSchemaJob(
        args.source,
        args.output,
        args.fields,
        ColumnRoles(features, args.categories, args.flags),
        LabelColumns(args.taken, args.failed, args.component),
        FailureRule(args.classes, args.horizon_seconds),
        args.seed,
    )
    job.run(spark).preview().show()


def train_chain(spark: SparkSession, args: Namespace) -> None:
    """Fit one pipeline from raw columns to class names on a Parquet table of readings."""
    rule = FailureRule(args.classes, args.horizon_seconds)
    chain = fit_failure_pipeline(spark.read.parquet(args.readings), rule, args.seed)
    print(f"Stored in {publish_pipeline(spark, chain, args.output)}")


def score_chain(spark: SparkSession, args: Namespace) -> None:
    """Score a folder of sensor files with the newest pipeline that train-chain stored."""
    chain = PipelineModel.load(VersionedFolder(spark, args.chains).latest())
    rule = FailureRule(args.classes, args.horizon_seconds)
    score_exports(spark, chain, args.source, args.output, rule)


def score(spark: SparkSession, args: Namespace) -> None:
    """Add a saved model's predictions to the rows of a Parquet table."""
    model = (LinearModel if args.linear else TreeModel).load(spark, args.model)
    model.score(spark.read.parquet(args.source)).drop(FEATURES).write.parquet(
        args.output
    )


def stream_exports(spark: SparkSession, args: Namespace) -> None:
    """Load export lines into a typed table and a quarantine as they arrive."""
    job_feeds.load_export_lines(_build_inbox(spark, args), args.output, args.header)


def stream_refit(spark: SparkSession, args: Namespace) -> None:
    """Keep the linear duration model current as finished jobs arrive."""
    job_feeds.refit_linear_model(
        _build_inbox(spark, args), args.output, spark.read.parquet(args.history)
    )


def stream_training(spark: SparkSession, args: Namespace) -> None:
    """Grow the failure forest's training table as sensor readings arrive."""
    rule = FailureRule(args.classes, args.horizon_seconds)
    sensor_feeds.grow_training_table(_build_inbox(spark, args), args.output, rule)


def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score live readings with a saved failure forest as they arrive."""
    model = TreeModel.load(spark, args.model)
    sensor_feeds.score_live_readings(_build_inbox(spark, args), args.output, model)


def stream_unseen(spark: SparkSession, args: Namespace) -> None:
    """Count the live readings whose site or mode a saved failure forest does not know."""
    vocabulary = TreeModel.load(spark, args.model).encoder.vocabulary
    sensor_feeds.watch_unseen_categories(
        _build_inbox(spark, args), args.output, vocabulary
    )


def stream_accuracy(spark: SparkSession, args: Namespace) -> None:
    """Keep the daily accuracy of failure calls current as they are confirmed."""
    sensor_feeds.track_daily_accuracy(_build_inbox(spark, args), args.output)


def build_parser() -> ArgumentParser:
    """A subcommand for each function above, named and described after it."""
    parser = ArgumentParser(prog="fieldcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], None], *paths: str
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        about = run.__doc__
        added = subparsers.add_parser(name, help=about, description=about)
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(path)
        return added

    _add_query_options(command(query))
    command(load_jobs, "source", "output").add_argument(
        "--strict", choices=("file", "run"), help="what an unreadable number makes fail"
    )
    command(load_sensors, "source", "output")
    _add_duration_options(command(train_durations, "source", "output"))
    _add_regressor_options(command(train_regressors, "source", "output"))
    _add_failure_options(command(train_failures, "source", "output"))
    _add_classifier_options(command(train_classifier, "source", "output"))
    chain_training = command(train_chain, "readings", "output")
    chain_training.add_argument("--seed", type=int, default=0)
    _add_rule_options(chain_training)
    _add_rule_options(command(score_chain, "source", "output", "chains"))
    command(score, "source", "output", "model").add_argument(
        "--linear", action="store_true", help="the model is a linear one, not trees"
    )

    streams = {
        stream_exports: ["header"],
        stream_refit: ["history"],
        stream_training: [],
        stream_scores: ["model"],
        stream_unseen: ["model"],
        stream_accuracy: [],
    }
    for run, needs in streams.items():
        stream = command(run, "inbox", "output", *needs)
        stream.add_argument(
            "--files-per-batch", type=int, default=Inbox.files_per_batch
        )
        stream.add_argument(
            "--interval", help="keep running, with a batch every '5 minutes', say"
        )
        if run is stream_training:
            _add_rule_options(stream)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A job that refuses to go on ends the process with its reason."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("fieldcast").setLevel(logging.INFO)
    try:
        args.run(start_session(), args)
    except (LoadFailed, NoEncodingChosen, UnusableColumn) as refusal:
        sys.exit(str(refusal))


def _drop_unset_options(**options: object) -> dict[str, object]:
    return {name: value for name, value in options.items() if value is not None}


def _fields(listed: str) -> dict[str, str]:
    fields = [field.strip().rsplit(maxsplit=1) for field in listed.split(",")]
    names = [name for name, _ in fields]
    if repeated := sorted({name for name in names if names.count(name) > 1}):
        raise argparse.ArgumentTypeError(
            f"these names are repeated: {', '.join(repeated)}"
        )
    return dict(fields)


def _regressor(listed: str) -> RegressorSpec:
    kind, label, trees, depth, bins = listed.split(",")
    return RegressorSpec(kind, label, int(trees), int(depth), int(bins))


def _publish_regressors(
    spark: SparkSession, results: Mapping[str, DurationResult], output: str
) -> None:
    for name, result in results.items():
        folder = VersionedFolder(spark, f"{output}/{name}").publish(result.save)
        print(f"{name}: relative error {result.relative_error}, stored in {folder}")


def _build_inbox(spark: SparkSession, args: Namespace) -> Inbox:
    return Inbox(spark, args.inbox, args.files_per_batch, args.interval)


def _add_query_options(command: ArgumentParser) -> None:
    queries = discover_queries()
    command.add_argument("name", choices=queries, metavar="name")
    command.add_argument("data_dir")
    command.add_argument(
        "--output", help="a new folder for the result; default: show a few rows"
    )
    command.add_argument(
        "--store", help="where a query keeps its table or journal between runs"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {run.__doc__.splitlines()[0]}"
        for name, run in queries.items()
    )


def _add_duration_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--model", choices=("linear", "forest", "boosting"), default="forest"
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on an unreadable number"
    )
    command.add_argument(
        "--label", help="the column to predict, as the header names it"
    )
    command.add_argument(
        "--trees", type=int, help="default: 10 for the forest, 3 for boosting"
    )
    command.add_argument(
        "--depth", type=int, help="default: 5 for the forest, 3 for boosting"
    )
    command.add_argument(
        "--bins", type=int, help="default: 120, but 32 for one-hot boosting"
    )
    command.add_argument("--seed", type=int, default=0)


def _add_regressor_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--model",
        type=_regressor,
        action="append",
        required=True,
        metavar="KIND,LABEL,TREES,DEPTH,BINS",
        help="once per model, such as 'forest,Planned Days,20,8,128'; the other kind is boosted",
    )
    for role in ("categories", "numbers"):
        command.add_argument(f"--{role}", nargs="+", default=(), metavar="HEADING")
    command.add_argument(
        "--strict", action="store_true", help="fail on an unreadable number"
    )
    command.add_argument("--seed", type=int, default=0)


def _add_classifier_options(command: ArgumentParser) -> None:
    _add_rule_options(command)
    command.add_argument(
        "--fields", type=_fields, required=True, help="such as 'a int, b boolean'"
    )
    for role in ("numbers", "flags", "categories"):
        command.add_argument(f"--{role}", nargs="+", default=(), metavar="FIELD")
    for role, usual in DEFAULT_LABEL_COLUMNS._asdict().items():
        command.add_argument(
            f"--{role}", default=usual, metavar="FIELD", help=f"default: {usual}"
        )
    command.add_argument("--seed", type=int, default=0)


def _add_failure_options(command: ArgumentParser) -> None:
    _add_rule_options(command)
    command.add_argument(
        "--one-hot", action=argparse.BooleanOptionalAction, default=True
    )
    command.add_argument(
        "--vector-index", action="store_true", help="applies with --no-one-hot"
    )
    command.add_argument(
        "--live-features", action="store_true", help="the forest for live feeds"
    )
    command.add_argument(
        "--fields", type=_fields, help="such as 'acq_time bigint, is_wet boolean'"
    )
    command.add_argument(
        "--measure", choices=MEASURES, default="accuracy", help="what to tune by"
    )
    command.add_argument(
        "--untuned", action="store_true", help="one forest instead of a search"
    )
    command.add_argument(
        "--single-file",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether --untuned writes its predictions through one task into one file",
    )
    command.add_argument(
        "--dry-run", action="store_true", help="only say what would be trained"
    )
    command.add_argument("--seed", type=int, default=0)


def _add_rule_options(command: ArgumentParser) -> None:
    command.add_argument("--classes", nargs="+", default=DEFAULT_RULE.classes)
    command.add_argument(
        "--horizon-seconds", type=int, default=DEFAULT_RULE.horizon_seconds
    )
