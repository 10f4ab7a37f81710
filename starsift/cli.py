"""Command-line interface with one subcommand per job. ``python -m starsift --help`` lists them."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starsift.ml.export import export_model
from starsift.ml.features import FeatureSpec
from starsift.ml.model import LinearModel
from starsift.ml.training import DEFAULT_CONFIG, TrainingConfig
from starsift.operators.sampling import SplitConfig
from starsift.operators.validation import split_by_validity
from starsift.plans import cleaning, exports, profiling, reporting, scoring
from starsift.plans.features import build_features, read_modelling_rows
from starsift.plans.promotion import retrain
from starsift.plans.training import train_from_cleaned, train_per_category
from starsift.plans.upsert import ReviewTable
from starsift.plans.workflow import STAGES, Workflow
from starsift.queries.catalog import discover_analyses
from starsift.schema import REVIEW_SCHEMA, SchemaError
from starsift.session import build_session
from starsift.sources.filesystem import require_path_absent
from starsift.sources.inference import infer_schema
from starsift.sources.json_lines import read_json_lines
from starsift.sources.landing import (
    LandingFormat,
    header_errors,
    read_common_header,
    read_lines,
    read_tsv_lenient,
)
from starsift.sources.tables import (
    TooLargeError,
    publish_tables,
    read_published,
    write_table,
)
from starsift.sources.versions import ConcurrentWriteError
from starsift.streaming import ingest, monitors
from starsift.streaming.runner import StreamOptions

Command = Callable[[SparkSession, argparse.Namespace], None]

_MAX_DISPLAY_ROWS = 50
# These errors have actionable messages, so they are shown without a stack trace.
_USER_ERRORS = (
    ConcurrentWriteError,
    FileExistsError,
    FileNotFoundError,
    SchemaError,
    TooLargeError,
)
_STREAMING_COMMANDS = {
    "clean": (
        ingest.clean_arriving_files,
        "source output checkpoint --schema --quoted",
    ),
    "score": (ingest.score_arriving_reviews, "source model output checkpoint"),
    "daily-volume": (monitors.monitor_daily_volume, "source output checkpoint"),
    "yearly-volume": (monitors.monitor_yearly_volume, "source output checkpoint"),
    "model-quality": (monitors.monitor_model_quality, "source output checkpoint"),
}
_ARGUMENTS = {
    "files": {"help": "landing folders, patterns or files", "nargs": "+"},
    "cleaned": {"help": "folder of the cleaned reviews"},
    "reviews": {"help": "Parquet table of raw reviews"},
    "deliveries": {"help": "Parquet table of new and edited reviews"},
    "features": {"help": "folder of the feature table"},
    "model": {"help": "folder of the saved model"},
    "models": {"help": "folder that gets a saved model per category"},
    "quarantine": {"help": "folder for the input that is set aside"},
    "reports": {"help": "folder of the report tables"},
    "output": {"help": "folder to write to"},
    "root": {"help": "storage root that holds landing/"},
    "source": {"help": "folder in which files arrive"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "tables": {"help": "folder of Parquet tables"},
    "name": {
        "help": "%(choices)s",
        "choices": sorted(discover_analyses()),
        "metavar": "name",
    },
    "--output": {"help": "folder to write the result to"},
    "--stages": {
        "help": "stages to run",
        "nargs": "+",
        "choices": STAGES,
        "default": STAGES,
    },
    "--resume": {"help": "add to existing output", "action": "store_true"},
    "--schema": {
        "help": "the files' columns in their order, as infer-schema prints them"
    },
    "--quoted": {"help": "double quotes may enclose a field", "action": "store_true"},
    "--by-header": {"help": "read each file by its own header", "action": "store_true"},
    "--keep": {"help": "columns to store beside the scores", "nargs": "+"},
    "--fraction": {
        "help": "share of the reviews to model",
        "type": float,
        "default": 1.0,
    },
    "--buckets": {
        "help": "hash buckets for the text (default %(default)s)",
        "type": int,
        "default": DEFAULT_CONFIG.features.num_buckets,
    },
    "--parallelism": {
        "help": "fits that run at once (default %(default)s)",
        "type": int,
        "default": DEFAULT_CONFIG.parallelism,
    },
    "--interval": {"help": 'keep running, e.g. with a batch per "1 minute"'},
    "--files-per-batch": {"help": "most files to take into one batch", "type": int},
    "--state-partitions": {
        "help": "partitions of the state, fixed at first start",
        "type": int,
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, reusing the active SparkSession unchanged if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    app_name = f"starsift {args.command}"
    spark = SparkSession.getActiveSession() or build_session(app_name, dict(args.conf))
    try:
        args.run(spark, args)
    except _USER_ERRORS as error:
        raise SystemExit(f"{app_name}: {error}") from error


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the out-of-date workflow stages, from landing files to reports."""
    workflow = Workflow(spark, args.root, args.fraction, _config(args), _layout(args))
    workflow.run(args.stages)
    if "report" in args.stages:
        workflow.reconcile().show()


def _infer_schema(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the schema of landing files, using the narrowest types that fit all values."""
    lines = read_lines(spark, args.files)
    print(infer_schema(lines, read_common_header(lines)).toDDL())


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile landing files before cleaning them."""
    profiling.store_profiles(spark, args.files, args.reports, _layout(args))
    for table, sort_columns in {
        "lines": ["file_name"],
        "columns": ["file_name", "position"],
    }.items():
        profiles = profiling.read_profiles(spark, args.reports, table)
        profiles.orderBy(sort_columns).show(_MAX_DISPLAY_ROWS, truncate=False)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean landing files and write them as Parquet."""
    read_options = {"layout": _layout(args), "by_header": args.by_header}
    cleaning.clean_files(spark, args.files, args.cleaned, args.resume, **read_options)
    if args.by_header:
        cleaning.read_headers(spark, args.cleaned).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )
    cleaning.read_audit(spark, args.cleaned).show(_MAX_DISPLAY_ROWS)


def _clean_and_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean landing files, and profile each one before and after."""
    profile = profiling.clean_and_profile(
        spark, args.files, args.cleaned, _layout(args)
    )
    publish_tables(spark, args.reports, {"stages": profile})
    read_published(spark, args.reports, "stages").show(_MAX_DISPLAY_ROWS)


def _import_tsv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import TSV files into a raw reviews table, quarantining over-long lines."""
    _import_files(read_tsv_lenient, spark, args)


def _import_json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import JSON Lines files into a raw reviews table, quarantining malformed lines."""
    _import_files(read_json_lines, spark, args)


def _import_files(
    reader: Callable, spark: SparkSession, args: argparse.Namespace
) -> None:
    require_path_absent(spark, args.output)
    records = reader(spark, args.files, args.quarantine, _resolve_schema(args))
    with header_errors():
        write_table(records, args.output)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write reviews that pass all checks, and quarantine the rest with their validation errors."""
    require_path_absent(spark, args.output)
    valid_df, invalid_df = split_by_validity(spark.read.parquet(args.reviews))
    write_table(invalid_df, args.quarantine)
    write_table(valid_df, args.output)


def _store_by_year(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a raw reviews table and write it partitioned by year."""
    exports.write_partitioned_by_year(spark.read.parquet(args.reviews), args.cleaned)


def _export_by_date(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export reviews to files sorted by date."""
    exports.export_in_date_order(spark.read.parquet(args.reviews), args.output)


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the feature table from cleaned reviews."""
    spec = FeatureSpec(num_buckets=args.buckets)
    build_features(spark, args.cleaned, args.features, args.fraction, spec)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, tune, evaluate and save the classifier."""
    output_paths = args.features, args.model, args.reports
    train_from_cleaned(spark, args.cleaned, *output_paths, args.fraction, _config(args))
    for table in ("grid_search", "metrics", "roc_areas"):
        read_published(spark, args.reports, table).show(_MAX_DISPLAY_ROWS)


def _train_per_category(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, evaluate and save a classifier for each product category."""
    config = TrainingConfig(FeatureSpec(num_buckets=args.buckets))
    output_paths = args.models, args.reports
    train_per_category(spark, args.cleaned, *output_paths, args.fraction, config)
    read_published(spark, args.reports, "category_quality").show(_MAX_DISPLAY_ROWS)


def _report_reviews(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish volume and correlation tables of the cleaned reviews."""
    reporting.report_reviews(spark, args.cleaned, args.reports)
    reporting.read_summary_metrics(spark, args.reports).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _report_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a saved model's ROC curves, parameters and trend."""
    examples = SplitConfig().assign(
        read_modelling_rows(spark, args.cleaned, args.fraction)
    )
    reporting.report_model(LinearModel.load(spark, args.model), examples, args.reports)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score raw reviews with a saved model."""
    reviews = spark.read.parquet(args.reviews)
    scoring.store_scores(reviews, args.model, args.output, args.keep or ["review_id"])


def _score_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and score landing files with a saved model."""
    keep_columns = args.keep or scoring.KEPT_FROM_FILES
    layout = _layout(args)
    scoring.score_files(
        spark, args.files, args.model, args.output, keep_columns, layout
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge review updates, retrain, and promote the new model if it outperforms the saved one."""
    reviews = spark.read.parquet(args.reviews)
    updates = spark.read.parquet(args.deliveries)
    result = retrain(reviews, updates, args.cleaned, args.model)
    print("promoted the new model" if result.promoted else "kept the model in use")


def _export_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a saved model as an MLlib PipelineModel with no dependency on this package."""
    export_model(spark, LinearModel.load(spark, args.model), args.output)


def _create_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a cleaned reviews table that supports upserts."""
    ReviewTable(spark, args.cleaned).create(spark.read.parquet(args.reviews))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a batch of new and edited reviews into a table built by create-table."""
    ReviewTable(spark, args.cleaned).merge(spark.read.parquet(args.deliveries))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a review table's merged batches into a new snapshot."""
    ReviewTable(spark, args.cleaned).compact()


def _run_streaming_job(
    job: Callable, spark: SparkSession, args: argparse.Namespace
) -> None:
    if "model" in args:
        job = partial(job, model=LinearModel.load(spark, args.model))
    if "schema" in args:
        job = partial(job, layout=_layout(args))
    stream_options = StreamOptions(
        args.checkpoint, args.files_per_batch, args.interval, args.state_partitions
    )
    job(spark, args.source, args.output, stream_options).awaitTermination()


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in analysis and show its result, optionally saving it."""
    result = discover_analyses()[args.name](spark, args.tables)
    if args.output:
        result = write_table(result, args.output)
    result.show(_MAX_DISPLAY_ROWS)


def _resolve_schema(args: argparse.Namespace) -> StructType:
    return StructType.fromDDL(args.schema) if args.schema else REVIEW_SCHEMA


def _layout(args: argparse.Namespace) -> LandingFormat:
    return LandingFormat(_resolve_schema(args), args.quoted)


def _config(args: argparse.Namespace) -> TrainingConfig:
    return TrainingConfig(
        FeatureSpec(num_buckets=args.buckets), parallelism=args.parallelism
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsift", description="Spark jobs for product reviews."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, arg_names: str, description: str = ""
    ) -> None:
        summary = (description or handler.__doc__).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    add_command(
        "run",
        _run,
        "root --stages --schema --quoted --fraction --buckets --parallelism",
    )
    add_command("infer-schema", _infer_schema, "files")
    add_command("profile", _profile, "files reports --schema --quoted")
    add_command("clean", _clean, "files cleaned --resume --schema --quoted --by-header")
    add_command(
        "clean-and-profile",
        _clean_and_profile,
        "files cleaned reports --schema --quoted",
    )
    add_command("import-tsv", _import_tsv, "files output quarantine --schema")
    add_command("import-json", _import_json, "files output quarantine --schema")
    add_command("validate", _validate, "reviews output quarantine")
    add_command("store-by-year", _store_by_year, "reviews cleaned")
    add_command("export-by-date", _export_by_date, "reviews output")
    add_command("features", _features, "cleaned features --fraction --buckets")
    add_command(
        "train",
        _train,
        "cleaned features model reports --fraction --buckets --parallelism",
    )
    add_command(
        "train-per-category",
        _train_per_category,
        "cleaned models reports --fraction --buckets",
    )
    add_command("report-reviews", _report_reviews, "cleaned reports")
    add_command("report-model", _report_model, "cleaned model reports --fraction")
    add_command("retrain", _retrain, "reviews deliveries cleaned model")
    add_command("score", _score, "reviews model output --keep")
    add_command(
        "score-files", _score_files, "files model output --keep --schema --quoted"
    )
    add_command("export-model", _export_model, "model output")
    add_command("create-table", _create_table, "reviews cleaned")
    add_command("merge", _merge, "deliveries cleaned")
    add_command("compact", _compact, "cleaned")
    for name, (job, arg_names) in _STREAMING_COMMANDS.items():
        arg_names += " --interval --files-per-batch --state-partitions"
        add_command(
            f"stream-{name}",
            partial(_run_streaming_job, job),
            arg_names,
            description=job.__doc__,
        )
    add_command("analyse", _analyse, "tables name --output")
    return parser
