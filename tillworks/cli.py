"""Load, stream and analyse retail sales, and recommend products, on Spark."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.als_settings import AlsSettings
from tillworks.operators.ranking import LIST_LENGTH
from tillworks.plans.catalog import JOBS, describe_job
from tillworks.plans.end_to_end import Deployment
from tillworks.session import build_session
from tillworks.sources.tables import ConnectorTable
from tillworks.sources.topics import DEFAULT_BATCH_SIZE, KafkaTopic
from tillworks.streaming import sales_views, store
from tillworks.streaming.recommender import RecommenderRefresher

STORES = ("sales", "recommendations")

# Materialised views that can be maintained from the topic, each in its own directory.
VIEWS = {
    "validated_sales": store.ValidatingLoader,
    "distinct_sales": store.DeduplicatingLoader,
    "monthly_sales": sales_views.MonthlySales,
    "trending_products": sales_views.TrendingProducts,
    "customer_measures": sales_views.CustomerRFM,
    "invoice_deliveries": sales_views.InvoiceSessions,
    "recommender": RecommenderRefresher,
}

# Job-specific parameters, mapped to their type and help text.
JOB_PARAMETERS = {
    "output_dir": (
        str,
        "keep the job's tables and checkpoints here, and resume from them",
    ),
    "customer_id": (int, "the customer whose recommendations are wanted"),
    "batch_size": (int, "the most messages per micro-batch"),
    "delivery": (
        int,
        "the delivery's number; a number that was used before resumes that run",
    ),
    "list_length": (int, "the number of products on each customer's list"),
    "blocks": (
        int,
        "the parallelism of training; by default it follows the number of ratings",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    arguments.command(arguments)


def _list_jobs(arguments: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for name in JOBS:
        print(f"{name:{width}}  {describe_job(name)}")


def _run_job(arguments: argparse.Namespace) -> None:
    job_kwargs = {
        name: value for name, value in vars(arguments).items() if name in JOB_PARAMETERS
    }
    _output_result(
        JOBS[arguments.job](
            _get_or_create_session(arguments), arguments.data_dir, **job_kwargs
        ),
        arguments,
    )


def _load(arguments: argparse.Namespace) -> None:
    exports = dict(arguments.export)
    settings = AlsSettings(blocks=arguments.blocks)
    deployment = _build_deployment(arguments)
    _output_result(
        deployment.run(exports, arguments.delivery, settings, arguments.list_length),
        arguments,
    )


def _run_lookup(arguments: argparse.Namespace) -> None:
    deployment = _build_deployment(arguments)
    request_cols = F.posexplode(F.lit(arguments.customer)).alias(
        "request_id", "customer_text"
    )
    recommendations_df = deployment.look_up(
        deployment.spark.range(1).select(request_cols)
    )
    _output_result(recommendations_df.orderBy("request_id", "position"), arguments)


def _run_report(arguments: argparse.Namespace) -> None:
    report_df = _build_deployment(arguments).report(arguments.customer_id)
    _output_result(report_df.orderBy("section", "position"), arguments)


def _run_consumer(arguments: argparse.Namespace) -> None:
    deployment = _build_deployment(arguments)
    if arguments.view is None:
        deployment.consume(arguments.follow).awaitTermination()
        return
    view = VIEWS[arguments.view](
        deployment.spark, f"{arguments.folder}/views/{arguments.view}"
    )
    if arguments.follow:
        view.start(
            deployment.topic.subscribe(deployment.spark), continuous=True
        ).awaitTermination()
    else:
        _output_result(
            view.catch_up(deployment.topic.subscribe(deployment.spark)), arguments
        )


def _run_snapshot(arguments: argparse.Namespace) -> None:
    _build_deployment(arguments).snapshot(arguments.data_dir)


def _get_or_create_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        arguments.master, dict(arguments.conf)
    )


def _build_deployment(arguments: argparse.Namespace) -> Deployment:
    spark = _get_or_create_session(arguments)
    overrides = {}
    if arguments.checkpoint:
        overrides["checkpoint"] = arguments.checkpoint
    if arguments.kafka:
        options = dict(arguments.kafka_option)
        overrides["topic"] = KafkaTopic(
            arguments.kafka, arguments.topic, arguments.batch_size, options
        )
    for name in STORES:
        if source_format := getattr(arguments, f"{name}_format"):
            options = dict(getattr(arguments, f"{name}_option"))
            overrides[name] = ConnectorTable(
                spark, source_format, options, arguments.max_writers
            )
    return replace(
        Deployment.on_files(spark, arguments.folder, arguments.batch_size), **overrides
    )


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows, truncate=40)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str, **kwargs
) -> None:
    kwargs = {"metavar": "KEY=VALUE", "default": [], **kwargs}
    parser.add_argument(
        flag, type=_parse_key_value, action="append", help=help_text, **kwargs
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command, help_text: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    output_parser = _build_output_parser()
    deployment_parser = _build_deployment_parser()
    add_command("list", _list_jobs, "list the jobs and what they are for")
    _add_job_subparsers(
        add_command("job", _run_job, "run one job on a folder of tables"), output_parser
    )

    load_parser = add_command(
        "load",
        _load,
        "take CSV exports through every stage",
        deployment_parser,
        output_parser,
    )
    _add_key_value_option(
        load_parser,
        "--export",
        "an export's CSV files",
        metavar="NAME=PATH",
        required=True,
    )
    _add_job_parameters(load_parser, delivery=0, list_length=LIST_LENGTH, blocks=None)

    lookup_parser = add_command(
        "lookup",
        _run_lookup,
        "show customers' latest lists",
        deployment_parser,
        output_parser,
    )
    lookup_parser.add_argument("customer", nargs="+", help="a customer id")
    report_parser = add_command(
        "report",
        _run_report,
        "analyse the stores as they are now",
        deployment_parser,
        output_parser,
    )
    _add_job_parameters(report_parser, customer_id=None)

    consume_parser = add_command(
        "consume",
        _run_consumer,
        "stream the topic into the sales store",
        deployment_parser,
        output_parser,
    )
    consume_parser.add_argument(
        "--view", choices=VIEWS, help="keep this view up to date instead"
    )
    consume_parser.add_argument(
        "--follow", action="store_true", help="keep waiting for new messages"
    )

    snapshot_parser = add_command(
        "snapshot",
        _run_snapshot,
        "write the stores as tables for the jobs",
        deployment_parser,
    )
    snapshot_parser.add_argument("data_dir", help="a new folder for the tables")
    return parser


def _add_job_subparsers(
    parser: argparse.ArgumentParser, output_parser: argparse.ArgumentParser
) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), parents=[output_parser]
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        job_params = (
            name for name in inspect.signature(job).parameters if name in JOB_PARAMETERS
        )
        _add_job_parameters(subparser, **dict.fromkeys(job_params, argparse.SUPPRESS))


def _add_job_parameters(parser: argparse.ArgumentParser, **defaults: object) -> None:
    for name, default in defaults.items():
        arg_type, help_text = JOB_PARAMETERS[name]
        parser.add_argument(
            "--" + name.replace("_", "-"),
            type=arg_type,
            default=default,
            help=help_text,
        )


def _build_output_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    return parser


def _build_deployment_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "folder", help="where everything is kept that has no place of its own"
    )
    parser.add_argument(
        "--checkpoint", metavar="PATH", help="the checkpoint of the sales store"
    )
    _add_job_parameters(parser, batch_size=DEFAULT_BATCH_SIZE)
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="use a Kafka topic on these servers"
    )
    parser.add_argument("--topic", default="sales", help="the Kafka topic's name")
    _add_key_value_option(parser, "--kafka-option", "an option of the Kafka connector")
    for name in STORES:
        parser.add_argument(
            f"--{name}-format", help=f"a Spark data source that holds the {name}"
        )
        _add_key_value_option(
            parser, f"--{name}-option", "an option of that data source"
        )
    parser.add_argument(
        "--max-writers", type=int, help="the most tasks writing to such a source"
    )
    return parser
