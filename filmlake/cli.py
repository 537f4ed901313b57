"""The command line: run a job over a folder of source tables, or question a published store."""

from __future__ import annotations

import argparse
import inspect
import os
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.plans.answers import CATALOG_FUNCS, call_catalog
from filmlake.search.sql_functions import SEARCHED_TABLES, register_searches
from filmlake.search.text import FILTERS
from filmlake.session import build_session, build_local_session
from filmlake.sources.store import Store

_PACKAGES = (
    "catalog",
    "search",
    "activity",
    "plans",
    "commerce",
    "request_log",
    "streaming",
    "network",
    "models",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's ``queries`` module, by name."""
    modules = [import_module(f"filmlake.{package}.queries") for package in _PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def ask(
    spark: SparkSession,
    store_dir: str,
    func: str,
    words: Sequence[str],
    **filters: str | None,
) -> DataFrame:
    """Put one question to a published catalogue: a search text, a title id, keywords or filters."""
    text = F.lit(" ".join(words))
    arguments = {
        "search_text": text,
        "tconst": text,
        "keywords": F.lit(list(words)).cast("array<string>"),
        "filters": F.struct(
            *(F.lit(filters.get(name)).cast("string").alias(name) for name in FILTERS)
        ),
    }
    argument = CATALOG_FUNCS[func].argument
    question = spark.range(1).select(
        F.col("id").alias("answer_id"), arguments[argument].alias(argument)
    )
    answer = call_catalog(Store(spark, store_dir).snapshot(), func, question)
    return answer.orderBy("place").drop("answer_id", argument)


def sql(spark: SparkSession, store_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL query over the tables of a store. On a built catalogue it can call the searches too."""
    stored = Store(spark, store_dir).snapshot()
    for table in stored:
        stored.read(table).createOrReplaceTempView(table)
    if all(table in stored for table in SEARCHED_TABLES):
        register_searches({table: stored.read(table) for table in SEARCHED_TABLES})
    return spark.sql(statement)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the command, and write or show its result. Unless ``spark-submit`` started it, it runs locally."""
    options = vars(_build_parser().parse_args(arguments))
    command = options.pop("command")
    output = options.pop("output")
    if spark is None:
        spark = (
            build_session()
            if "PYSPARK_GATEWAY_PORT" in os.environ
            else build_local_session()
        )
    result = command(spark, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(100, truncate=50)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="filmlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        function: Callable[..., DataFrame], folder: str, meaning: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            function.__name__, help=function.__doc__, description=function.__doc__
        )
        command.set_defaults(command=function)
        command.add_argument(folder, help=meaning)
        command.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, show the first rows",
        )
        return command

    question = add(ask, "store_dir", "folder of a built catalogue")
    question.add_argument("func", choices=CATALOG_FUNCS)
    question.add_argument("words", nargs="*")
    for name in FILTERS:
        question.add_argument(f"--{name}", help="filter of a structured search")
    add(sql, "store_dir", "folder of the store").add_argument("statement")
    for job in discover_jobs().values():
        command = add(job, "data_dir", "folder of the source tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    if parameter.name == "store_dir":
        return {
            "help": "folder of the tables that the job maintains; without it, a new one in scratch space"
        }
    if parameter.name.endswith("_ids"):
        return {"type": int, "nargs": "+", "help": "default: all"}
    kind = {"nargs": "+"} if isinstance(default, tuple) else {"type": type(default)}
    return {"default": default, "help": "default: %(default)s", **kind}
