"""Run a job from the command line and print the first rows of its result.

Each job function is exposed as a subcommand: required parameters become positional arguments and
the rest become options. Under ``spark-submit``, the submit options set the master and resources.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from gapfit.plans import backtests, imputation, restaurants, scoring, training
from gapfit.session import session_builder
from gapfit.sources.workspace import store

JOBS = (
    training.prepare_train_evaluate,
    training.train_evaluate_prepared,
    backtests.complete_case_backtest,
    backtests.export_residuals,
    backtests.profiled_backtest,
    restaurants.compare_revenue_models,
    imputation.sampled_tree_training,
    imputation.sampled_tree_imputation,
    imputation.fill_category,
    scoring.train_model,
    scoring.refresh_scores,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the chosen job and show or save its result."""
    parser = argparse.ArgumentParser(prog="gapfit", description=__doc__.splitlines()[0])
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=summary, description=description
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result as Parquet"
        )
        subparser.set_defaults(job=job)

    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("save")
    result_df = job(session_builder(f"gapfit {job.__name__}").getOrCreate(), **args)
    (store(result_df, output_path) if output_path else result_df).show(
        30, truncate=False
    )


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        default = parameter.default
        option = f"--{_to_kebab_case(parameter.name)}"
        if default is parameter.empty:
            parser.add_argument(parameter.name, type=parameter.annotation)
        elif default is False:
            parser.add_argument(option, action="store_true")
        elif default is None:
            parser.add_argument(option)
        else:
            kwargs = (
                {"nargs": "*"}
                if isinstance(default, tuple)
                else {"type": type(default)}
            )
            parser.add_argument(
                option, default=default, help="default: %(default)s", **kwargs
            )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
