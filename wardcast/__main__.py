"""Run a job from the command line: ``python -m wardcast JOB DATA_DIR``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from wardcast import plans, streaming
from wardcast.plans.learners import FAMILIES, Family
from wardcast.session import get_session

DESCRIPTION = "Length-of-stay jobs on hospital admissions."
JOBS = [
    getattr(package, name) for package in (plans, streaming) for name in package.__all__
]


def _family(name: str) -> Family:
    families_by_name = {family.name: family for family in FAMILIES}
    if name not in families_by_name:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(families_by_name)}")
    return families_by_name[name]


def _renames(pairs: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs.split(","))


# Maps each supported job parameter to its CLI flag and argparse settings.
_OPTIONS = {
    "output_dir": ("--output", {"help": "folder for the job's tables"}),
    "interval": (
        "--interval",
        {"help": "keep running, with a micro-batch this often: '5 minutes'"},
    ),
    "family": (
        "--family",
        {"type": _family, "help": "the learner: logistic, boosted or forest"},
    ),
    "families": (
        "--families",
        {"type": _family, "nargs": "+", "help": "some of logistic, boosted and forest"},
    ),
    "rename": (
        "--rename",
        {
            "type": _renames,
            "help": "your column names and the study's: paid=admission_deposit,...",
        },
    ),
}


def build_parser(
    jobs: Sequence[Callable] = JOBS, about: str = DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardcast", description=about)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="folder with the input tables or CSV files"
        )
        for parameter in inspect.signature(job).parameters:
            if parameter in _OPTIONS:
                flag, kwargs = _OPTIONS[parameter]
                subparser.add_argument(
                    flag, dest=parameter, default=argparse.SUPPRESS, **kwargs
                )
        subparser.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows to print if the result is not saved",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Callable] = JOBS,
    about: str = DESCRIPTION,
) -> None:
    args = build_parser(jobs, about).parse_args(argv)
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    result_df = args.job(
        get_session(f"wardcast {args.job.__name__}"), args.source, **options
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=40)


if __name__ == "__main__":
    main()
