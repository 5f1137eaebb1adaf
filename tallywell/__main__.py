"""CLI entry point: run ``python -m tallywell INPUTS OUTPUT [--stage NAME ...]`` or pass this file to spark-submit."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallywell.learning.families import FAMILIES
from tallywell.learning.tuning import TRIALS
from tallywell.plans.stages import STAGES, Flow
from tallywell.session import configure_session
from tallywell.sources.outputs import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "tallywell", description="Go from delivered questionnaires to scored requests."
    )
    parser.add_argument(
        "inputs",
        help="folder with the Parquet tables response_batches, score_requests and areas",
    )
    parser.add_argument(
        "output", help="folder for all results; run again with the same one to continue"
    )
    parser.add_argument(
        "--stage", nargs="+", choices=STAGES, help="stages to run (default: all)"
    )
    parser.add_argument(
        "--again",
        action="store_true",
        help="run them even if they have finished, as for new data",
    )
    parser.add_argument(
        "--families",
        nargs="+",
        choices=FAMILIES,
        default=Flow.families,
        help="families to compare",
    )
    parser.add_argument(
        "--final-family",
        choices=FAMILIES,
        help="family to train (default: the best compared one)",
    )
    parser.add_argument("--trials", type=int, default=TRIALS, help="trials per search")
    parser.add_argument(
        "--json-files",
        help="folder of delivered JSON files, in place of response_batches",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallywell").setLevel(logging.INFO)
    workspace = Workspace(
        configure_session(SparkSession.builder.appName("tallywell").getOrCreate()),
        args.output,
    )
    flow = Flow(
        args.inputs,
        workspace,
        args.families,
        args.final_family,
        args.trials,
        args.json_files,
    )
    flow.run(args.stage, args.again).show()


if __name__ == "__main__":
    main()
