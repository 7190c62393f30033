"""Command-line interface. Exits with code 1 if a job or check fails, so that a scheduler can detect the failure."""

import logging
from collections.abc import Sequence

from hearthlake.cli.arguments import build_parser
from hearthlake.runtime.scratch import scratch_space
from hearthlake.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hearthlake").setLevel(logging.INFO)
    spark = build_session()
    with scratch_space(spark):
        return 0 if options.command(spark, options) else 1
