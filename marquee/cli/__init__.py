"""Run a single job. Any scheduler can call this and act on the exit code.

The exit code is 0 on success, 1 on failure, 2 for invalid arguments, and 3 if some work is still waiting for input
or for a service, in which case the same command should be retried later.
"""

import argparse
import logging
from collections.abc import Sequence

from marquee.cli import chart, dimensions, hourly, reports, streams
from marquee.cli.options import Status
from marquee.session import build_session
from marquee.store.scratch import remove_persistent_scratch

log = logging.getLogger(__name__)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (chart, dimensions, hourly, streams, reports):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command specified in ``argv`` and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marquee").setLevel(logging.INFO)
    try:
        return (
            args.job(build_session(f"marquee {args.command}", dict(args.conf)), args)
            or Status.DONE
        )
    except Exception:
        log.exception("%s failed", args.command)
        return Status.FAILED
    finally:
        remove_persistent_scratch()
