"""Command-line interface for scheduled jobs and manual operations."""

import logging
import sys
from collections.abc import Sequence

from meterlake.cli.options import Context, UsageError
from meterlake.cli.parser import build_parser
from meterlake.jobs.run import LoadsFailedError
from meterlake.jobs.setup import NotReadyError
from meterlake.jobs.validation import ValidationError
from meterlake.sources.jdbc import SourceUnreachableError
from meterlake.streaming.inbox import NoInboxError
from meterlake.warehouse.locks import LockTimeoutError
from meterlake.warehouse.table import UnknownFilesError

# These errors have self-explanatory messages, so they are printed without a traceback.
_EXPECTED_ERRORS = (
    LoadsFailedError,
    LockTimeoutError,
    NotReadyError,
    SourceUnreachableError,
    UnknownFilesError,
    ValidationError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 for a failed load or check, and 2 for a usage error."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    try:
        options.command(Context(options))
    except (UsageError, NoInboxError) as error:
        parser.error(str(error))
    except _EXPECTED_ERRORS as error:
        print(f"meterlake: {error}", file=sys.stderr)
        return 1
    return 0
