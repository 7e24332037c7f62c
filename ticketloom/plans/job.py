"""What all jobs share: they return a few named figures, and those figures are logged."""

import functools
import logging
import time
from collections.abc import Callable
from typing import ParamSpec

Metrics = dict[str, int | float | None]
_Arguments = ParamSpec("_Arguments")

logger = logging.getLogger("ticketloom")


def job(run: Callable[_Arguments, Metrics]) -> Callable[_Arguments, Metrics]:
    """Mark a function as a job for the command line, and log its name, duration and figures when it ends."""

    @functools.wraps(run)
    def logged(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> Metrics:
        started = time.monotonic()
        figures = run(*args, **kwargs)
        logger.info(
            "%s took %.1f s: %s", run.__name__, time.monotonic() - started, figures
        )
        return figures

    logged.is_job = True
    return logged
