"""Support for comparing jobs with their reference SQL queries."""

import inspect
from collections.abc import Callable
from functools import partial

from starprep.plans import (
    features,
    staging,
    star,
    steps,
)


def pin_as_of_year(job: Callable) -> Callable:
    """Bind ``as_of_year`` to 2025, if the job accepts it, so ages match the reference SQL."""
    accepts_year = "as_of_year" in inspect.signature(job).parameters
    return partial(job, as_of_year=2025) if accepts_year else job
