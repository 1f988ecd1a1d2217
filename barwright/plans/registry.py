"""Registry of built-in jobs, keyed by name."""

from __future__ import annotations

import inspect

from barwright.plans import (
    bars,
    cleaning,
    feed_quality,
    market,
    modelling,
    quoted,
    stored_bars,
    symbols,
)

_JOB_MODULES = (
    bars,
    cleaning,
    feed_quality,
    market,
    modelling,
    quoted,
    stored_bars,
    symbols,
)

JOBS = {
    name: job
    for module in _JOB_MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
