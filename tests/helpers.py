"""Test helpers: locate a query's job function by name."""

from __future__ import annotations

import importlib
import pkgutil

import learnlytics.plans
import learnlytics.streaming


def find_runner(name: str):
    """The ``run_<name>`` function of the plans or streaming packages."""
    for package in (learnlytics.plans, learnlytics.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            runner = getattr(module, f"run_{name}", None)
            if runner is not None:
                return runner
    raise LookupError(name)
