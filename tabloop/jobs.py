"""Named jobs for the command line: ``python -m tabloop.cli run <name> --data DIR``.

Every public function of the domain modules that takes a session and the folder of input tables and returns a DataFrame
is a job under its own name. The streaming jobs are started with ``tabloop.streaming`` instead.
"""

from __future__ import annotations

from inspect import isfunction, signature
from types import ModuleType

from tabloop.plans import (backtest, borrowers, classifiers, comment_models, crash, crash_models, films, flats, heart, heart_models, marketing, patient_screening, propensity,
                           regression_models, steel, taxi, text, vectors, wells)


def jobs_of(module: ModuleType) -> dict:
    own = {name: found for name, found in vars(module).items() if isfunction(found) and found.__module__ == module.__name__ and not name.startswith("_")}
    return {name: found for name, found in own.items()
            if [*signature(found).parameters][:2] == ["spark", "data_dir"] and signature(found).return_annotation == "DataFrame"}


JOBS = {name: job for module in (backtest, borrowers, classifiers, comment_models, crash, crash_models, films, flats, heart, heart_models, marketing, patient_screening, propensity,
                                 regression_models, steel, taxi, text, vectors, wells) for name, job in jobs_of(module).items()}
