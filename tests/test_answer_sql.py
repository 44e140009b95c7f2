"""Every job with answer SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import importlib
import os

import pytest

from encore.plans import answer_sql, answer_sql_names
from tests.oracle import assert_same

JOB_MODULES = [
    "encore.plans.staging",
    "encore.plans.questions",
    "encore.plans.charts",
    "encore.plans.findings",
    "encore.plans.measures",
    "encore.plans.engagement",
    "encore.plans.lifecycle",
    "encore.plans.sessions",
    "encore.plans.quality",
    "encore.plans.drops",
    "encore.plans.models",
    "encore.plans.storage",
    "encore.plans.streaming",
    "encore.plans.learning",
    "encore.plans.approximate",
]


def find_job(name):
    for mod_name in JOB_MODULES:
        try:
            mod = importlib.import_module(mod_name)
        except ModuleNotFoundError:
            continue
        job = getattr(mod, name, None)
        if job is not None and getattr(job, "__module__", None) == mod.__name__:
            return job
    raise LookupError(name)


@pytest.mark.parametrize("name", answer_sql_names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_answer_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    job = find_job(name)
    assert_same(job(spark, folder), folder, answer_sql(name))
