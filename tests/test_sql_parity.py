"""Every job with a DuckDB statement returns exactly its rows, on the small and the odd tables."""

from __future__ import annotations

import os

import pytest

from eventflow.plans import behavior, callbacks, lateness, log_ops, text, tuples
from tests.conftest import duck_rows, rows_of

MODULES = [behavior, callbacks, lateness, log_ops, text, tuples]
JOBS = sorted((m.__name__.rsplit(".", 1)[1], name[:-4].lower()) for m in MODULES
              for name in dir(m) if name.endswith("_SQL") and not name.startswith("_")
              and hasattr(m, name[:-4].lower()))
MODS = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,job", JOBS)
def test_job_matches_sql(spark, data_root, folder, module, job):
    data_dir = os.path.join(data_root, folder)
    mod = MODS[module]
    got = rows_of(getattr(mod, job)(spark, data_dir))
    want = duck_rows(data_dir, getattr(mod, job.upper() + "_SQL"))
    assert got == want
