"""Check that each deterministic batch job matches its reference SQL run in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_same_rows, run_sql
from wardcast import plans


def find_job_sql(job_name: str) -> str | None:
    """Return the SQL constant named after the job from its sibling `_sql` module, or None if there is none."""
    module_name = f"{getattr(plans, job_name).__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in plans.__all__ if find_job_sql(name)])
def test_job_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        getattr(plans, name)(spark, data_dir), run_sql(find_job_sql(name), data_dir)
    )
