"""Every analysis with a DuckDB statement gives the same rows as that statement."""

from __future__ import annotations

import pytest

from tests.oracle import compare, statements

CASES = sorted(statements().items())


@pytest.mark.parametrize("folder", ["medium", "odd"])
@pytest.mark.parametrize(("name", "case"), CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, request, folder, name, case):
    fn, sql = case
    root = request.getfixturevalue(folder)
    compare(fn(spark, root), sql, root)
