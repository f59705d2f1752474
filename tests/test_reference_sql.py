"""Every query with reference SQL returns the same rows as the SQL, on two samples.

The odd sample holds nulls, repeated messages, duplicate keys, undecodable
values and dotted capital letters, so it exercises the edge rules; the regular
sample checks ordinary volumes.
"""

from __future__ import annotations

import os

import pytest

from compare import compare
from threadlens.plans import batch
from threadlens.plans.oracle import oracle_queries

SQL = oracle_queries()


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, sample, name):
    data_dir = os.path.join(data_root, sample)
    job = getattr(batch, name)
    problem = compare(job(spark, data_dir), SQL[name], data_dir)
    assert problem is None, problem
