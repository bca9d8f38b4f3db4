"""Every query with expected-result SQL returns exactly the rows the SQL states, on the sf0.01 sample and on the
sample of odd rows (nulls, repeated rows, repeated keys)."""

import pytest

from shelfscope.plans import jobs
from tests import statements
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

# Queries whose job lives outside the library's job module are checked elsewhere.
NAMES = [n for n in statements.names() if hasattr(jobs, n)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root):
    import os
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_matches_stated_sql(spark, sample, name):
    path, con = sample
    names, expected = rows_of_duck(con, statements.sql(name))
    df = getattr(jobs, name)(spark, path)
    assert sorted(c for c in df.columns if (name, c) != ("insert_new_products", "id")) == sorted(names)  # ids are open
    got = rows_of_spark(df, names)
    missing, extra = diff(expected, got)
    assert not missing and not extra, f"{name}: {len(expected)} expected, {len(got)} got; missing {missing}; extra {extra}"
