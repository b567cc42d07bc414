"""Every query with a SQL statement of its result matches it (DuckDB over the same tables)."""

import pytest

from tessera import catalog
from tessera.plans import (checks_sql
                           )
from tests.compare import assert_same_rows, tables_dir


def test_gender_reconciliation_is_sorted(spark):
    folder = tables_dir("odd")
    assert_same_rows(catalog.gender_reconciliation(spark, folder),
                     checks_sql.GENDER_RECONCILIATION, folder, ordered=True)
