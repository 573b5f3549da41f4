"""Check results that may vary within bounds against exact values computed in plain Python."""

import math
import random
from collections import Counter

from starmart.plans.reports import distributions, queries
from starmart.schema import FACT_TABLE
from tests.rows import make_dataframe, values


def test_audit_sample_has_exact_size_per_stratum_and_depends_only_on_seed(spark):
    stratum_sizes = {1: 6_000, 2: 101, 3: 100, 999: 1, None: 250}
    facts = [
        {"invoice_id": f"{branch}-{i}", "branch_id": branch, "total": i}
        for branch, size in stratum_sizes.items()
        for i in range(size)
    ]

    def collect_sample(rows: list[dict], seed: int) -> set:
        return set(
            distributions.sample_for_audit(
                make_dataframe(spark, FACT_TABLE, rows), seed=seed
            ).collect()
        )

    sample = collect_sample(facts, seed=0)
    expected = {
        (branch, size, math.ceil(size / 100)): math.ceil(size / 100)
        for branch, size in stratum_sizes.items()
    }
    assert (
        Counter((row.branch_id, row.stratum_size, row.sample_size) for row in sample)
        == expected
    )
    assert all(row.invoice_id == f"{row.branch_id}-{row.total:.0f}" for row in sample)
    assert 18 <= sum(row.total < 3_000 for row in sample if row.branch_id == 1) <= 42
    assert collect_sample(random.Random(6).sample(facts, len(facts)), seed=0) == sample
    assert collect_sample(facts, seed=1) != sample
