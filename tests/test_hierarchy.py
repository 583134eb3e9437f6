import random
from collections import Counter

import pytest

from tablewright.jobs.reports.staffing import management_chains
from tests.support import to_multiset, employee


def expected_hierarchy(managers):
    chain_results, descendant_counts = {}, Counter()
    for employee_id in managers:
        chain = [employee_id]
        while managers[chain[-1]] in managers and managers[chain[-1]] not in chain:
            chain.append(managers[chain[-1]])
        descendant_counts.update(chain[1:])
        next_manager_id = managers[chain[-1]]
        if next_manager_id in managers:
            chain_results[employee_id] = ("loop", None, None)
        else:
            chain_results[employee_id] = (
                "top" if next_manager_id is None else "broken",
                chain[-1],
                len(chain) - 1,
            )
    return [
        (employee_id, *result, descendant_counts[employee_id])
        for employee_id, result in chain_results.items()
    ]


def tangle():
    rng = random.Random(8)
    managers = {
        employee_id: rng.choice([None, 999, employee_id, *range(60)])
        for employee_id in range(60)
    }
    return managers | {100 + offset: 99 + offset for offset in range(40)} | {99: None}


def loops():
    """Build cycles of several lengths (some divide the pointer-jumping distance), each with a tail of lower IDs."""
    managers = {}
    for length in (1, 2, 4, 7, 32):
        managers |= {
            100 * length + offset: 100 * length + (offset + 1) % length
            for offset in range(length)
        }
        managers |= {
            -100 * length - offset: -100 * length - offset + 1 for offset in (1, 2)
        } | {-100 * length: 100 * length}
    return managers


@pytest.mark.parametrize("managers", [tangle(), loops()], ids=["tangle", "loops"])
def test_management_chains_match_brute_force_traversal(spark, deliver, managers):
    input_dir = deliver(
        employees=[
            employee(employee_id, manager_id=manager_id)
            for employee_id, manager_id in managers.items()
        ]
    )
    assert to_multiset(management_chains(spark, input_dir)) == to_multiset(
        expected_hierarchy(managers)
    )
