"""Test pair generation against brute-force results, with tiles much smaller than the groups."""

import random
from itertools import combinations

import pytest
from lendflow.operators.similar_sets import find_similar_sets
from tests.support import brute_force
from tests.support.tables import assert_same_rows, create_df

pytestmark = pytest.mark.usefixtures("large_data_plans")

_rng = random.Random(0)
RECORDS = [
    (i, _rng.choice([0, 0, 0, None, i + 1, 500]), _rng.choice([None, *range(60)]))
    for i in range(120)
]
EXPECTED_SHARED_KEY_PAIRS = [
    (a[0], b[0])
    for a, b in combinations(RECORDS, 2)
    if any(x is not None and x == y for x, y in zip(a[1:], b[1:]))
]
NAMES = sorted(
    {(block, "".join(_rng.choices("ABCD", k=6))) for block in "x" * 200 + "yyyyyyz"}
    | {("x", ""), ("x", "A" * 70), ("x", "A" * 71)}
)
EXPECTED_SIMILAR_PAIRS = {
    (a, b)
    for a, b in combinations(NAMES, 2)
    if a[0] == b[0] and brute_force.jaro_winkler(a[1], b[1]) > 0.85
}


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(1)
    letters = "abcdefghijkl"
    sets = [{"common", *rng.sample(letters, rng.randint(1, 9))} for _ in range(80)]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if len(a & b) / len(a | b) >= threshold
    ]
    sets_df = create_df(
        spark, "set_id int, items array<string>", enumerate(map(sorted, sets))
    )
    assert_same_rows(find_similar_sets(sets_df, threshold), expected)
