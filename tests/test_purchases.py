import math
import random
from functools import cache

import pytest

from roamledger.models.pack_mix import find_cheapest_mix


def make_pack(stock_id, product_id, **overrides):
    """Build a stock row that defaults to a local 100 GB pack in France at 1 USD per GB."""
    defaults = {
        "product_name": "Pack",
        "package_size": 100.0,
        "unit_cost_usd": 1.0,
        "is_local": 1,
        "pooling": 0,
    }
    return {
        "stock_id": stock_id,
        "product_id": product_id,
        "country_code": "FR",
        **defaults,
        **overrides,
    }


def make_purchase_plan(plan_id, **overrides):
    """Build a purchase plan that defaults to one local card, 80 GB of usage, a peak of 4 and a 25% margin."""
    lines = [
        {"product_id": "local", "cards": 1},
        {"product_id": "latest", "cards": 9},
        {"product_id": "local"},
        None,
    ]
    demand = {
        "assumed_usage_gb": 80.0,
        "assumed_peak": 4.0,
        "inflate_factor": 0.25,
        "spare_product_id": "local",
    }
    return {
        "plan_id": plan_id,
        "country_code": "FR",
        "plan_lines": lines,
        **demand,
        **overrides,
    }


def compute_min_cost(sizes, prices, need_gb, peak):
    @cache
    def solve(remaining_gb, remaining_cards):
        if remaining_gb < 0 and remaining_cards == 0:
            return 0
        return min(
            price + solve(max(remaining_gb - size, -1), max(remaining_cards - 1, 0))
            for size, price in zip(sizes, prices)
        )

    return solve(need_gb, peak)


def test_mix_cost_is_within_one_percent_of_optimum():
    rng = random.Random(8)
    for _ in range(600):
        sizes = sorted(rng.sample(range(1, 60), rng.randrange(1, 8)))
        prices = rng.choice(
            [
                sizes,
                sorted(size * rng.uniform(1, rng.choice([1.05, 3])) for size in sizes),
            ]
        )
        need_gb = rng.randrange(200)
        peak = rng.choice([0, 2, rng.randrange(25)])
        counts = find_cheapest_mix(sizes, prices, need_gb, peak)
        assert (
            sum(counts) >= peak
            and sum(count * size for count, size in zip(counts, sizes)) > need_gb
        )
        cost = sum(count * price for count, price in zip(counts, prices))
        assert cost <= 1.01 * compute_min_cost(sizes, prices, need_gb, peak)


@pytest.mark.parametrize(
    ("need_gb", "peak"), [(900, 3), (1e12, 0), (1e12, 3e10), (5, 1e12)]
)
def test_solver_handles_tied_unit_prices_and_large_demand(need_gb, peak):
    sizes = [10.0 * i for i in range(1, 40)]
    counts = find_cheapest_mix(sizes, sizes, need_gb, peak)
    purchased_gb = sum(count * size for count, size in zip(counts, sizes))
    assert sum(counts) >= peak and need_gb < purchased_gb <= 1.01 * max(
        need_gb + 10, 10 * peak
    )
