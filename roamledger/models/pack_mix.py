"""Branch-and-bound search for the cheapest mix of packs for one purchase."""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

# Relative optimality gap: the search stops when no mix can beat the best one by more than this fraction.
TOLERANCE = 0.008

_MAX_CARDS = 1e17


class Pack(NamedTuple):
    size: float
    price: float
    position: int


class _Partial(NamedTuple):
    """A partial mix with its larger packs fixed: remaining GB and cards, cost so far, and (position, cards) lines."""

    gb: float
    cards: int
    cost: float
    lines: tuple[tuple[int, int], ...]

    def plus(self, pack: Pack, cards: int) -> "_Partial":
        lines = (*self.lines, (pack.position, cards)) if cards else self.lines
        return _Partial(
            self.gb - cards * pack.size,
            self.cards - cards,
            self.cost + cards * pack.price,
            lines,
        )


def find_cheapest_mix(
    sizes: Sequence[float], prices: Sequence[float], demand_gb: float, min_cards: float
) -> list[int] | None:
    """Return card counts per pack that provide over `demand_gb` and at least `min_cards` cards at near-minimum cost.

    A larger pack must cost more than a smaller one. The search branches on the largest pack first. The
    remaining cost is bounded by the LP relaxation (fractional cards). That bound is convex in the card
    count, so counts are tried outwards from its minimum until it rules out a saving. Return None only if
    every pack is so small that the card count would reach `_MAX_CARDS`.
    """
    packs = sorted(
        pack
        for pack in map(Pack, sizes, prices, range(len(sizes)))
        if demand_gb < pack.size * _MAX_CARDS
    )
    hulls = _lower_convex_hulls(packs)
    best, min_costs = None, {}

    def complete_mix(mix: _Partial) -> _Partial:
        cards = max(mix.cards, math.floor(max(mix.gb, 0) / packs[0].size))
        step = 1 + int(math.ulp(demand_gb) / packs[0].size)
        while _nominal_gb(mix.plus(packs[0], cards).lines, sizes) <= demand_gb:
            cards += step
        return mix.plus(packs[0], cards)

    def iter_branches(mix: _Partial, level: int) -> Iterator[_Partial]:
        pack, hull = packs[level], hulls[level - 1]
        rates = _shadow_prices(hull)

        def compute_lower_bound(cards: int) -> float:
            gb_left = mix.gb - cards * pack.size
            cards_left = mix.cards - cards
            return (
                mix.cost
                + cards * pack.price
                + max(
                    per_gb * gb_left + per_card * cards_left
                    for per_gb, per_card in rates
                )
            )

        max_cards = max(mix.cards, math.floor(max(mix.gb, 0) / pack.size) + 1)
        breakpoints = [
            mix.gb / pack.size,
            mix.cards,
            *((mix.gb - p.size * mix.cards) / (pack.size - p.size) for p in hull),
        ]
        candidates = {
            round_fn(min(max(x, 0), max_cards))
            for x in breakpoints
            for round_fn in (math.floor, math.ceil)
        }
        start = min(sorted({0, *candidates}), key=compute_lower_bound)
        for counts in (range(start, -1, -1), range(start + 1, max_cards + 1)):
            for cards in counts:
                if best and compute_lower_bound(cards) * (1 + TOLERANCE) >= best.cost:
                    break
                yield mix.plus(pack, cards)

    stack = (
        [iter([_Partial(demand_gb, math.ceil(min_cards), 0.0, ())])] if packs else []
    )
    while stack:
        mix, level = next(stack[-1], None), len(packs) - len(stack)
        if mix is None:
            stack.pop()
        elif level == 0:
            best = min(
                filter(None, [best, complete_mix(mix)]),
                key=lambda candidate: candidate.cost,
            )
        elif (
            mix.cost * (1 + 1e-12)
            < min_costs.get(state := (level, mix.gb, max(mix.cards, 0)), math.inf)
            or not best
        ):
            min_costs[state] = mix.cost
            stack.append(iter_branches(mix, level))
    return best and [
        dict(best.lines).get(position, 0) for position in range(len(sizes))
    ]


def _nominal_gb(lines: Sequence[tuple[int, int]], sizes: Sequence[float]) -> float:
    """Sum the GB in the original pack order, without compensated summation, to match the reported total."""
    total = 0.0
    for position, cards in sorted(lines):
        total += cards * sizes[position]
    return total


def _lower_convex_hulls(packs: Sequence[Pack]) -> list[list[Pack]]:
    """Return the lower convex hull of (size, price) for each prefix of `packs`, which must be sorted by size."""
    hull, hulls = [], []
    for pack in packs:
        while len(hull) > 1 and _slope(hull[-2], hull[-1]) >= _slope(hull[-1], pack):
            hull = hull[:-1]
        hull = [*hull, pack]
        hulls.append(hull)
    return hulls


def _shadow_prices(hull: Sequence[Pack]) -> list[tuple[float, float]]:
    """Return dual-feasible (per GB, per card) prices, at which no pack is valued above its cost."""
    edges = [(_slope(small, large), small) for small, large in pairwise(hull)]
    edge_prices = [(slope, small.price - slope * small.size) for slope, small in edges]
    corner_prices = [
        (0.0, 0.0),
        (0.0, hull[0].price),
        (min(pack.price / pack.size for pack in hull), 0.0),
    ]
    return corner_prices + [
        (per_gb, per_card) for per_gb, per_card in edge_prices if per_card > 0
    ]


def _slope(small: Pack, large: Pack) -> float:
    return (large.price - small.price) / (large.size - small.size)
