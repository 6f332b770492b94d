"""The cost of packings beside the cheapest possible one."""

import random

import pytest

from stratus.llm.packing import best_fit, pack


def cost(bins, costs):
    return sum(costs[length] for length, _ in bins)


def cheapest(sizes, costs):
    """The least cost over all ways to deal the pieces into sequences."""
    def deal(place, sums):
        if place == len(sizes):
            return sum(min(c for n, c in costs.items() if n >= s) for s in sums)
        size, found = sizes[place], float("inf")
        for i, s in enumerate(sums):
            if s + size <= max(costs):
                found = min(found, deal(place + 1, [*sums[:i], s + size, *sums[i + 1:]]))
        return min(found, deal(place + 1, [*sums, size]))

    return deal(0, [])


@pytest.mark.parametrize("costs", [
    {4: 4.0, 8: 8.0, 16: 16.0}, {4: 4.0, 8: 10.0, 16: 30.0}, {4: 4.0, 8: 6.0, 16: 8.0}, {5: 5.0, 7: 6.0, 16: 20.0},
])
def test_cost_is_near_the_least(costs):
    picks, own, least = random.Random(1), 0.0, 0.0
    for _ in range(150):
        sizes = sorted((picks.randint(0, max(costs)) for _ in range(picks.randint(1, 7))), reverse=True)
        bins = pack(sizes, costs)
        assert sorted(p for _, places in bins for p in places) == list(range(len(sizes)))
        assert all(sum(sizes[p] for p in places) <= length for length, places in bins)
        own, least = own + cost(bins, costs), least + cheapest(sizes, costs)
        assert cost(bins, costs) >= cheapest(sizes, costs) - 1e-9
    assert own <= 1.05 * least


def test_mixed_openings_beat_a_single_one():
    """Pieces that fill short sequences alone beside pieces that only fill long ones."""
    costs = {1000: 1000.0, 1500: 1700.0, 4000: 4100.0}
    picks = random.Random(2)
    sizes = sorted([picks.choice((990, 1000, 1490, 650, 340, 2600, 1390)) for _ in range(3000)], reverse=True)
    mixed = cost(best_fit(sizes, costs), costs)
    assert mixed < min(cost(best_fit(sizes, costs, opened), costs) for opened in costs)
