"""Test the per-window assignment solver against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockhop import Terms
from dockhop.solver import relaxation, search
from dockhop.solver.greedy import Tours, greedy_assign
from dockhop.solver.search import _build_load_options, optimise
from tests import brute_force


def make_indexed_tours(tours: list[tuple], targets: dict) -> Tours:
    columns = ("trip_id", "surplus_id", "deficit_id", "detour", "surplus", "deficit")
    records = [(*tour, targets[tour[1]], targets[tour[2]]) for tour in tours]
    return Tours.from_arrow(pa.table(list(zip(*records)), names=columns))


@st.composite
def problems(draw):
    keys = st.tuples(st.integers(0, 6), st.integers(0, 2), st.integers(3, 5))
    detours = st.sampled_from([0.0, -1e-16, 1 / 3, 0.5]) | st.floats(0, 1.5)
    tours = [
        (*key, draw(detours)) for key in draw(st.lists(keys, min_size=1, unique=True))
    ]
    targets = {station: draw(st.integers(1, 9)) for station in range(6)}
    amounts = st.sampled_from([0.0, 0.5, 2.0, 6.0])
    terms = Terms(draw(amounts), draw(st.integers(1, 5)), draw(amounts))
    return tours[:14], targets, terms, draw(st.sampled_from([1, terms.capacity]))


def generate_large_problem(seed: int, copies: int = 1):
    rng = np.random.default_rng(seed)
    keys = {
        tuple(key) for key in rng.integers([0, 0, 20], [60 // copies, 20, 40], (600, 3))
    }
    base_tours = [(*key, rng.random()) for key in sorted(keys)]
    tours = [
        (trip * copies + n, *rest) for trip, *rest in base_tours for n in range(copies)
    ]
    return tours, {station: int(rng.integers(1, 14)) for station in range(40)}


@settings(max_examples=400, deadline=None, derandomize=True)
@given(problems())
def test_zero_gap_finds_optimum(problem):
    tours, targets, terms, min_load = problem
    bikes, bound = optimise(
        make_indexed_tours(tours, targets), terms, min_load, max_gap=0
    )
    optimum = pytest.approx(
        brute_force.compute_optimal_gain(*problem), rel=1e-6, abs=1e-9
    )
    assert (
        brute_force.validate_and_score_plan(tours, bikes, targets, terms, min_load)
        == optimum
    )
    assert bound == optimum


@settings(max_examples=200, deadline=None, derandomize=True)
@given(problems(), st.sampled_from([0.02, 0.05, 0.3]))
def test_upper_bound_is_valid_and_gain_is_within_gap(problem, max_gap):
    tours, targets, terms, min_load = problem
    bikes, bound = optimise(
        make_indexed_tours(tours, targets), terms, min_load, max_gap
    )
    gain = brute_force.validate_and_score_plan(tours, bikes, targets, terms, min_load)
    assert bound >= brute_force.compute_optimal_gain(*problem) - 1e-9
    assert gain >= (1 - max_gap) * bound - 1e-9


@settings(max_examples=200, deadline=None, derandomize=True)
@given(problems())
def test_greedy_assigns_tours_in_input_order(problem):
    tours, targets, terms, min_load = problem
    assert greedy_assign(
        make_indexed_tours(tours, targets), terms, min_load
    ).tolist() == brute_force.compute_greedy_loads(*problem)


@pytest.mark.parametrize("least_load", [1, 4])
@pytest.mark.parametrize(
    "tours, optimum",
    [
        pytest.param(
            [(1, 1, 3, 0.1), (1, 2, 4, 0.2), (2, 1, 3, 0.3)], 13, id="greed loses"
        ),
        pytest.param(
            [(1, 1, 3, 0.0), (1, 2, 4, 0.0), (2, 1, 4, 0.0), (2, 2, 3, 0.0)],
            8,
            id="halves win",
        ),
    ],
)
def test_finds_optimum_where_greedy_or_lp_relaxation_fails(tours, optimum, least_load):
    targets = dict.fromkeys(range(1, 5), 4)
    bikes, bound = optimise(
        make_indexed_tours(tours, targets), Terms(), least_load, max_gap=0.02
    )
    gain = brute_force.validate_and_score_plan(
        tours, bikes, targets, Terms(), least_load
    )
    assert gain == pytest.approx(optimum)
    assert optimum <= bound + 1e-9 <= optimum / 0.98


@pytest.mark.parametrize("copies", [1, 6])
@pytest.mark.parametrize("least_load, max_gap", [(4, 0.005), (1, 0.05)])
@pytest.mark.parametrize("seed", range(3))
def test_large_windows_are_solved_within_gap(seed, least_load, max_gap, copies):
    tours, targets = generate_large_problem(seed, copies)
    bikes, bound = optimise(
        make_indexed_tours(tours, targets), Terms(), least_load, max_gap
    )
    gain = brute_force.validate_and_score_plan(
        tours, bikes, targets, Terms(), least_load
    )
    assert (1 - max_gap) * bound <= gain <= bound + 1e-9


@pytest.mark.parametrize("least_load", [1, 4])
def test_lp_relaxation_satisfies_strong_duality(least_load):
    """The primal and dual solutions are both feasible and have the same objective value."""
    options = _build_load_options(
        make_indexed_tours(*generate_large_problem(1)), Terms(), least_load
    )
    lp = options.relaxation
    assert lp.solve(floor=0)
    matrix = np.zeros((len(lp.limits), len(lp.banned)))
    np.add.at(matrix, (lp.resource, np.arange(matrix.shape[1])), lp.use)
    gain = np.append(options.gain, np.zeros(len(lp.limits)))
    duals = np.zeros(len(lp.limits))
    duals[lp.watched] = gain[lp.basis] @ lp.inverse
    primal = lp.shares()
    assert (primal >= 0).all()
    assert (matrix[:, : len(primal)] @ primal <= lp.limits + 1e-4).all()
    assert (duals @ matrix >= gain - 1e-4).all()
    assert [duals @ lp.limits, primal @ options.gain] == pytest.approx([lp.bound] * 2)


def make_fractional_problem(copies: int, link_detour: float | None):
    """Build copies of four mutually exclusive tours, optionally chained by linking tours.

    Only one tour per copy can be selected, but the LP relaxation can take all four at 0.5.
    """
    conflicting_keys = [(0, 0, 2), (0, 1, 3), (1, 0, 3), (1, 1, 2)]
    tours = [
        (3 * n + t, 4 * n + s, 4 * n + d, 0.1)
        for n in range(copies)
        for t, s, d in conflicting_keys
    ]
    if link_detour is not None:
        tours += [
            (3 * n + 2, 4 * n + 1, 4 * n + 6, link_detour) for n in range(copies - 1)
        ]
    return tours, dict.fromkeys(range(4 * copies), 4)


@pytest.mark.parametrize("least_load, max_gap", [(4, 0.02), (1, 0.05)])
@pytest.mark.parametrize(
    "copies, link_detour", [(16, None), (200, None), (40, 1.3), (40, 0.7)]
)
def test_disjoint_and_chained_fractional_components_are_solved_within_gap(
    copies, link_detour, least_load, max_gap
):
    tours, targets = make_fractional_problem(copies, link_detour)
    bikes, bound = optimise(
        make_indexed_tours(tours, targets), Terms(), least_load, max_gap
    )
    gain = brute_force.validate_and_score_plan(
        tours, bikes, targets, Terms(), least_load
    )
    optimum = 7.4 * copies + (
        (8 - 6 * link_detour) * (copies - 1) if link_detour else 0
    )
    assert (1 - max_gap) * bound <= gain and bound >= optimum - 1e-9


@settings(max_examples=300, deadline=None, derandomize=True)
@given(problems())
def test_cuts_on_fractional_components_preserve_optimum(problem):
    tours, targets, terms, min_load = problem
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(search, "NODES_BEFORE_CAPPING", 0)
        patch.setattr(search, "KNOT_TOURS", 4)
        bikes, bound = optimise(
            make_indexed_tours(tours, targets), terms, min_load, max_gap=0
        )
    optimum = pytest.approx(
        brute_force.compute_optimal_gain(*problem), rel=1e-6, abs=1e-9
    )
    assert [
        brute_force.validate_and_score_plan(tours, bikes, targets, terms, min_load),
        bound,
    ] == [optimum] * 2


def test_raises_when_lp_relaxation_does_not_converge(monkeypatch):
    monkeypatch.setattr(relaxation, "STEPS_PER_RESOURCE", 0)
    with pytest.raises(ArithmeticError, match="did not settle"):
        optimise(
            make_indexed_tours(*generate_large_problem(0)), Terms(), 1, max_gap=0.05
        )
