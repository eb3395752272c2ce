"""LP relaxation of the assignment problem, which gives an upper bound on every integer plan."""

import copy

import numpy as np

TOLERANCE = 1e-7
STEPS_BETWEEN_CHECKS = 16
STEPS_PER_RESOURCE = 500


class LPRelaxation:
    """The assignment problem with fractional options, solved by the dual simplex method.

    Option ``j`` earns ``gain[j]`` and consumes ``use[:, j]`` of the resources ``resource[:, j]``.
    Every pivot tightens ``bound`` while keeping it valid, so solving can stop early at a cutoff,
    and re-solving after fixing an option to 0 or 1 needs only a few more pivots. A resource
    constraint is added to the active set (``watched``) only once it is violated, so the basis
    scales with the size of the plan, not the number of trips.

    ``regret`` holds the reduced costs, i.e. the cost of forcing each option into the plan. It is
    infinite for options that are already basic or fixed to 0 (``banned``).
    """

    def __init__(self, gain, resource, usage, limits, start):
        """Build the initial basis, allocating each resource in row ``start`` to its best option."""
        self.options = len(gain)
        slack_usage = np.zeros((len(usage), len(limits)))
        slack_usage[0] = 1
        self.resource = np.hstack(
            [resource, np.tile(np.arange(len(limits)), (len(usage), 1))]
        )
        self.use = np.hstack([usage, slack_usage])
        self.limits = limits.astype(float)
        self.banned = np.zeros(self.options + len(limits), dtype=bool)
        self.taken = []

        # Duplicate trips tie exactly, so perturb each gain slightly upwards to prevent cycling.
        gain = gain * (1 + TOLERANCE * np.random.default_rng(0).random(self.options))
        unit_gain = gain / usage[start]
        order = np.argsort(-unit_gain, kind="stable")
        self.watched, first_idx = np.unique(resource[start, order], return_index=True)
        self.basis = order[first_idx]
        self.inverse = np.diag(1 / usage[start, self.basis])
        self.level = self.inverse @ self.limits[self.watched]
        duals = np.zeros(len(limits))
        duals[self.watched] = unit_gain[self.basis]
        self.bound = float(duals @ self.limits)
        self.regret = self._cost_at(duals)
        self.regret[: self.options] -= gain
        self.regret[self.basis] = np.inf

    def restricted(self, decisions):
        """Return a copy with each ``(option, is_selected)`` branching decision applied."""
        child = copy.copy(self)
        for name in (
            "limits",
            "banned",
            "taken",
            "basis",
            "inverse",
            "level",
            "regret",
        ):
            setattr(child, name, getattr(self, name).copy())
        for option, is_selected in decisions:
            (child.take if is_selected else child.ban)(option)
        return child

    def ban(self, options):
        """Fix options to 0, excluding them from the plan."""
        self.banned[options] = True
        self.regret[options] = np.inf

    def take(self, option):
        """Fix an option to 1, and fix to 0 all options that exceed the remaining capacity."""
        if option not in self.basis:
            self.bound -= self.regret[option]
        self.level -= self._direction(option)
        self.limits[self.resource[:, option]] -= self.use[:, option]
        self.taken.append(option)
        exceeds_limits = (self.use > self.limits.take(self.resource) + TOLERANCE).any(
            axis=0
        )
        self.ban(exceeds_limits[: self.options].nonzero()[0])

    def shares(self):
        """Return the fractional value of each option in the current solution."""
        shares = np.zeros(len(self.banned))
        shares[self.basis] = self.level
        shares[self.taken] = 1
        return shares[: self.options].round(6)

    def solve(self, floor):
        """Pivot to optimality and return True, or return False once ``bound`` drops to ``floor``.

        Raises ``ArithmeticError`` at the iteration limit. The limit is far above what any problem
        needs, so reaching it means that floating-point error has caused cycling.
        """
        for iteration in range(1, STEPS_PER_RESOURCE * (len(self.limits) + 20)):
            if self.bound <= floor:
                return False
            violation = np.where(
                self.banned[self.basis], np.abs(self.level), -self.level
            )
            infeasible = (violation > TOLERANCE).nonzero()[0]
            if len(infeasible):
                rows = self.inverse[infeasible]
                self._pivot(
                    infeasible[
                        (
                            violation[infeasible] ** 2
                            / np.einsum("ij,ij->i", rows, rows)
                        ).argmax()
                    ]
                )
                if iteration % STEPS_BETWEEN_CHECKS == 0:
                    self._watch_overdrawn()
            elif not self._watch_overdrawn():
                return True
        raise ArithmeticError("the fractional plan of a window did not settle")

    def _cost_at(self, duals):
        return np.einsum("kj,kj->j", duals.take(self.resource), self.use)

    def _direction(self, option):
        column = np.bincount(
            self.resource[:, option], self.use[:, option], len(self.limits)
        )
        column = column[self.watched]
        nonzero_rows = column.nonzero()[0]
        return self.inverse.take(nonzero_rows, axis=1) @ column[nonzero_rows]

    def _watch_overdrawn(self):
        resource = self.resource[:, self.basis]
        usage = self.use[:, self.basis]
        consumed = np.bincount(
            resource.ravel(), (usage * self.level).ravel(), len(self.limits)
        )
        slack = self.limits - consumed
        slack[self.watched] = 0
        violated = np.flatnonzero(slack < -TOLERANCE)
        if len(violated):
            size = len(self.basis)
            inverse = np.eye(size + len(violated))
            inverse[:size, :size] = self.inverse
            inverse[size:, :size] = (
                -((resource == violated[:, None, None]) * usage).sum(1) @ self.inverse
            )
            self.inverse = inverse
            self.watched = np.append(self.watched, violated)
            self.basis = np.append(self.basis, self.options + violated)
            self.level = np.append(self.level, slack[violated])
            self.regret[self.options + violated] = np.inf
        return len(violated) > 0

    def _pivot(self, place):
        dual_direction = np.zeros(len(self.limits))
        dual_direction[self.watched] = np.sign(self.level[place]) * self.inverse[place]
        pivot_row = self._cost_at(dual_direction)
        entering = ((pivot_row - TOLERANCE) / (np.abs(self.regret) + 1e-300)).argmax()
        if pivot_row[entering] <= TOLERANCE or self.regret[entering] == np.inf:
            self.bound = -np.inf
            return
        dual_step = self.regret[entering] / pivot_row[entering]
        self.bound -= dual_step * abs(self.level[place])
        self.regret -= dual_step * pivot_row
        leaving, self.basis[place] = self.basis[place], entering
        self.regret[leaving] = np.inf if self.banned[leaving] else dual_step
        self.regret[entering] = np.inf

        direction = self._direction(entering)
        inverse_row = self.inverse[place] / direction[place]
        primal_step = self.level[place] / direction[place]
        nonzero_rows = (np.abs(direction) > 1e-12).nonzero()[0]
        self.inverse[nonzero_rows] -= direction[nonzero_rows, None] * inverse_row
        self.level -= primal_step * direction
        self.inverse[place], self.level[place] = inverse_row, primal_step
