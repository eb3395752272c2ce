"""Greedy assignment as iterative DataFrame passes, for shortlists too large for one task.

Whether the greedy algorithm selects a tour depends only on earlier tours that share its trip or a
station. A tour is conflict-free if no pending tour of its trip precedes it, and both stations could
supply its load even if all earlier pending tours were selected. Each pass selects all conflict-free
tours and drops those that are no longer feasible or profitable. The first pending tour of a window
is always conflict-free, so the loop terminates, and the result matches the sequential algorithm
exactly. The largest window-function partition is one station's tours.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dockhop.functions.expressions import columns
from dockhop.functions.tours import ROLES, TOUR_ORDER, WINDOW_KEY, gain
from dockhop.operators.assignment import DECISION_INPUT_COLUMNS, attach_decisions
from dockhop.runtime import materialize
from dockhop.settings import LoadRule, Terms


def assign_in_passes(
    tours: DataFrame, terms: Terms, rule: LoadRule, keys: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Compute the plan of ``assign_greedy`` for a non-negative price. Reads ``tours`` twice."""

    def over_resource(resource: str, frame: str = "") -> str:
        return f"OVER (PARTITION BY {', '.join(keys)}, {resource}_id {frame})"

    cumulative_frame = f"ORDER BY {', '.join(TOUR_ORDER)} ROWS UNBOUNDED PRECEDING"
    is_conflict_free = " AND ".join(
        [
            *(
                f"sum(load) {over_resource(role, cumulative_frame)} <= {role}"
                for role in ROLES
            ),
            f"count(*) {over_resource('trip', cumulative_frame)} = 1",
        ]
    )
    post_pass_columns = columns(
        trip_load=f"sum(bikes) {over_resource('trip')}",
        **{role: f"{role} - sum(bikes) {over_resource(role)}" for role in ROLES},
    )

    def run_pass(pending_tours: DataFrame) -> DataFrame:
        return materialize(
            pending_tours.select(*keys, *DECISION_INPUT_COLUMNS)
            .withColumn("load", expr(f"least({terms.capacity}L, surplus, deficit)"))
            .filter(f"load >= {rule.least_load(terms)} AND {gain(terms, 'load')} > 0")
            .withColumn("bikes", expr(f"if({is_conflict_free}, load, 0L)"))
        )

    passes = [run_pass(tours)]
    while not passes[-1].isEmpty():
        passes.append(
            run_pass(passes[-1].withColumns(post_pass_columns).filter("trip_load = 0"))
        )
    return attach_decisions(
        tours, reduce(DataFrame.union, passes).filter("bikes > 0"), keys
    )
