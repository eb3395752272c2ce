"""Grid cells that turn "within reach of" into an equi-join, without losing a match.

One side of a join is placed in its cell, and the other is repeated for each cell that it can
reach. Reach is tested in *flat miles*: on a plane where a degree of longitude is as short as it
gets anywhere along the route. No true distance is shorter than its flat one, so whatever is out of
reach on the plane is out of reach on the sphere, and a flat mile costs no trigonometry.
"""

import math
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame

from dockhop.functions.expressions import double_literal
from dockhop.functions.geo import MILES_PER_DEGREE, Point
from dockhop.settings import Area

# Room for float error in the flat tests; an exact test always follows them.
TOLERANCE_MILES = 1e-6


class _Axis(NamedTuple):
    low: float | str
    high: float | str
    size: float | str

    def index(self, degrees: str) -> str:
        inside = f"least(greatest({degrees}, {double_literal(self.low)}), {double_literal(self.high)})"
        return f"int(({inside} - {double_literal(self.low)}) / {double_literal(self.size)})"

    def span(self, centre: str, reach: str) -> str:
        first = self.index(f"{centre} - {reach}")
        last = self.index(f"{centre} + {reach}")
        return f"explode(sequence({first}, {last}))"


def flat_miles(a: Point, b: Point) -> str:
    """A lower bound on the distance between two stops of a route that ``Grid.cover`` has seen."""
    north = f"({a.lat} - {b.lat})"
    east = f"(({a.lon} - {b.lon}) * lon_scale)"
    return f"({double_literal(MILES_PER_DEGREE)} * sqrt({north} * {north} + {east} * {east}))"


@dataclass(frozen=True)
class Grid:
    """Cells about ``cell_miles`` wide over an area, but at most ``max_cells`` along a side.

    The size of the cells affects only speed. The cap bounds how often a long route is repeated.
    """

    area: Area
    cell_miles: float
    max_cells: int = 64
    # The columns that rows must have for this grid; ``cover`` uses them up.
    carried: ClassVar[tuple[str, ...]] = ()

    @classmethod
    def for_radius(cls, area: Area, miles: float) -> "Grid":
        """The grid for ``around``: a circle covers nine cells at most, so they may be fine."""
        return cls(area, miles, max_cells=4096)

    def _axis(self, low: float, high: float, scale: float) -> _Axis:
        wanted = self.cell_miles / MILES_PER_DEGREE / scale
        return _Axis(
            low, high, min(max(wanted, (high - low) / self.max_cells, 1e-9), 360)
        )

    @property
    def _rows(self) -> _Axis:
        return self._axis(self.area.min_lat, self.area.max_lat, 1)

    @property
    def _columns(self) -> _Axis:
        middle = math.radians(self.area.min_lat + self.area.max_lat) / 2
        return self._axis(self.area.min_lon, self.area.max_lon, math.cos(middle))

    def _cell(self, row: str, column: str) -> str:
        # Declared never null, so that no null check on the whole formula is pushed into the scans.
        return f"nvl({row} * {self.max_cells + 1} + {column}, 0) AS cell"

    def place(self, points: DataFrame, at: Point) -> DataFrame:
        """Add the ``cell`` that holds each point."""
        row = self._rows.index(at.lat)
        column = self._columns.index(at.lon)
        return points.selectExpr("*", self._cell(row, column))

    def cover(
        self, routes: DataFrame, start: Point, end: Point, miles: str
    ) -> DataFrame:
        """Repeat each row for every ``cell`` that a drive of ``miles`` from start to end can visit.

        Those places form an ellipse, and its bounding box is covered. The added ``lon_scale`` is
        for ``flat_miles``; it is 0 near a pole or the date line, where longitude rules nothing out.
        """
        mid_lat, mid_lon = (f"({a} + {b}) / 2" for a, b in zip(start, end))
        half = f"least(({miles} + {double_literal(TOLERANCE_MILES)}) / {double_literal(2 * MILES_PER_DEGREE)}, 360D)"
        narrowest = f"cos(radians(least(abs({mid_lat}) + half, 90D)))"
        to_date_line = f"(180 - greatest(abs({start.lon}), abs({end.lon})))"
        scale = f"if({to_date_line} * {narrowest} > 2 * half, {narrowest}, 0D)"

        def reach(across: str) -> str:
            return f"sqrt(greatest(half * half - pow({across} / 2, 2), 0D))"

        lat_reach = reach(f"({end.lon} - {start.lon}) * lon_scale")
        lon_reach = f"if(lon_scale > 0, {reach(f'({end.lat} - {start.lat})')} / lon_scale, 360D)"
        rows = f"{self._rows.span(mid_lat, lat_reach)} AS cell_row"
        columns = f"{self._columns.span(mid_lon, lon_reach)} AS cell_column"
        cell = self._cell("cell_row", "cell_column")
        spent = ("half", "cell_row", "cell_column", *self.carried)
        return (
            routes.selectExpr("*", f"{half} AS half")
            .selectExpr("*", f"{scale} AS lon_scale")
            .selectExpr("*", rows, columns)
            .selectExpr(f"* EXCEPT ({', '.join(spent)})", cell)
        )

    def around(self, points: DataFrame, at: Point, miles: float | str) -> DataFrame:
        """Repeat each row for every ``cell`` within ``miles`` of its point."""
        return self.cover(points, at, at, f"2 * {double_literal(miles)}").drop(
            "lon_scale"
        )


@dataclass(frozen=True)
class PerAreaGrid(Grid):
    """A grid of its own for each row's area, for jobs that plan many areas at once."""

    area: None = None
    cell_miles: None = None
    _rows: ClassVar[_Axis] = _Axis("grid_south", "grid_north", "cell_height")
    _columns: ClassVar[_Axis] = _Axis("grid_west", "grid_east", "cell_width")
    carried: ClassVar[tuple[str, ...]] = (*_rows, *_columns)

    def lay_out(self, areas: DataFrame, cell_miles: str) -> DataFrame:
        """Add the ``carried`` columns to rows that have the four edges of an area."""

        def axis(names: _Axis, degrees: str, limit: int, scale: str) -> list[str]:
            low, high = (
                f"least(greatest({edge}_{degrees}, -{limit}D), {limit}D)"
                for edge in ("min", "max")
            )
            wanted = f"{cell_miles} / {double_literal(MILES_PER_DEGREE)} / {scale}"
            size = f"least(greatest({wanted}, ({high} - {low}) / {self.max_cells}, 1e-9), 360D)"
            return [
                f"{value} AS {name}" for value, name in zip((low, high, size), names)
            ]

        scale = "cos(radians(grid_south + grid_north) / 2)"
        with_rows = areas.selectExpr("*", *axis(self._rows, "lat", 90, "1"))
        return with_rows.selectExpr("*", *axis(self._columns, "lon", 180, scale))
