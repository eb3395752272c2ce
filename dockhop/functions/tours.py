"""Keys, sort order and pricing expressions for tours."""

from dockhop.functions.expressions import double_literal
from dockhop.settings import Terms

WINDOW_KEY = ("window_start",)
TOUR_KEY = ("trip_id", "surplus_id", "deficit_id")
ROLES = ("surplus", "deficit")

# Display id of a tour: t7t_s1s_s3s is trip 7 from surplus station 1 to deficit station 3.
TOUR_ID = "concat('t', trip_id, 't_s', surplus_id, 's_s', deficit_id, 's')"

# Compare miles and dollars to nine decimal places so floating-point error cannot affect ordering.
RESOLUTION = 1e-9


def to_fixed_point(value: str) -> str:
    """Return SQL that converts a value to integer units of ``RESOLUTION``, rounding half up."""
    return f"floor(({value}) * 1e9 + 0.5D)"


TOUR_ORDER = (to_fixed_point("detour"), *TOUR_KEY)


def gain(terms: Terms | None, bikes: str = "bikes") -> str:
    """Return SQL for a tour's net gain at this load. If ``terms`` is ``None``, use row columns."""
    price, vot = (terms.price, terms.vot) if terms else ("price", "vot")
    return f"({double_literal(price)} * {bikes} - {double_literal(vot)} * detour)"
