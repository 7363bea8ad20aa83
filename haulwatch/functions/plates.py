"""License plate helpers. A plate is two uppercase letters, six digits and one uppercase letter."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwatch.functions import ColumnOrName, as_column, floor_div

PLATE_PATTERN = r"\A[A-Z]{2}[0-9]{6}[A-Z]\z"


def is_valid_plate(plate: ColumnOrName) -> Column:
    """Check for an exact match of the plate format, without trimming or case folding."""
    return as_column(plate).rlike(PLATE_PATTERN)


def generate_plate(vehicle_id: ColumnOrName) -> Column:
    """Generate the plate for a newly seeded vehicle from its non-negative id."""
    first, second, last = (
        F.char(floor_div(vehicle_id, divisor) % 26 + ord("A"))
        for divisor in (1, 26, 10)
    )
    return F.concat(
        first, second, F.lpad(as_column(vehicle_id).cast("string"), 6, "0"), last
    )
