"""Classification and ordering of the slow, normal and fast speed zones."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, lit, when

from hooptrace import court
from hooptrace.functions.columns import Operand, to_column


def classify_speed_zone(
    speed: Operand, bounds: tuple[float, float] = court.ZONE_BOUNDS
) -> Column:
    """Classify a speed in m/s into a zone. Lower bounds are inclusive, and nulls are preserved."""
    slow, normal, fast = court.SPEED_ZONES
    normal_threshold, fast_threshold = bounds
    speed_col = to_column(speed)
    return (
        when(speed_col >= fast_threshold, fast)
        .when(speed_col >= normal_threshold, normal)
        .when(speed_col.isNotNull(), slow)
    )


def zone_rank(zone: Operand = "speed_zone") -> Column:
    """Return a sort key that orders zones as slow, normal, fast."""
    return array_position(lit(list(court.SPEED_ZONES)), to_column(zone))
