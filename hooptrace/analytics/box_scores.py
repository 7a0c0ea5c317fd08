"""Per-game player box scores derived solely from the play-by-play log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, mode, when

from hooptrace.court import EventType
from hooptrace.functions.columns import null_as_false


def _is_event_type(*event_types: EventType) -> Column:
    return col("eventmsgtype").isin([event_type.value for event_type in event_types])


def _description_contains(substring: str) -> Column:
    """Check whether the home or visitor description contains ``substring`` (case-sensitive)."""
    home = col("homedescription")
    visitor = col("visitordescription")
    return null_as_false(home.contains(substring) | visitor.contains(substring))


def event_points() -> Column:
    """Return the points scored by an event. Free throws count as made unless marked ``MISS``."""
    return (
        when(
            _is_event_type(EventType.MADE_SHOT),
            when(_description_contains("3PT"), 3).otherwise(2),
        )
        .when(_is_event_type(EventType.FREE_THROW) & ~_description_contains("MISS"), 1)
        .otherwise(0)
    )


def compute_game_box_scores(events: DataFrame) -> DataFrame:
    """Return one box score row per game and player with a shot, rebound, turnover or foul.

    ``events`` must be deduplicated to one version per event so corrections are not double-counted.
    Team and clock events are excluded. A player's team is the most frequent team id in their
    events, with ties broken by the lowest id.
    """
    is_shot = _is_event_type(EventType.MADE_SHOT, EventType.MISSED_SHOT)
    is_made = _is_event_type(EventType.MADE_SHOT)
    stat_conditions = {
        "shots": is_shot,
        "shots_made": is_made,
        "threes": is_shot & _description_contains("3PT"),
        "threes_made": is_made & _description_contains("3PT"),
        "free_throws": _is_event_type(EventType.FREE_THROW),
        "free_throws_made": _is_event_type(EventType.FREE_THROW)
        & ~_description_contains("MISS"),
        "rebound_events": _is_event_type(EventType.REBOUND),
        "turnovers": _is_event_type(EventType.TURNOVER),
        "fouls": _is_event_type(EventType.FOUL),
    }
    is_action = col("eventmsgtype").between(
        EventType.MADE_SHOT.value, EventType.FOUL.value
    )
    return (
        events.filter(is_action & (col("player1_id") > 0))
        .groupBy("game_id", col("player1_id").alias("player_id"))
        .agg(
            mode("player1_team_id", deterministic=True).alias("team_id"),
            F.sum(event_points()).alias("points"),
            *(
                count_if(condition).alias(name)
                for name, condition in stat_conditions.items()
            ),
        )
    )
