"""Constants for the court, the tracking system and the play-by-play feed."""

from enum import IntEnum

# Court dimensions and basket coordinates. Coordinates are in metres, with the origin at a corner.
METRES_PER_FOOT = 0.3048
LENGTH_FT = 94
WIDTH_FT = 50
LENGTH_M = LENGTH_FT * METRES_PER_FOOT
WIDTH_M = WIDTH_FT * METRES_PER_FOOT
BASKETS_M = ((1.65, 7.62), (27.0, 7.62))
CENTRE_M = (14.325, 7.62)
RIM_HEIGHT_M = 3.05

# The tracking feed records the ball as an extra player with a sentinel ID.
FRAMES_PER_SECOND = 25
BALL_ID = -1

TEAM_SIZE = 5
QUARTERS_PER_HALF = 2
QUARTER_MINUTES = 12
QUARTER_SECONDS = 60 * QUARTER_MINUTES
FULL_SHOT_CLOCK = 24.0

# Speed thresholds in m/s: lower bounds of the normal and fast zones, and the plausibility limit.
SPEED_ZONES = ("slow", "normal", "fast")
ZONE_BOUNDS = (2.0, 8.0)
MAX_PLAUSIBLE_SPEED = 12.0


class EventType(IntEnum):
    """Play-by-play event codes in the ``eventmsgtype`` column."""

    MADE_SHOT = 1
    MISSED_SHOT = 2
    FREE_THROW = 3
    REBOUND = 4
    TURNOVER = 5
    FOUL = 6
    SUBSTITUTION = 8
    TIMEOUT = 9
    QUARTER_START = 12
    QUARTER_END = 13
