"""Player workload metrics computed from valid frame-to-frame moves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    grouping,
    inline,
    lag,
    lead,
    lit,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
)

from hooptrace import court, settings
from hooptrace.functions.columns import null_as_false, sum_where
from hooptrace.functions.geometry import POSITION, distance, shift_point
from hooptrace.functions.zones import classify_speed_zone
from hooptrace.operators.blocks import consecutive_spans, frame_window, is_contiguous
from hooptrace.operators.tracking import Tracking

# A one-minute overlap would nearly double a block of the default length.
_LONG_BLOCK_FACTOR = 8


def live_move_length() -> Column:
    """Return the distance in metres to the next frame, or null if it is not a valid live move.

    Apply this expression to the output of :meth:`Tracking.tracks`.
    """
    track_window = frame_window("player_id")
    distance_m = distance(POSITION, shift_point(POSITION, 1, track_window))
    is_live = (
        is_contiguous(1, track_window)
        & (lead("quarter").over(track_window) == col("quarter"))
        & (lead("game_clock").over(track_window) < col("game_clock"))
        & (distance_m * court.FRAMES_PER_SECOND < court.MAX_PLAUSIBLE_SPEED)
    )
    return when(is_live, distance_m)


def _compute_moves_in_blocks(
    tracking: Tracking, before: int = 0, after: int = 0, length: int | None = None
) -> DataFrame:
    """Compute live moves in blocks with an overlap of ``before`` and ``after`` moves."""
    return (
        tracking.of_players()
        .tracks(before, after + 1, length)
        .withColumn("move_m", live_move_length())
        .filter(col("move_m").isNotNull())
        .withColumn("speed", col("move_m") * court.FRAMES_PER_SECOND)
    )


def live_moves(tracking: Tracking) -> DataFrame:
    """Return player moves between consecutive frames while the clock runs, with start positions.

    Duplicates, gaps, stoppages and implausible jumps are excluded.
    """
    return (
        _compute_moves_in_blocks(tracking)
        .filter("is_own")
        .select(
            "game_id",
            "player_id",
            "frame_seq",
            "team_id",
            "quarter",
            "move_m",
            "speed",
            *POSITION,
        )
    )


def quarter_pace(moves: DataFrame) -> DataFrame:
    """Compute each player's mean speed per quarter and second-half to first-half speed ratio."""
    quarter = col("quarter")
    periods = {f"q{number}": quarter == number for number in range(1, 5)}
    periods["overtime"] = quarter >= 5
    per_game = moves.groupBy("player_id", "game_id").agg(
        *(
            sum_where(in_period, "speed").alias(f"{name}_sum")
            for name, in_period in periods.items()
        ),
        *(
            count_if(in_period).alias(f"{name}_moves")
            for name, in_period in periods.items()
        ),
        try_divide(
            avg(when(quarter.between(3, 4), col("speed"))),
            avg(when(quarter.between(1, 2), col("speed"))),
        ).alias("ratio"),
    )
    return per_game.groupBy("player_id").agg(
        *(
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_moves")).alias(
                f"{name}_speed"
            )
            for name in periods
        ),
        count("ratio").alias("compared_games"),
        avg("ratio").alias("second_half_ratio"),
    )


def clean_speed_zones(
    tracking: Tracking, width: int = 10, min_run_seconds: float = 1.0
) -> DataFrame:
    """Aggregate time, distance and sustained runs per player and observed zone from live moves.

    Unlike in the zone report, a gap or stoppage ends a run, a track's last run is counted, and
    zone changes shorter than ``min_run_seconds`` are not counted as runs.
    """
    track_window = frame_window("player_id")
    smoothed_speed = avg("speed").over(track_window.rowsBetween(0, width - 1))
    zoned = (
        _compute_moves_in_blocks(tracking, after=width - 1)
        .withColumn(
            "smoothed_speed",
            when(is_contiguous(width - 1, track_window), smoothed_speed),
        )
        .filter(col("is_own") & col("smoothed_speed").isNotNull())
        .withColumn("speed_zone", classify_speed_zone("smoothed_speed"))
    )
    run_seconds = (col("last_frame") - col("first_frame") + 1) / court.FRAMES_PER_SECOND
    return (
        consecutive_spans(zoned, ["player_id", "speed_zone"], {"move_m": F.sum})
        .groupBy("player_id", "speed_zone")
        .agg(
            F.sum(run_seconds).alias("seconds"),
            F.sum("move_m").alias("metres"),
            count_if(run_seconds >= min_run_seconds).alias("sustained_runs"),
            F.max(run_seconds).alias("longest_run_seconds"),
        )
    )


def acceleration_efforts(
    tracking: Tracking, threshold: float = 2.0, width: int = 10
) -> DataFrame:
    """Count each player's high-intensity acceleration and deceleration efforts.

    Acceleration compares the mean speed of ``width`` moves with that of the next ``width``. An
    effort lasts while its magnitude stays at or above ``threshold``, in m/s^2.
    """
    track_window = frame_window("player_id")
    lookahead = 2 * width - 1
    mean_speed = avg("speed").over(track_window.rowsBetween(0, width - 1))
    next_mean_speed = lead("mean_speed", width).over(track_window)
    acceleration_expr = (next_mean_speed - col("mean_speed")) / (
        width / court.FRAMES_PER_SECOND
    )
    acceleration = col("acceleration")
    previous = col("previous")

    def count_efforts(sign: int) -> Column:
        return count_if(
            (sign * acceleration >= threshold)
            & ~null_as_false(sign * previous >= threshold)
        )

    # A non-null acceleration implies a move in the next frame, so lag never carries it over a gap.
    return (
        _compute_moves_in_blocks(tracking, before=1, after=lookahead)
        .withColumn("mean_speed", mean_speed)
        .withColumn(
            "acceleration",
            when(is_contiguous(lookahead, track_window), acceleration_expr),
        )
        .withColumn("previous", lag(acceleration).over(track_window))
        .filter(col("is_own") & acceleration.isNotNull())
        .groupBy("player_id")
        .agg(
            count("*").alias("measured_frames"),
            count_efforts(1).alias("accelerations"),
            count_efforts(-1).alias("decelerations"),
            F.max(acceleration).alias("max_acceleration"),
            F.min(acceleration).alias("min_acceleration"),
        )
    )


def peak_demand(
    tracking: Tracking, window_seconds: Sequence[int] = (1, 5, 60)
) -> DataFrame:
    """Compute each player's peak rolling distance and mean per-game peak for each window size.

    Rolling distance is the difference of two cumulative sums, so long windows cost no more than
    short ones.
    """
    lookaheads = {
        seconds: seconds * court.FRAMES_PER_SECOND - 1 for seconds in window_seconds
    }
    block_length = _LONG_BLOCK_FACTOR * settings.BLOCK_LENGTH.of(
        tracking.rows.sparkSession
    )

    def cumulative_distance(offset: int) -> Column:
        cumulative_window = frame_window("player_id").rangeBetween(
            Window.unboundedPreceding, offset
        )
        return coalesce(F.sum("move_m").over(cumulative_window), lit(0.0))

    load_columns = {
        f"load_{seconds}": cumulative_distance(lookahead) - cumulative_distance(-1)
        for seconds, lookahead in lookaheads.items()
    }
    game_peaks = [
        struct(
            lit(seconds).alias("window_seconds"), F.max(f"load_{seconds}").alias("peak")
        )
        for seconds in window_seconds
    ]
    return (
        _compute_moves_in_blocks(
            tracking, after=max(lookaheads.values()), length=block_length
        )
        .withColumns(load_columns)
        .filter("is_own")
        .groupBy("player_id", "game_id")
        .agg(array(*game_peaks).alias("peaks"))
        .select("player_id", inline("peaks"))
        .groupBy("player_id", "window_seconds")
        .agg(
            F.max("peak").alias("peak_m"),
            avg("peak").alias("mean_game_peak_m"),
            count("*").alias("n_games"),
        )
    )


def rolling_player_load(moves: DataFrame, games: DataFrame) -> DataFrame:
    """Compute daily, 7-day and 28-day distance and days since the last game per player and date.

    ``load_ratio`` is the acute:chronic workload ratio: the 7-day total divided by the weekly
    average over 28 days. Values well above 1 indicate a spike.
    """
    epoch_day = unix_date("game_date")
    date_window = Window.partitionBy("player_id").orderBy(epoch_day)

    def rolling_distance(days: int) -> Column:
        return F.sum("day_m").over(date_window.rangeBetween(1 - days, 0))

    return (
        moves.groupBy("player_id", "game_id")
        .agg(F.sum("move_m").alias("metres"))
        .join(games, "game_id")
        .groupBy("player_id", "game_date")
        .agg(F.sum("metres").alias("day_m"))
        .withColumns({"week_m": rolling_distance(7), "month_m": rolling_distance(28)})
        .withColumn("load_ratio", try_divide(col("week_m"), col("month_m") / 4))
        .withColumn(
            "days_since_last", datediff("game_date", lag("game_date").over(date_window))
        )
    )


def team_zone_rollup(moves: DataFrame, teams: DataFrame) -> DataFrame:
    """Roll up distance per zone by player, team, conference and league, using unsmoothed speed."""
    zone = classify_speed_zone("speed")
    per_game = moves.groupBy("team_id", "player_id", "game_id").agg(
        *(sum_where(zone == name, "move_m").alias(name) for name in court.SPEED_ZONES)
    )
    level = (
        when(grouping("player_id") == 0, "player")
        .when(grouping("team_id") == 0, "team")
        .when(grouping("conference") == 0, "conference")
        .otherwise("league")
    )
    totals = (
        per_game.join(teams, "team_id", "left")
        .fillna("unknown", "conference")
        .withColumn("counted_player", col("player_id"))
        .rollup("conference", "team_id", "player_id")
        .agg(
            level.alias("level"),
            count_distinct("game_id").alias("n_games"),
            count_distinct("counted_player").alias("n_players"),
            *(F.sum(name).alias(f"{name}_m") for name in court.SPEED_ZONES),
        )
    )
    return totals.select("level", *totals.drop("level").columns)


def estimate_speed_percentiles(
    moves: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each player's median, 95th and 99th percentile speed using a mergeable sketch."""
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "speed", [pct / 100 for pct in percentiles], round(1 / rank_error)
    )
    return moves.groupBy("player_id").agg(
        count("*").alias("moves"),
        *(
            estimates[index].alias(f"p{pct}_speed")
            for index, pct in enumerate(percentiles)
        ),
    )
