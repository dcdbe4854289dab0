"""Detection thresholds and weights, shared by the batch and streaming jobs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Thresholds and weights for flagging suspicious pings and computing daily scores."""

    # Working hours (both inclusive) and the speed below which a truck is stationary.
    first_work_hour: int = 7
    last_work_hour: int = 18
    standing_kmh: float = 5.0

    # Hard rules: daily ping count thresholds and the scores assigned when triggered.
    min_restricted_pings: int = 3
    restricted_score: float = 1.0
    max_off_hours_pings: int = 5
    off_hours_score: float = 0.85

    # Dwell outlier: the score starts at the base score at the fleet's p90 and increases by the
    # slope per additional multiple of p90. The default p90 is the fallback for a missing baseline.
    default_p90: float = 5.0
    dwell_base_score: float = 0.5
    dwell_slope: float = 0.25
    dwell_reason_above: float = 0.55
    dwell_weight: float = 0.7

    # Minimum final scores for each severity level and for the anomaly flag.
    high_from: float = 0.85
    medium_from: float = 0.55
    low_from: float = 0.30
    flag_from: float = 0.55


DEFAULT_RULES = Rules()
