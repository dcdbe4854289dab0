"""SQL helpers for the DuckDB reference queries, intentionally independent of the Spark code."""

METRES_PER_DEGREE = "(6371000 * pi() / 180)"
METRES_PER_LON_DEGREE = f"({METRES_PER_DEGREE} * cos(radians(48.8566)))"


def valid_position(lat: str = "latitude", lon: str = "longitude") -> str:
    return f"coalesce({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180, false)"


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def plane_x(lon: str) -> str:
    return f"(({lon} - 2.3522) * {METRES_PER_LON_DEGREE})"


def plane_y(lat: str) -> str:
    return f"(({lat} - 48.8566) * {METRES_PER_DEGREE})"


def cell_id(q: str = "q", r: str = "r") -> str:
    return f"(({q} + 33554432) * 67108864 + {r} + 33554432)"


CENTRE_LAT = f"(48.8566 + 300 * r / {METRES_PER_DEGREE})"
CENTRE_LON = f"(2.3522 + 200 * sqrt(3) * (q + r / 2) / {METRES_PER_LON_DEGREE})"


def with_cells(query: str, lat: str = "latitude", lon: str = "longitude") -> str:
    """Wrap a query to add ``q``, ``r`` and ``cell``, computed by rounding cube coordinates."""
    return f"""
    SELECT * EXCLUDE (fq, fr, fs, dq, dr, ds),
           (CASE WHEN dq > dr AND dq > ds THEN -round(fr) - round(fs)
                 ELSE round(fq) END)::BIGINT AS q,
           (CASE WHEN NOT (dq > dr AND dq > ds) AND dr > ds THEN -round(fq) - round(fs)
                 ELSE round(fr) END)::BIGINT AS r,
           {cell_id()} AS cell
    FROM (
        SELECT *,
               CASE WHEN {valid_position(lat, lon)} THEN {plane_y(lat)} / 300 END AS fr,
               {plane_x(lon)} / (200 * sqrt(3)) - fr / 2 AS fq,
               -fq - fr AS fs,
               abs(round(fq) - fq) AS dq, abs(round(fr) - fr) AS dr, abs(round(fs) - fs) AS ds
        FROM ({query}))"""


def with_world_cells(query: str, lat: str = "latitude", lon: str = "longitude") -> str:
    """Wrap a query to add ``q``, ``r``, ``cell`` and the cell centre on the worldwide grid."""
    return f"""
    SELECT * EXCLUDE (n_rows, height, n_columns), {cell_id()} AS cell,
           (q + 0.5) * 360 / n_columns - 180 AS centre_lon
    FROM (
        SELECT *, ceil(180 * {METRES_PER_DEGREE} / 300) AS n_rows, 180 / n_rows AS height,
               CASE WHEN {valid_position(lat, lon)}
                    THEN least(floor(({lat} + 90) / height), n_rows - 1)::BIGINT END AS r,
               (r + 0.5) * height - 90 AS centre_lat,
               ceil(360 * {METRES_PER_DEGREE} / (200 * sqrt(3))
                    * cos(radians(greatest(abs(centre_lat) - height / 2, 0))))::BIGINT AS n_columns,
               CASE WHEN r IS NOT NULL
                    THEN floor(({lon} + 180) / 360 * n_columns)::BIGINT % n_columns END AS q
        FROM ({query}))"""


def steps(dq: str, dr: str) -> str:
    return f"greatest(abs({dq}), abs({dr}), abs(({dq}) + ({dr})))"


def km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(2 * 6371 * asin(least(1, sqrt(
        sin(radians({lat2} - {lat1}) / 2) ** 2
        + cos(radians({lat1})) * cos(radians({lat2}))
          * sin(radians({lon2} - {lon1}) / 2) ** 2))))"""


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def minutes(start: str, end: str) -> str:
    return f"({seconds_between(start, end)} / 60)"


def round_score(score: str) -> str:
    return f"printf('%.3f', ({score})::DOUBLE)::DOUBLE"


def with_run_numbers(query: str, state: str, max_gap_minutes: int) -> str:
    """Wrap a query to add ``run_no``, which increments when ``state`` changes or after a gap."""
    return f"""
    SELECT *, sum(breaks::INT) OVER (PARTITION BY truck_id ORDER BY ts) AS run_no
    FROM (
        SELECT *, coalesce(({state}) IS DISTINCT FROM lag({state}) OVER w
                           OR ts > lag(ts) OVER w + INTERVAL {max_gap_minutes} MINUTE,
                           true) AS breaks
        FROM ({query})
        WINDOW w AS (PARTITION BY truck_id ORDER BY ts))"""
