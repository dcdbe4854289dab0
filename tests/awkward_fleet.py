"""A small fleet dataset that covers edge cases and malformed rows.

All data is synthetic, including the names, the notes and the corrupted text.
"""

import datetime as dt
import json
import random
from math import inf, nan

DEPOT = (48.80, 2.30)
SITE = (48.83, 2.36)
QUARRY = (48.76, 2.41)
TIP = (48.86, 2.25)
PARK = (48.79, 2.36)
YARD = (48.7211, 2.2507)
NEXT_YARD = (48.7213, 2.2551)
FAR_EAST = (-16.5, 179.9996)
FAR_WEST = (-16.5, -179.9996)
POLE = (89.9995, 10.0)

ZONES = [
    (9, 1, "depot", "north: gate ", "depot", *DEPOT, None),
    (3, 1, "depot", "twin", "depot", 48.801, 2.312, 7.0),
    (1, 1, "construction_sites", 'Site "É", lot\\4', "site", *SITE, None),
    (2, 2, "construction_sites", "twin", "Site", 48.803, 2.305, None),
    (4, 2, "construction_sites", 'Site "É", lot\\4', "site", *SITE, None),
    (5, 1, "quarries", "pit\none", "quarry", *QUARRY, None),
    (6, 1, "disposal_zones", "tip", "disposal", *TIP, None),
    (7, 2, "quarries", "scales", "depot>site:x", 48.9, 2.5, None),
    (8, 3, "quarries", "nowhere", "quarry", None, 2.0, None),
    (10, 3, "archived", "old", "site", *YARD, None),
    (11, 1, "restricted_zones", "park", "park", *PARK, 0.99),
    (12, 2, "restricted_zones", "école: yard", "school", 48.792, 2.366, nan),
    (13, 1, "restricted_zones", "by the site", "residential", 48.834, 2.362, 1.0),
    (14, 2, "restricted_zones", "reef", "wetland", -16.5, 179.99, 3.0),
    (15, 2, "restricted_zones", "arctic", "wetland", 80.0, -170.0, 1500.0),
    (16, 4, "restricted_zones", "point", "park", 10.0, 10.0, 0.0),
    (17, 2, "restricted_zones", "lost", "park", 488.0, 2.3, 0.5),
    (18, 2, "restricted_zones", "everywhere", "park", 1.0, 1.0, 30000.0),
]

HOT_TRUCK_ID = "TRK-UNSET"
TRUCK_IDS = ["TRK-1", "trk-1", "TRK-1 ", 'Camión "7", b', "", "two\nlines", "🚚", "Ａ"]
TRUCKS = [
    ("TRK-1", 1, "A1"),
    ("trk-1", 2, None),
    ("", 1, "B"),
    ("🚚", None, "A1"),
    (HOT_TRUCK_ID, 1, "A1"),
]
TRUCKS += [("two\nlines", 9, "B"), ("silent", 2, "B")]
DATES = [dt.date(2025, 3, day) for day in (20, 21, 23, 24, 29, 30, 31)]

_ROUTES = [
    [DEPOT, SITE, QUARRY, SITE, TIP, DEPOT],
    [DEPOT, SITE, QUARRY, SITE, QUARRY, SITE, TIP, DEPOT],
    [YARD, DEPOT, PARK, SITE],
    [YARD, NEXT_YARD, SITE, SITE],
    [FAR_EAST, POLE, (0.0, 0.0)],
    [FAR_WEST, DEPOT],
]
# Ping intervals and arrival delays exactly at, and just beyond, the operators' thresholds.
_PING_INTERVALS_SECONDS = [300] * 24 + [
    60,
    120.000001,
    600,
    900,
    900.000001,
    1200,
    1201,
    1800,
    1801,
]
_ARRIVAL_DELAYS_SECONDS = [5] * 30 + [-901, -900, 600, 601, 4000, 21600, 21601, 200000]
_BAD_VALUES = [
    (0, None),
    (1, None),
    *((2, value) for value in (None, nan, 91.0, 49.9)),
    *((3, value) for value in (None, -inf, 181.0)),
    *((4, value) for value in (None, nan, inf, -1.0, -0.0, 5.0, 255.0)),
]


def _generate_day_pings(
    rng: random.Random, truck_id: str, date: dt.date
) -> list[tuple]:
    start_hour = rng.choice([1, 8, 8, 8, 8, 8, 17, 23])
    time = dt.datetime.combine(date, dt.time(start_hour))
    pings = []
    for lat, lon in rng.choice(_ROUTES):
        speed = rng.choice(
            [0.0, 0.0, 1.5, 32.1] if start_hour == 8 else [0.0, 41.3, 28.0]
        )
        for _ in range(rng.choice([1, 3, 4, 4, 4, 5])):
            noise = [rng.uniform(-3e-4, 3e-4) for _ in range(2)]
            ping = [truck_id, time, lat + noise[0], lon + noise[1], speed]
            for _ in range(rng.choice([1] * 8 + [2, 3])):
                if rng.random() < 0.06:
                    field_index, value = rng.choice(_BAD_VALUES)
                    ping[field_index] = value
                pings.append(
                    (
                        *ping,
                        time
                        + dt.timedelta(seconds=rng.choice(_ARRIVAL_DELAYS_SECONDS)),
                    )
                )
            time += dt.timedelta(seconds=rng.choice(_PING_INTERVALS_SECONDS))
    return pings


def _generate_overlapping_stops() -> list[tuple]:
    """Generate ten-minute stops with borderline five-minute overlaps, plus antimeridian and pole cases."""
    stops = [
        ("TRK-1", 0, FAR_EAST),
        ("🚚", 300, FAR_WEST),
        ("Ａ", 301, FAR_WEST),
        ("", 3600, POLE),
        ("trk-1", 3600, (89.9995, -170.0)),
        ("TRK-1 ", 7100, YARD),
        ("trk-1", 7300, YARD),
        (HOT_TRUCK_ID, 7250, YARD),
        ("two\nlines", 7250, NEXT_YARD),
    ]
    noon = dt.datetime(2025, 3, 26, 12)
    return [
        (truck_id, time, *coords, 0.0, time)
        for truck_id, start, coords in stops
        for time in (
            noon + dt.timedelta(seconds=start + offset) for offset in (0, 300, 600)
        )
    ]


def _pings(rng: random.Random) -> list[tuple]:
    truck_days = [
        (truck, date)
        for truck in TRUCK_IDS + [HOT_TRUCK_ID] * 4
        for date in DATES
        if rng.random() < 0.9
    ]
    pings = [
        ping
        for truck_day in truck_days
        for ping in _generate_day_pings(rng, *truck_day)
    ]
    night_ts = dt.datetime(2025, 3, 22, 3)
    pings += [("stuck", night_ts, *PARK, 0.0, night_ts)] * 25
    pings += [
        ("once", night_ts, *SITE, None, night_ts),
        ("unplaced", night_ts, None, None, nan, night_ts),
    ]
    pings += _generate_overlapping_stops()
    rng.shuffle(pings)
    return pings


def _generate_upload_lines(rng: random.Random, pings: list[tuple]) -> list[tuple]:
    lines = [
        "\N{BYTE ORDER MARK}truck_id,timestamp,latitude,longitude,speed_kmh\r",
        '"truck_id", timestamp ,latitude,longitude,speed_kmh',
        "",
        "  \r",
        '"' + "junk, " * 2000,
        "TRK-1,2025-03-20 08:00:00,48,8,2.3,0",
        "TRK-1,2025-02-30 08:00:00,48.8,2.3,0",
        "TRK-1,2025-03-20 08:00:00,NaN,2.3,0",
        "TRK-1,2025-03-20 08:00:00,48.8,180.1,0",
        "TRK-1,2025-03-20 08:00:00,,2.3,0",
        '"Camión ""7"", b",2025-03-30T02:30:00,+.488e2,2.,',
        *(f"new,2025-03-25 05:0{minute}:00,48.8,2.3,9" for minute in range(7)),
    ]
    for truck_id, ts, lat, lon, speed, _ in pings:
        if truck_id in ("TRK-1", HOT_TRUCK_ID) and ts and rng.random() < 0.4:
            coords = rng.choice([(lat, lon), (lat, lon), DEPOT])
            time = ts + dt.timedelta(seconds=rng.choice([0, 0, 0, 7]))
            lines.append(
                f"{truck_id},{time},{coords[0]},{coords[1]},{rng.choice([speed, ''])}"
            )
    return [(i, "dump.csv", i + 1, line) for i, line in enumerate(lines)]


def _generate_feed_messages(rng: random.Random) -> list[tuple]:
    base_record = {
        "truck_id": " TRK-1",
        "timestamp": "2025-03-30T02:30:00",
        "latitude": 48,
        "extra": [1],
    }
    overrides = [
        {},
        {"longitude": -2.5e-1, "speed_kmh": None},
        {"truck_id": 17},
        {"truck_id": ""},
        {"timestamp": "2025-03-30 24:00:00"},
        {"timestamp": "2025-03-30 02:30:00Z"},
        {"speed_kmh": "12"},
        {"speed_kmh": True},
        {"latitude": [48]},
        {"latitude": 90.5},
    ]
    payloads = [json.dumps(base_record | override) for override in overrides]
    base_json = json.dumps(base_record)
    payloads += [
        None,
        "",
        "null",
        "{}",
        base_json[:-1],
        base_json + " x",
        f"[{base_json}]",
        base_json + base_json,
    ]
    start = dt.datetime(2025, 3, 29, 22)
    messages = [
        (i, start + dt.timedelta(hours=i), text) for i, text in enumerate(payloads * 2)
    ]
    return messages + rng.sample(messages, 9)


def _generate_catalog_saves() -> list[tuple]:
    def make_entry(name, coords, zone_type="site", **extra_fields):
        return {
            "name": name,
            "lat": coords[0],
            "lon": coords[1],
            "type": zone_type,
            **extra_fields,
        }

    def make_catalog(authorized, restricted=()):
        sections = {
            "restricted_zones": list(restricted),
            "authorized_locations": authorized,
        }
        return json.dumps(sections, indent=1)

    depot = make_entry("dépôt", DEPOT, "depot")
    site = make_entry('the "site"', SITE)
    park, larger_park = (
        make_entry("park", PARK, "park", radius_km=radius) for radius in (0.5, 2)
    )
    invalid_entries = [
        None,
        7,
        {},
        make_entry(5, SITE),
        make_entry("", SITE),
        make_entry("text", ("48.8", 2.3)),
    ]
    saves = [
        (
            1,
            "03-20 08:20",
            make_catalog([depot, site, make_entry("dépôt", TIP)], [park]),
        ),
        (1, "03-21 00:00", make_catalog([site, depot, *invalid_entries], [park])),
        (1, "03-23 00:00", make_catalog([depot])[:-2]),
        (1, "03-24 08:30", make_catalog([site], [park])),
        (
            1,
            "03-24 08:30",
            make_catalog([depot], [larger_park, make_entry("lawn", PARK)]),
        ),
        (1, "03-30 02:30", make_catalog([depot, site], [park])),
        (2, "03-01 00:00", make_catalog([make_entry("yard", YARD)])),
        (2, "03-23 00:00", make_catalog([])),
        (2, "03-29 00:00", make_catalog([make_entry("yard", YARD)])),
        (2, "03-30 00:00", '{"authorized_locations": [], "restricted_zones": {}}'),
        (3, "03-01 00:00", None),
        (3, "03-02 00:00", make_catalog([site]) + "}"),
    ]
    return [
        (i, fleet_id, dt.datetime.fromisoformat(f"2025-{time}"), text)
        for i, (fleet_id, time, text) in enumerate(saves)
    ]


def _generate_geofences() -> list[tuple]:
    star = [(48.72, 2.2), (48.9, 2.33), (48.7, 2.47), (48.84, 2.15), (48.85, 2.52)]
    concave = [
        (48.799, 2.299),
        (48.801, 2.299),
        (48.8, 2.3),
        (48.801, 2.301),
        (48.799, 2.301),
    ]
    rings = [
        star,
        concave,
        concave[::-1] + concave[-1:],
        [(48.8, 2.2), (48.8, 2.3), (48.8, 2.4)],
    ]
    rings += [
        None,
        [],
        concave[:2],
        [*concave, (None, 2.3)],
        [*concave, None],
        [*concave, (nan, 2.3)],
    ]
    return [(i, i or None, ring) for i, ring in enumerate(rings)]


def generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    pings = _pings(rng)
    truck_days = [
        (truck, date)
        for truck in [*TRUCK_IDS, HOT_TRUCK_ID, "silent"]
        for date in DATES
    ]

    labels = [(None, "2025-03-20", True, "off_route")]
    reviews = []
    plans = []
    for i in range(120):
        truck, date = rng.choice(truck_days)
        day_key = rng.choice(
            ["{}"] * 5 + [" {} ", "{}T25:61", "{}x", "2025-02-30"]
        ).format(date)
        label_type = rng.choice(
            [None, "", "off_hours", " OFF_ROUTE", "restricted_zone", "other"]
        )
        labels.append(
            (truck, day_key, rng.choice([True, True, False, False, None]), label_type)
        )

        truck, date = rng.choice(truck_days)
        verdict = rng.choice(
            ["true_positive", " FALSE_POSITIVE ", "unclear", "later", None]
        )
        time = dt.datetime.combine(date, dt.time(9)) + dt.timedelta(
            days=rng.randrange(4)
        )
        review = (i, truck, date, verdict, f"desk-{i}", time, "a\nnote")
        reviews += [review] * (1 + i % 2)

        route = rng.choice(
            _ROUTES[:4] + [[], [SITE], [SITE, (None, 2.3), SITE, (95.0, 0.0), TIP]]
        )
        stops = [(rng.choice(["stop", None]), *coords) for coords in route]
        plans.append(
            (i, *rng.choice(truck_days), rng.choice([stops] * 8 + [None, [None]]))
        )

    return {
        "gps_pings": pings,
        "upload_lines": _generate_upload_lines(rng, pings),
        "feed_messages": _generate_feed_messages(rng),
        "trucks": TRUCKS,
        "day_labels": labels,
        "alert_reviews": reviews,
        "route_plans": plans,
        "zones": ZONES,
        "zone_catalogs": _generate_catalog_saves(),
        "geofences": _generate_geofences(),
    }
