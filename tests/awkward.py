"""A small dataset covering the edge cases that the jobs must handle.

All data is synthetic, including the deliberately malformed text, CSV and JSON.
"""

import json
import random
from datetime import timedelta
from math import inf, nan

from tests.tables import (
    ZONES,
    to_datetime,
    make_correction,
    make_monthly_row,
    ride,
    zone,
)

# Trips cluster around year and month boundaries and daylight-saving transitions.
BOUNDARY_TIMESTAMPS = (
    "2022-01-01 00:00",
    "2022-03-13 02:00",
    "2022-10-31 23:30",
    "2022-11-06 01:00",
    "2022-12-31 23:30",
)
LOCATION_IDS = (1, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 0, -5, 2**40, None)


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    trips = _generate_trips(rng)
    months = ("2022-12", "2022-12", "2023-01", "2022-03", "2021-05", "next month")
    return {
        "trips": trips,
        "monthly_trips": [
            make_monthly_row(
                rng.choice(months), trip | rng.choice([{}, {}, {"fare_amount": 9.0}])
            )
            for trip in rng.sample(trips, 900)
        ],
        "trip_corrections": _generate_corrections(rng, trips),
        "text_trips": _generate_exports(rng),
        "trip_feed": _generate_messages(rng),
        "zone_lookup": [
            *ZONES,
            zone(7, "South", "A"),
            zone(8, "South", 'Peñón, "Old" Dock '),
            zone(9, None, ""),
            zone(10, "South", "Unused"),
        ],
        "zone_revisions": _generate_revisions(rng),
        "zone_file_lines": _generate_csv_lines(),
    }


def _generate_trip(rng: random.Random, trip_id: int) -> dict:
    offset = timedelta(
        minutes=rng.randrange(-120, 120, 5), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    distance = rng.randrange(1, 80) / 16
    trip = ride(
        trip_id,
        to_datetime(rng.choice(BOUNDARY_TIMESTAMPS)) + offset,
        seconds=rng.choice([60, 60.5, 30, 300, 600, 900, 1800, 3600]),
        distance=distance,
        fare=3 + round(2 * distance) + rng.randrange(4),
        location=rng.choice(LOCATION_IDS),
        dropoff_location_id=rng.choice(LOCATION_IDS),
        vendor_id=rng.choice([1, 1, 2, None]),
        passenger_count=rng.choice([1, 2, 0, None]),
        payment_type=rng.choice(["card", " CARD ", "cash", "", " ", None]),
        store_and_fwd_flag=rng.choice(["N", "Y", None]),
        tip_amount=rng.choice([0.0, 2.5, nan, None]),
        remarks=rng.choice([None, "", 'said "thanks"\nand left']),
    )
    trip["loaded_at"] += timedelta(hours=rng.choice([0, 0, 0, 45, 46, 24 * 40]))
    anomalies = [
        {"pickup_datetime": None},
        {"dropoff_datetime": None},
        {"dropoff_datetime": trip["pickup_datetime"]},
        {"dropoff_datetime": trip["pickup_datetime"] - timedelta(minutes=5)},
        {"dropoff_datetime": trip["pickup_datetime"] + timedelta(days=3)},
        *(
            {"trip_distance": value}
            for value in (None, nan, 0.0, -1.0, 100.0, 2.0**-7, inf)
        ),
        *({"fare_amount": value} for value in (None, nan, 0.0, -7.0, 60.0, 500.0, 1e7)),
    ]
    return trip | rng.choice(anomalies) if rng.random() < 0.2 else trip


def _generate_trips(rng: random.Random) -> list[dict]:
    trips = [_generate_trip(rng, trip_id) for trip_id in range(1, 701)]
    hot_key_trip = ride(0, "2022-12-31 23:00", dropoff_location_id=1)
    duplicates = rng.choices(trips, k=60) + [hot_key_trip] * 150
    refunds = [
        trip | {"fare_amount": -(trip["fare_amount"] or 1)} for trip in duplicates[::3]
    ]
    trips += [
        trip | {"trip_id": 1000 + n}
        for n, trip in enumerate(duplicates + refunds + refunds[:9])
    ]
    trips += rng.choices(trips, k=100) + [hot_key_trip] * 300
    rng.shuffle(trips)
    return trips


def _generate_corrections(rng: random.Random, trips: list[dict]) -> list[dict]:
    changes = []
    for change_id in range(300):
        old_trip = rng.choice([trips[0], rng.choice(trips), ride(5000 + change_id % 7)])
        delay = timedelta(
            days=rng.choice([-1, 0, 2, 30]), microseconds=rng.choice([0, 0, 1])
        )
        change_type = rng.choice(
            ["upsert"] * 5 + ["delete", "delete", "review", "UPSERT", None]
        )
        new_trip = _generate_trip(rng, old_trip["trip_id"])
        changes.append(
            make_correction(
                change_id, old_trip["loaded_at"] + delay, change_type, new_trip
            )
        )
    changes += rng.choices(changes, k=60)
    rng.shuffle(changes)
    return changes


def _generate_exports(rng: random.Random) -> list[dict]:
    times = ["2022-03-13 02:30:00", " 2022-01-01T10:00:00.25 ", "", None]
    bad_times = ["2022-02-30 10:00:00", "2022-01-01", "2022-01-01 24:00:00", "N/A"]
    ids = ["7", " +007 ", "-1", " ", None]
    bad_ids = ["4.5", "1e2", "9" * 20, "٣", "7\n"]
    numbers = [
        "1.5",
        ".5",
        "5.",
        "-1E2",
        "1e999",
        "NaN",
        "inf",
        "12,50",
        "1f",
        "\t1",
        "",
        None,
    ]
    records = []
    for record_id in range(200):
        export_id = rng.choice([0, 0, 0, 1, 2, 3, 4, 5])
        records.append(
            {
                "record_id": record_id,
                "export_id": export_id,
                "pickup_datetime": rng.choice(times + bad_times * (export_id == 1)),
                "dropoff_datetime": rng.choice(
                    times + bad_times * (export_id in (1, 2))
                ),
                "passenger_count": rng.choice(ids + bad_ids),
                "trip_distance": rng.choice(numbers),
                "fare_amount": rng.choice(numbers),
                "pickup_location_id": rng.choice(ids + bad_ids * (export_id in (2, 3))),
            }
        )
    return records


def _generate_messages(rng: random.Random) -> list[dict]:
    valid_record = {
        "pickup_datetime": "2023-02-01T10:00:00",
        "dropoff_datetime": "2023-02-01T10:20:00",
        "trip_distance": 2,
        "fare_amount": 11.5,
        "pickup_location_id": 4,
    }
    edge_values = [
        None,
        "7",
        "",
        0,
        -1.5,
        4.0,
        True,
        [1],
        {"fare_amount": 1},
        "2023-02-01T10:20:00",
    ]
    edge_values += [
        "2023-02-01 10:00:00",
        "2023-02-30T10:00:00",
        "2023-02-01T10:00:00.5",
    ]
    valid_json = json.dumps(valid_record)
    payloads = [
        json.dumps(valid_record | {key: value})
        for key in [*valid_record, "device"]
        for value in edge_values
    ]
    payloads += [valid_json[:length] for length in range(0, len(valid_json), 11)]
    payloads += [
        None,
        "null",
        "7",
        "[]",
        "{}",
        f"[{valid_json}]",
        f" {valid_json}\n",
        str(valid_record),
    ]
    payloads += [
        valid_json + suffix
        for suffix in ("x", "]", "}", valid_json, f",{valid_json}", ',{"seal":1}]')
    ]
    payloads += [
        f'{{"vendor_id":"{unclosed},{valid_json[1:]}' for unclosed in ("1\n", "a\\q")
    ]
    messages = [
        {
            "message_id": message_id,
            "received_at": to_datetime("2023-01-31 23:00")
            + timedelta(minutes=message_id),
            "payload": payload,
        }
        for message_id, payload in enumerate(payloads)
    ]
    return messages + rng.choices(messages, k=60)


def _generate_revisions(rng: random.Random) -> list[dict]:
    return [
        {
            "revision_id": revision_id,
            "effective_at": to_datetime(rng.choice(BOUNDARY_TIMESTAMPS)),
            **zone(
                rng.choice([1, 2, 5, 0]),
                "North",
                rng.choice(["A", "A", "a", "N/A", ""]),
            ),
        }
        for revision_id in range(25)
    ]


def _generate_csv_lines() -> list[dict]:
    lines = [
        '0,"a header","that looks","like a record"',
        '1,"North","A","Core"',
        "2,North, B ,",
        '"3","South","Peñón, ""Old"" Dock","N/A"',
        '001,"North","A again",""',
        "",
        None,
        '4,"North","never closed,Core',
        '5,"North","too few"',
        '6,"North","too","many",',
        '-7,"North","signed","Core"',
        '1234567890,"North","long id","Core"',
        '8,"back\\slash","""",The "Yards" Gate',
    ]
    return [{"line_no": 10 + n, "line_text": line} for n, line in enumerate(lines)]
