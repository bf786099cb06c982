"""Small input tables of edge cases. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan

from meterwise.columns import MEASURES
from tests.support import day, make_raw_reading, write_tables

VALID_NUMBERS = {
    "7": 7.0,
    "5.": 5.0,
    ".5": 0.5,
    " 1.25  ": 1.25,
    "+2.0": 2.0,
    "-0.5": -0.5,
    "-0.0": 0.0,
    "1.5E+01": 15.0,
    "25e-1": 2.5,
    "1e-999": 0.0,
}
INVALID_NUMBERS = (
    *(
        None,
        "",
        " ",
        "?",
        " ?",
        ".",
        "-",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
        "9" * 400 + ".0",
    ),
    *(
        "1d",
        "0.5f",
        "0x1p3",
        "1,5",
        "1.2.3",
        "1e",
        "1 2",
        "1_0",
        "\t1.0",
        "1.0\n",
        "０.７",
    ),
)
INVALID_DATES = (
    *(
        None,
        "",
        "?",
        "31/02/2023",
        "29/02/2023",
        "00/01/2023",
        "01/13/2023",
        "01/01/23",
    ),
    *("2023-01-01", " 01/01/2023", "01/01/2023\n", "01/01/0000", "１/1/2023"),
)
INVALID_TIMES = (
    None,
    "",
    "24:00:00",
    "10:60:00",
    "10:00:60",
    "10:00",
    "10:00:00.5",
    "010:00:00",
)

HEADER = ";".join(["Date", "Time", *(name.capitalize() for name in MEASURES)])
VALID_LINE = "2/1/2023;7:5:0;3.0;0.1;238.0;12.6;0;1;17"


def write_all(output_dir) -> str:
    rng = random.Random(7)
    return write_tables(
        output_dir,
        meter_readings=meter_readings(rng),
        reading_files=[
            (i, 100 + i, day(i), f"export_{100 + i}.csv", text)
            for i, text in enumerate(make_file_texts())
        ],
        meters=[
            (1, "NYIS", 1),
            (2, "QARN", 2),
            (3, None, None),
            (4, "XANU", 9),
            (6, "unknown", 1),
        ],
        demand_responses=demand_responses(rng),
        weather_readings=weather_readings(rng),
        classifier_scores=classifier_scores(rng),
        regressor_scores=regressor_scores(rng),
    )


def meter_readings(rng: random.Random) -> list[tuple]:
    readings = []

    def add_reading(meter_id, ts, power=None, **overrides):
        power = round(rng.expovariate(1), 3) if power is None else power
        measures = {
            "voltage": f"{rng.gauss(240, 3):.2f}",
            "global_intensity": f"{abs(4 * float(power) + rng.gauss(0, 2)):.1f}",
            "sub_metering_3": str(rng.choice([0, 1, 17])),
        }
        readings.append((meter_id, ts, power, measures | overrides))

    # Meter 1 has a high volume of readings, including many with one timestamp from a stuck clock.
    for hour in range(0, 40 * 24, 4):
        add_reading(1, day(-5) + timedelta(hours=hour))
    for _ in range(120):
        add_reading(1, datetime(2000, 1, 1), delay=timedelta(days=8400))
    # Meter 2 never reports at midnight, has missing days and covers every kind of invalid value.
    for i in rng.sample(range(45), 30):
        add_reading(2, day(i + 0.5))
    for text in (*VALID_NUMBERS, *INVALID_NUMBERS):
        add_reading(2, day(rng.randrange(45) + 0.25), **{rng.choice(MEASURES): text})
    for text in INVALID_DATES:
        add_reading(2, day(3), date_text=text)
    for text in INVALID_TIMES:
        add_reading(2, day(3), time_text=text, voltage="?")
    # Meter 3 is constant, 4 has one reading, 5 is unregistered and 7 has only outages.
    for i in range(70):
        add_reading(3, day(i / 3), 0.1)
    add_reading(4, datetime(2024, 2, 29, 23, 59, 59))
    for i in range(4):
        add_reading(5, day(i))
        add_reading(7, day(i), **dict.fromkeys(MEASURES, "?"))
    # Meter 6 has duplicates, corrections and late arrivals at and just past the 24-hour boundary.
    fixed_measures = {"voltage": "240", "global_intensity": "0", "sub_metering_3": "1"}
    add_reading(6, day(1), 1.5, **fixed_measures)
    add_reading(
        6,
        day(1),
        "1.500",
        delay=timedelta(days=40),
        date_text="2/1/2023",
        **fixed_measures,
    )
    add_reading(
        6,
        day(1),
        1.5,
        delay=timedelta(days=20),
        **fixed_measures | {"global_intensity": "-0.0"},
    )
    add_reading(6, day(2), 2.5, delay=timedelta(hours=24))
    add_reading(6, day(2), 3.5, delay=timedelta(hours=24, microseconds=1))
    add_reading(6, day(2), delay=timedelta(days=3), voltage="?")
    add_reading(6, day(3), delay=timedelta(hours=-2))

    rng.shuffle(readings)
    return [
        make_raw_reading(10**10 + i, meter_id, ts, power, **overrides)
        for i, (meter_id, ts, power, overrides) in enumerate(readings)
    ]


def make_file_texts() -> list[str | None]:
    second_line = VALID_LINE.replace("7:5:0", "06:00:00")
    valid_csv = f"{HEADER}\n{VALID_LINE}\n{second_line}\n"
    return [
        valid_csv,
        valid_csv,
        valid_csv.rstrip(),
        valid_csv.upper().replace(";", ",").replace("\n", "\r\n"),
        valid_csv.replace(";", "\t"),
        valid_csv.replace(";", "|"),
        "\ufeff" + valid_csv,
        f"﻿\r\n\n{HEADER}\n\n{VALID_LINE}\r\n\r\n \n{VALID_LINE}\n{HEADER}\n",
        f"{HEADER}\n{VALID_LINE};9\n{VALID_LINE[:20]}\n;;;;;;;;",
        f"{HEADER}\n{VALID_LINE.replace('3.0', '?')}\n{VALID_LINE.replace('2/1', '31/2')}\n{VALID_LINE[:-2]}\n",
        "voltage;TIME;date\n240.5;00:00:00;01/01/2023\n",
        f"{HEADER};Frequency\n{VALID_LINE};50.0\n{VALID_LINE};n/a\n",
        f"{HEADER};VOLTAGE\n{VALID_LINE};1.0\n",
        "Date;Voltage;voltage\n01/01/2023;240;241\n",
        "date,time;voltage\n01/01/2023,00:00:00;240\n",
        "date;time\n01/01/2023;00:00:00\n",
        "nothing to split\nat all\n",
        HEADER,
        "\n\r\n",
        "\ufeff",
        "",
        None,
        "\n".join(
            [
                HEADER,
                *(f"{day(n / 1440):%d/%m/%Y;%T};{n};0;9;4;0;1;1" for n in range(9000)),
            ]
        ),
    ]


def payload(*items: dict) -> str:
    return json.dumps({"response": {"total": len(items), "data": items}})


def item(period, value, respondent="NYIS") -> dict:
    return {"period": period, "respondent": respondent, "value": value, "units": "MWh"}


def demand_responses(rng: random.Random) -> list[tuple]:
    def make_daily_items(respondent, day_offsets):
        return [
            item(f"{day(n):%Y-%m-%d}", rng.randrange(100, 900), respondent)
            for n in day_offsets
        ]

    valid = payload(*make_daily_items("NYIS", [n for n in range(-3, 30) if n % 6]))
    other_respondents = payload(
        *make_daily_items("QARN", range(20, 5, -2)),
        *make_daily_items("nyis", [1]),
        *make_daily_items(None, [2]),
    )
    revised = payload(
        item("2023-01-02", "1"), item("2023-01-02", 2.5), item("2023-01-03", None)
    )
    tied = payload(
        item("2023-01-04", "n/a"), item("2023-01-02", " 3e2 "), item("2023-01-02", 7)
    )
    older = payload(
        item("2023-01-05", "1"), {"period": "2023-12-31", "respondent": "NYIS"}
    )
    edge_case_periods = payload(
        *(item(p, 1) for p in (None, "", "2023-02-30", "2023-1-9", "2023-01-09"))
    )
    edge_case_values = payload(
        item("2023-01-10T0", 1), item("2023-01-10", True), item("2023-01-11", [1])
    )
    responses = [
        (day(31), 200, valid),
        (day(32), 200, other_respondents),
        (day(40), 200, revised),
        (day(40), 200, tied),
        (day(20), 200, older),
        (day(50), 200, edge_case_periods),
        (day(50), 200, edge_case_values),
        (day(60), 503, valid),
        (day(60), None, valid),
        (day(60), 200, valid[:-1]),
        (day(60), 200, valid[: len(valid) // 2]),
        (day(60), 200, valid + "}"),
        (day(60), 200, valid + " and more"),
        (day(60), 200, valid.replace('"', "'")),
        (day(60), 200, "<html>made-up gateway error</html>"),
        (day(60), 200, '{"response": {"data": "none"}}'),
        (day(60), 200, '{"response": {}}'),
        (day(60), 200, payload()),
        (day(60), 200, None),
    ]
    return [(i, *response) for i, response in enumerate(responses)]


def weather_readings(rng: random.Random) -> list[tuple]:
    def maybe_corrupt(value):
        return rng.choice([None, nan, inf]) if rng.random() < 0.06 else round(value, 1)

    rows = [
        (
            i,
            1 + i % 2,
            None if i % 37 == 0 else day(0) + timedelta(hours=rng.randrange(900)),
            maybe_corrupt(rng.gauss(10, 6)),
            maybe_corrupt(rng.uniform(20, 110)),
            maybe_corrupt(rng.uniform(0, 9) if i % 2 else 3.3),
        )
        for i in range(300)
    ]
    return rows + rows[:20] + [rows[1]] * 100


def classifier_scores(rng: random.Random) -> list[tuple]:
    scorers = {
        "fine": lambda actual: rng.betavariate(2 + actual, 3 - actual),
        "Fine": lambda actual: round(rng.betavariate(3 - actual, 2 + actual), 1),
        "constant": lambda actual: 0.5,
        "año": lambda actual: rng.choice(
            [0.29, 0.07, 0.57, -0.0, 0.0, 1.0, -3.0, 1e300]
        ),
    }
    records = [
        (name, rng.choice([0, 1, 7, None]), actual, scorer(actual))
        for name, scorer in scorers.items()
        for actual in rng.choices([0, 1], k=200 if name == "fine" else 60)
    ]
    records += [
        ("one_class", 0, 1, 0.9),
        ("one_class", 1, 1, 0.8),
        ("missed", None, 0, 0.9),
    ]
    records += [("fine", 9, 0, 0.4), ("fine", 0, -1, 0.4), ("fine", 0, None, 0.4)]
    records += [
        (name, 0, 1, score)
        for name in ("fine", "unusable")
        for score in (None, nan, -inf)
    ]
    rows = [
        (i, name, fold, day(rng.uniform(0, 70)), actual, score)
        for i, (name, fold, actual, score) in enumerate(records)
    ]
    return rows + rows[::9]


def regressor_scores(rng: random.Random) -> list[tuple]:
    actuals = [rng.uniform(0, 4) for _ in range(12)]
    predictions = [value + rng.gauss(0, 0.2) for value in actuals]
    records = [
        *(
            (1, family, *pair)
            for family in ("ridge", "tree")
            for pair in zip(actuals, predictions)
        ),
        *((1, "linear", value, 2.0) for value in actuals),
        *((1, "baseline", value, value) for value in actuals),
        *(
            (2, family, 0.1, prediction)
            for family, prediction in [("knn", 0.1), ("tree", 0.2)] * 3
        ),
        *((3, "boosted", value, 1e4) for value in actuals),
        *((3, "forest", *pair) for pair in [(None, 1.0), (1.0, nan), (inf, 1.0)]),
        (4, "Linear", 1.0, 1.0),
    ]
    rows = [(i, *row) for i, row in enumerate(records)]
    return rows + rows[-20::3]
