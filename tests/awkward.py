"""Small source tables in which almost every row is an edge case. All data, including corrupt lines, is synthetic."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkiln.plans.logistics.schema import (
    DASHBOARD_VIEWS,
    EVENT_LAYOUT,
    LANDING_LINES,
    SHIPMENT_EVENTS,
)
from starkiln.plans.pharmacy.sales import (
    BRANCHES,
    PRODUCT_CHANGES,
    PRODUCTS,
    SALES_LINES,
)
from starkiln.plans.pizza.export import PIZZA_LINES
from starkiln.plans.shapes.report import SHAPE_RECORDS
from starkiln.sources.tables import SourceTable

HEADER = ",".join(EVENT_LAYOUT)

TIMES = [
    *(
        f"{year}-0{month}-{day:02} 10:{day:02}:00"
        for year in (2023, 2024)
        for month in (1, 6, 7)
        for day in (1, 2, 30)
    ),
    *(
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "2024-07-01 00:00:00",
        "2024-02-29 23:59:59",
    ),
    *(
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "1969-12-31 23:59:59",
        "9999-12-31 23:59:59",
    ),
    *(
        None,
        "",
        "2024-01-01",
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
    ),
    *(
        " 2024-01-01 10:01:00",
        "2024-01-01T10:01:00",
        "2024-1-1 10:01:00",
        "0000-01-01 00:00:00",
        "٢٠٢٤-01-01 10:01:00",
    ),
]
ASSET_IDS = [
    "T1",
    "T1",
    "T1",
    " T1",
    "T1\u3000",
    "\x1fT1\x85",
    "t1",
    "T1\u200b",
    "T2",
    "T3",
    "Ñ4",
    "",
    " ",
    None,
]
STATUSES = [
    "Delivered",
    "Delivered",
    "In Transit",
    "Delayed",
    " Delayed\t",
    "delivered",
    "",
    None,
]
TRAFFIC = ["Fluido", "Denso", "Desvío", "Desvi\u0301o", "\xa0", None]
REASONS = [None, None, "", " ", "Storm", "storm", 'Said "no", left', "x" * 3000]
NON_FINITE = [None, math.nan, math.inf, -math.inf]


def tables(seed: int = 7) -> dict[SourceTable, list[tuple]]:
    rng = Random(seed)
    return {
        SHIPMENT_EVENTS: _make_shipment_events(rng),
        LANDING_LINES: _make_landing_lines(rng),
        DASHBOARD_VIEWS: _make_views(),
        PIZZA_LINES: _make_pizza_lines(rng),
        SHAPE_RECORDS: _make_shapes(rng),
        SALES_LINES: _make_sales_lines(rng),
        PRODUCTS: [
            (product_id, *_make_product_attributes(rng))
            for product_id in (-1, 0, 1, 2, 3, 4, 5, 2**62)
        ],
        PRODUCT_CHANGES: _make_product_changes(rng),
        BRANCHES: _make_branches(),
    }


def write_tables(folder: Path, rows_by_source: dict[SourceTable, list[tuple]]) -> str:
    for source, records in rows_by_source.items():
        schema = to_arrow_schema(StructType.fromDDL(source.schema))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, record, strict=True)) for record in records], schema
        )
        pq.write_table(table, source.path(str(folder)))
    return str(folder)


def _make_event(rng: Random) -> tuple:
    def random_float(mean: float, *edge_cases: float) -> float | None:
        return (
            rng.choice([*NON_FINITE, *edge_cases])
            if rng.random() < 0.2
            else round(rng.gauss(mean, 5), 1)
        )

    def random_int(mean: int, *edge_cases: int) -> int | None:
        return (
            rng.choice([None, *edge_cases])
            if rng.random() < 0.2
            else mean + rng.randint(-3, 3)
        )

    return (
        rng.choice(TIMES),
        rng.choice(ASSET_IDS),
        random_float(-30, 0.0, -0.0, 90.0, -90.0, 90.1),
        random_float(-60, 0.0, 180.0, -180.0, -999.0),
        random_int(300, 9999, -1),
        rng.choice(STATUSES),
        0.1,
        rng.choice(NON_FINITE),
        rng.choice(TRAFFIC),
        random_int(20, 1440, -5),
        random_float(200, 1e9, 1e-9),
        random_int(4, 0),
        rng.choice(REASONS),
        random_float(80, 140.0),
        random_int(200, 2**40),
        rng.choice([0, 0, 0, 1, 1, 2, -1, None]),
    )


def _make_shipment_events(rng: Random) -> list[tuple]:
    loads = [
        ("a.csv", "2024-06-30T23:59:59"),
        ("b.csv", "2023-01-01"),
        ("B.csv", "2024-07-01"),
        ("c.csv", "2025"),
    ]
    row_ids = rng.sample(range(-1000, 2**40, 997), 500)
    rows = [(row_id, *_make_event(rng), *rng.choice(loads)) for row_id in row_ids]
    return rows + [
        (2**41 + index, *rows[0][1:-2], "only_repeats.csv", "2026")
        for index in range(250)
    ]


def _make_landing_lines(rng: Random) -> list[tuple]:
    numeric_edge_cases = [
        "NA",
        '"null"',
        '""',
        " 7 ",
        "+7",
        "007",
        "7.",
        ".5",
        "1e3",
        "1e999",
        " NA",
        " ",
        "\t7",
    ]
    numeric_edge_cases += [
        "7d",
        "0x1A",
        "Infinity",
        "1_000",
        '"21,5"',
        str(2**63 - 1),
        str(2**63),
        "٧",
        "TRUE",
    ]

    def format_field(value: object) -> str:
        text = "" if value is None or value in (math.inf, -math.inf) else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if '"' in text or rng.random() < 0.05
            else text
        )

    def make_line(header: str) -> str:
        values = dict(
            zip(EVENT_LAYOUT, map(format_field, _make_event(rng)), strict=True)
        )
        if rng.random() < 0.4:
            values[rng.choice(["Latitude", "Waiting_Time"])] = rng.choice(
                numeric_edge_cases
            )
        fields = [
            values.pop(name.strip('"'), rng.choice(["true", "False", "N/A"]))
            for name in header.split(",")
        ]
        line = ",".join(fields)
        malformed_lines = [
            header,
            "",
            "  ",
            "\t",
            ",".join(fields[:3]),
            line + ",",
            line + '"',
            '"' + line,
            '"a"b,' + line,
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.2 else line

    file_specs = {
        "A.CSV": (HEADER, 3),
        "A.csv.tmp": (HEADER, 3),
        "Z first.csv": (HEADER, 300),
        "extra.csv": (f'{HEADER},Sealed,"Note",Sealed,,asset_id,Asset_ID', 40),
        "few.csv": ('"Asset_ID",Waiting_Time,Timestamp', 40),
        "only_header.csv": (HEADER, 0),
        "reversed.csv": (",".join(reversed(EVENT_LAYOUT)), 40),
        "\uff5e.csv": ("nothing,known", 5),
        "\U0001f69a.csv": (HEADER, 5),
    }
    rows = []
    line_ids = rng.sample(range(-500, 2**50, 1009), 500)
    for file_name, (header, line_count) in file_specs.items():
        ids = sorted(line_ids.pop() for _ in range(line_count + 1))
        rows += [
            (ids[0], file_name, header),
            *((line_id, file_name, make_line(header)) for line_id in ids[1:]),
        ]
    rng.shuffle(rows)
    return rows


def _make_views() -> list[tuple]:
    view_filters = [
        (None, None, None, None),
        ([], [], [], []),
        ([None], None, None, None),
        (["T1", "T1", None, " T1", "gone"], ["Delayed"], None, None),
        (["", "T2"], ["", None], [2024, 2024], None),
        (None, ["Delivered", "In Transit"], None, [1, None, 7]),
        (None, ["lost"], None, None),
        (["T3"], None, [1999], [13]),
        (None, None, [None], None),
    ]
    return [(view_id, None, *filters) for view_id, filters in enumerate(view_filters)]


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=20) + rows[:1] * (len(rows) // 2)


def _make_pizza_lines(rng: Random) -> list[tuple]:
    dates = [
        "5/3/2024",
        "05-03-2024",
        "10/3-2024",
        "29/2/2024",
        "1/1/0001",
        "10/10/1582",
        "3/11/2024",
    ] * 3
    dates += [None, "", "29/2/2023", "12/25/2023", "2024-03-05", "5/3/24", " 5/3/2024"]
    dates += ["5/3/2024\n", "0/1/2024", "1/1/0000"]
    times = ["9:05:00", "09:05:00", "0:00:00", "2:30:00", "23:59:59"] * 3
    times += [
        None,
        "",
        "24:00:00",
        "9:05",
        "9:5:00",
        "9:05:60",
        "9:05:00 ",
        "9:05:00\n",
    ]
    sizes = [
        "S",
        "M",
        "L",
        "XL",
        "XXL",
        "l",
        " M",
        "Large",
        "",
        None,
        "\uff5e",
        "\U0001f355",
    ]

    def make_row(index: int) -> tuple:
        quantity = rng.choice([1, 1, 1, 2, 3, 40, 0, None])
        unit_price = rng.choice(
            [9.75, 12.0, 16.5, 20.25] * 4 + [*NON_FINITE, 0.0, -3.0]
        )
        total = rng.choice(
            [12.0 * (quantity or 1), 16.1, 0.1 + 0.2, 17.0] * 4 + [*NON_FINITE, -120.0]
        )
        order_id = rng.choice([None, *range(30)])
        date_and_time = rng.choice(dates), rng.choice(times)
        return (
            index * 3,
            order_id,
            "NA",
            quantity,
            *date_and_time,
            unit_price,
            total,
            rng.choice(sizes),
            None,
            "",
            "Menú",
        )

    return _with_duplicates(rng, [make_row(index) for index in range(-2, 200)])


def _make_shapes(rng: Random) -> list[tuple]:
    rows = [
        (
            rng.choice([None, "", "rombo", "Sin figura"]),
            rng.choice([None, "", "azul", " azul", "Azul", "Sin color"]),
            rng.choice([*NON_FINITE, 90.0, 90.000001, -4.0, 12.5, 1e12]),
        )
        for _ in range(120)
    ]
    return [*rows, ("rombo", "sin medida", math.nan)]


def _random_timestamp(rng: Random) -> datetime:
    timestamps = [
        datetime(2024, 7, 1),
        datetime(2024, 6, 30, 23, 59, 59, 999999),
        datetime(2024, 3, 10, 2, 30),
    ]
    timestamps += [
        datetime(2023, month, 5, hour) for month in (1, 4, 10, 12) for hour in (9, 17)
    ]
    return rng.choice(
        [
            *timestamps,
            datetime(1970, 1, 1),
            datetime(2024, 11, 5),
            datetime(2037, 12, 31),
        ]
    )


def _make_sales_lines(rng: Random) -> list[tuple]:
    def make_row(index: int) -> tuple:
        return (
            index * 11,
            rng.choice([1, 1, 1, 1, 2, 3, -1, 0, 2**62, 99, None]),
            rng.choice([1, 1, 1, 2, 3, 4, 5, 99, None]),
            rng.choice([None, None, *range(20)]),
            rng.choice([_random_timestamp(rng)] * 15 + [None]),
            rng.choice([1, 2, -1, 0, 2**31 - 1, None]),
            rng.choice(
                [
                    Decimal("0.10"),
                    Decimal("-0.10"),
                    Decimal("9999999999999999.99"),
                    None,
                ]
            ),
            _random_timestamp(rng),
        )

    return _with_duplicates(rng, [make_row(index) for index in range(-3, 400)])


def _make_product_attributes(rng: Random) -> tuple:
    return (
        rng.choice(["Gotas"] * 5 + [None, "\U0001f48a" * 50, "x" * 51]),
        rng.choice(["Lab A"] * 3 + ["LAB A", "", None]),
        rng.choice(["cosmético"] * 3 + ["cosmetico", None]),
    )


def _make_product_changes(rng: Random) -> list[tuple]:
    product_ids = [1, 1, 1, 2, 3, 77]
    rows = [
        (
            change_id,
            rng.choice(product_ids),
            _random_timestamp(rng),
            *_make_product_attributes(rng),
        )
        for change_id in range(60)
    ]
    return _with_duplicates(
        rng, [*rows, (60, 78, _random_timestamp(rng), None, None, None)]
    )


def _make_branches() -> list[tuple]:
    locations = [
        ("Norte", "Villa"),
        ("Sur", "Villa"),
        (None, "Norte"),
        ("Norte", None),
        (None, None),
        ("NORTE", "Villa "),
    ]
    rows = [
        (branch_id, "Botica", province, city)
        for branch_id, (province, city) in enumerate(locations, start=1)
    ]
    return [*rows, (7, "y" * 51, "Norte", "Villa"), (8, None, "", "")]
