"""Small tables of edge-case rows. All data, including the malformed lines, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
VECTOR = pa.list_(pa.float64())
LINE_COLUMNS = {"line_id": ID, "file_id": ID, "line_text": TEXT}

PRODUCTS = ["FEE"] * 12 + [
    "",
    "a",
    "A",
    "A ",
    "007",
    "7",
    "Ａ",
    "\U0001d400",
    *"BCDEFGHIJKLMNOP",
]
COUNTRIES = (
    ["Upper_Veldmark"] * 3 + ["Orsenia"] * 2 + ["orsenia", "Orsenia ", "", "all"]
)
TEXT_SAMPLES = [
    "",
    " ",
    "   ",
    "a",
    " a",
    "a ",
    "a  b",
    "a a a b",
    "A a, a",
    "a\tb",
    "a b",
    "b\t ",
    "é é",
    "\U0001d400 Ａ",
    "x" * 3000,
    "la " * 2000,
]
# Timestamps around the session time zone's DST gap and at week and year boundaries.
TIMESTAMPS = [
    datetime(2023, 1, 1),
    datetime(2023, 1, 2),
    datetime(2023, 2, 28, 23, 59, 59),
    datetime(2023, 3, 26, 2, 30),
    datetime(2023, 3, 26, 23, 59, 59),
    datetime(2023, 3, 27),
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 1, 1),
    None,
]
MALFORMED_INVOICES = [
    "",
    ",,,,,,,",
    "1,A,cut off,2",
    "invoice,product,description,quantity,ts,price,customer,country",
    "1;A;x;2;2024-01-02 10:00:00;1.5;7;Orsenia",
    "1,A,x, y,2,2024-01-02 10:00:00,1.5,7,Orsenia",
    "1,A,x,2,2024-01-02 10:00:00,1.5,7,Orsenia,",
]
QUANTITIES = ["1"] * 20 + [
    "+6",
    "0006",
    "0",
    "-0",
    "-2",
    "6.0",
    " 6",
    "6 ",
    "",
    "2147483647",
    "2147483648",
    "٦",
]
CUSTOMERS = [
    *map(str, range(25)),
    "+7",
    "007",
    "-3",
    "7.0",
    "",
    str(2**63 - 1),
    str(2**63),
]
SALE_TIMES = [
    "2024-01-02 10:00:00",
    "2024-01-05 00:00:00",
    "2024-02-29 23:59:59",
] * 6 + [
    "2024-02-30 10:00:00",
    "2024-01-02 24:00:00",
    "2024-01-02 10:00:60",
    "2024-1-2 10:00:00",
    "2024-01-02T10:00:00",
    "2024-01-02",
    "2024-01-02 10:00:00 ",
    "",
]
PRICES = ["1.5", "2", "+2.50", "-1", "2.", ".5", "1e3", "NaN", " 1", "n/a", ""]
MALFORMED_POINTS = [
    "",
    ",",
    " ",
    "x,y",
    "1,,2",
    ",1,2",
    "1,2, ",
    "1;2",
    "NaN,1",
    "-Infinity,1",
    "1e999,1",
    "1d,2",
    "0x10,1",
    ".,1",
    "1 2,3",
    "1,\t2",
]


def _ids(n: int, rng: random.Random) -> list[int]:
    """Generate sparse IDs in ascending order from a range that includes negative values."""
    return sorted(rng.sample(range(-(2**40), 2**62), n))


def _make_point_cloud(
    n: int, dimension: int, step: float, rng: random.Random, origin=0.0
) -> list:
    """Generate clustered points on a grid to produce distance ties.

    About a third of the points are identical, and a few are outliers.
    """
    centers = [[rng.randint(-900, 900) for _ in range(dimension)] for _ in range(12)]

    def sample_point() -> list[int]:
        if rng.random() < 1 / 3:
            return centers[0]
        spread = (
            rng.choice([2, 2, 2, 6, 30, 30, 200, 200])
            if rng.random() < 0.97
            else 90_000
        )
        return [coord + rng.randint(-spread, spread) for coord in rng.choice(centers)]

    return [[origin + step * coord for coord in sample_point()] for _ in range(n)]


def _make_invalid_vectors(dimension: int) -> list:
    prefix = [1.0] * (dimension - 1)
    non_finite_vectors = [
        [*prefix, value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [None, [], prefix, [*prefix, 1.0, 1.0], *non_finite_vectors]


def _format_vectors(vectors: list[list[float]]) -> list[str]:
    return [",".join(map(repr, v)) for v in vectors]


def _make_line_rows(files: list[list[str]], rng: random.Random) -> list[tuple]:
    rows = [
        (file_id, line)
        for file_id, lines in zip(_ids(len(files), rng), files)
        for line in lines
    ]
    return [(line_id, *row) for line_id, row in zip(_ids(len(rows), rng), rows)]


def _invoice_rows(rng: random.Random):
    choice = rng.choice
    rows = [
        (
            choice(["1", "R1", None]),
            choice([*PRODUCTS, None]),
            choice([*TEXT_SAMPLES[:-2], None]),
            choice([1, 1, 2, 5, 2**31 - 1, 0, -1, -5, None]),
            choice(TIMESTAMPS),
            choice([1.5, None]),
            choice([1] * 20 + [*range(40), -3, 2**62, None]),
            choice([*COUNTRIES, None]),
        )
        for _ in range(600)
    ]
    columns = {
        "invoice": TEXT,
        "product": TEXT,
        "description": TEXT,
        "quantity": pa.int32(),
    }
    columns |= {"ts": TIME, "price": pa.float64(), "customer_id": ID, "country": TEXT}
    return columns, rows + rows[:30]


def _invoice_feed(rng: random.Random):
    field_choices = (
        ["9"],
        [*PRODUCTS, "NEW"],
        ['"x"', " y ", ""],
        QUANTITIES,
        SALE_TIMES,
        PRICES,
        CUSTOMERS,
        COUNTRIES,
    )
    lines = [",".join(map(rng.choice, field_choices)) for _ in range(500)]
    valid_lines = ["1,A,x,2,2024-01-02 10:00:00,1.5,7,Orsenia"] * 2
    files = [
        lines[:200] + MALFORMED_INVOICES,
        lines[200:],
        lines[:200],
        MALFORMED_INVOICES,
        valid_lines,
    ]
    deadline = datetime(2024, 1, 5, 10)
    arrival_times = [deadline + timedelta(seconds=s) for s in (-90_000, 0, 1, 900_000)]
    rows = [
        (line_id, file_id, rng.choice(arrival_times), text)
        for line_id, file_id, text in _make_line_rows(files, rng)
    ]
    return {"line_id": ID, "file_id": ID, "arrived_at": TIME, "line_text": TEXT}, rows


def _text_lines(rng: random.Random):
    small_files = [[*rng.choices(TEXT_SAMPLES, k=3), f"w{i}"] for i in range(30)]
    return LINE_COLUMNS, _make_line_rows(
        [["  "], TEXT_SAMPLES, TEXT_SAMPLES, [""], *small_files], rng
    )


def _documents(rng: random.Random):
    texts = ["\n".join(rng.choices(TEXT_SAMPLES, k=4)) for _ in range(20)] + [
        "",
        "\n",
        "a\r\nb \n",
        None,
    ]
    rows = [(text, rng.choice(["en", "EN", "", None])) for text in texts] + [
        ("  \n ", "silent")
    ]
    return {"text": TEXT, "lang": TEXT}, rows


def _point_files(rng: random.Random):
    format_variants = [
        "+.5,2.",
        " 1.25E+01 , -3 ,,",
        "0,0",
        "-0,0.0",
        "1e-400,0",
        "1,2,3",
    ]
    files = [
        MALFORMED_POINTS
        + format_variants
        + _format_vectors(_make_point_cloud(150, 2, 0.5, rng)),
        MALFORMED_POINTS,
        ["4"],
        ["1,1"] * 9,
        _format_vectors([[float(i * i)] for i in range(7)]),
        _format_vectors([[float(i), 0.0] for i in range(6)]),
        _format_vectors(_make_point_cloud(30, 60, 0.25, rng)),
        _format_vectors(_make_point_cloud(40, 1, 0.1, rng)),
    ]
    return LINE_COLUMNS, _make_line_rows(files, rng)


def _weighted_points(rng: random.Random):
    weights = [1, 1, 1, 2, 7, 0, 0, 3_000_000_000, -1, None]
    point_sets = [
        [(v, rng.choice(weights)) for v in _make_point_cloud(n, 3, 0.5, rng)]
        for n in (150, 30, 12, 5)
    ]
    point_sets += [
        [(v, 0) for v in _make_point_cloud(9, 3, 0.5, rng)],
        [([1.0, 2.0, 3.0], 9)] * 8,
    ]
    point_sets += [
        [(v, 1) for v in _make_invalid_vectors(3)],
        [([float(i), 0.0, 0.0], 5) for i in range(5)],
    ]
    rows = [
        (set_id, *point)
        for set_id, points in zip(_ids(len(point_sets), rng), point_sets)
        for point in points
    ]
    columns = {"point_id": ID, "set_id": ID, "v": VECTOR, "weight": ID}
    return columns, [
        (point_id, *row) for point_id, row in zip(_ids(len(rows), rng), rows)
    ]


def _pickups(rng: random.Random):
    vectors = _make_point_cloud(700, 2, 0.00005, rng, 27.0)
    vectors += [
        [0.0, 0.0],
        [-0.0, 0.0],
        [1e30, 1.0],
        [2e30, 1.0],
        *_make_invalid_vectors(2),
    ]
    file_ids = [-(2**62)] * 10 + [3] * 6 + [5, 2**62]
    timestamps = TIMESTAMPS + [datetime(2023, 1, 2, 8)] * 9
    point_ids = _ids(len(vectors), rng)
    rows = [
        (i, rng.choice(file_ids), rng.choice(timestamps), v)
        for i, v in zip(point_ids, vectors)
    ]
    return {"point_id": ID, "file_id": ID, "ts": TIME, "v": VECTOR}, rows


def _depot_plans(rng: random.Random):
    plan_sizes = {"current": 8, "proposed": 5, "stands": 60, "single": 1, "Current": 2}
    rows = [
        (name, v)
        for name, n in plan_sizes.items()
        for v in _make_point_cloud(n, 2, 0.00005, rng, 27.0)
    ]
    rows += [("current", rows[0][1]), ("current", [-80.0, 170.0]), ("draft", None)]
    rows += [("stands", v) for v in _make_invalid_vectors(2)]
    columns = {"center_id": ID, "plan_name": TEXT, "v": VECTOR}
    return columns, [
        (center_id, *row) for center_id, row in zip(_ids(len(rows), rng), rows)
    ]


def _sensor_points(rng: random.Random):
    vectors = _make_point_cloud(600, 7, 1.0, rng) + _make_invalid_vectors(7)
    return {"point_id": ID, "v": VECTOR}, list(zip(_ids(len(vectors), rng), vectors))


def _sensor_lines(rng: random.Random):
    lines = _format_vectors(_make_point_cloud(500, 7, 1.0, rng))
    files = [
        lines[:20],
        ["1,2,3", *MALFORMED_POINTS],
        lines[20:] + [" 1, 2,3,4,5,6,7E0 ,"],
    ]
    return LINE_COLUMNS, _make_line_rows(files, rng)


def _embeddings(rng: random.Random):
    vectors = _make_point_cloud(40, 64, 0.001, rng) + _make_invalid_vectors(64)
    columns = {"vec_id": ID, "embedding": pa.list_(pa.float32())}
    return columns, list(zip(_ids(len(vectors), rng), vectors))


def _lineitem(rng: random.Random):
    part_keys = [*range(9), None]
    quantities = [1.0, 2.0, 3.0, 0.0, -1.0, math.nan, None]
    rows = [
        (rng.randrange(45), rng.choice(part_keys), rng.choice(quantities))
        for _ in range(400)
    ]
    return {"l_orderkey": ID, "l_partkey": ID, "l_quantity": pa.float64()}, rows


def _orders(rng: random.Random):
    rows = [(order_key, rng.choice([*range(22), None])) for order_key in range(40)]
    return {"o_orderkey": ID, "o_custkey": ID}, rows


def _customer(rng: random.Random):
    rows = [
        (customer_key, rng.choice([0, 0, 1, 1, 9, None])) for customer_key in range(20)
    ]
    return {"c_custkey": ID, "c_nationkey": ID}, rows


def _nation(rng: random.Random):
    return {"n_nationkey": ID, "n_name": TEXT}, [
        (0, "NORTH"),
        (1, "SOUTH"),
        (2, "EAST"),
    ]


TABLE_BUILDERS = [
    _invoice_rows,
    _invoice_feed,
    _text_lines,
    _documents,
    _point_files,
    _weighted_points,
    _pickups,
    _depot_plans,
    _sensor_points,
    _sensor_lines,
    _embeddings,
    _lineitem,
    _orders,
    _customer,
    _nation,
]


def write_edge_case_tables(
    output_dir: Path, n_rows: int | None = None, keep=(), seed: int = 1
) -> str:
    """Write each table to Parquet with its rows in random order.

    Tables not listed in ``keep`` are limited to ``n_rows`` rows.
    """
    for builder in TABLE_BUILDERS:
        table_name = builder.__name__.lstrip("_")
        rng = random.Random(seed)
        columns, rows = builder(rng)
        rows = rows if table_name in keep else rows[:n_rows]
        rng.shuffle(rows)
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)
