"""Small input tables for the tests. All names, dirty data and malformed files are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from railweave.operators.changes import STOP_VALUES
from railweave.operators.cleaning import STOP_FIELDS
from railweave.sources.deliveries import HEADER

START_TIME = datetime(2025, 3, 3)
_TEXT = pa.string()
_WHOLE = pa.int64()
_MOMENT = pa.timestamp("us", "UTC")
_TABLE_SCHEMAS = {
    "stops": {"row_ord": _WHOLE, **dict.fromkeys(STOP_FIELDS, _TEXT)},
    "stop_files": {
        "file_id": _WHOLE,
        "file_name": _TEXT,
        "delivered_at": _MOMENT,
        "csv_text": _TEXT,
    },
    "stop_updates": {
        "update_id": _WHOLE,
        **dict.fromkeys(["changed_at", "received_at"], _MOMENT),
        **dict.fromkeys(["change_kind", "line_name", "stop_no", *STOP_VALUES], _TEXT),
    },
    "line_palette": {"line_name": _TEXT, "color": _TEXT},
    "passenger_counts": {
        "report_id": _WHOLE,
        "station_name": _TEXT,
        "service_date": pa.date32(),
        "passengers": _WHOLE,
        "reported_at": _MOMENT,
    },
    "legacy_nodes": {"node_id": _WHOLE, "node_label": _TEXT},
    "legacy_edges": {"source_id": _WHOLE, "target_id": _WHOLE},
}

EDGE_CASE_NAMES = [
    "Hub [Change: Trunk, line 1,,Nowhere]",
    "HUB [change:trunk] [CHANGE: Trunk ]",
    "Hub (terminus)",
    "Hub [Change: Trunk",
    "Hub Change: Trunk",
    "[Change: Line 2]",
    "   ",
    ' Quay, "Old" \\ ',
    "Two\nLines [not\na note]",
    "Carriage\r\nReturn\r",
    "#Caf\u00e9\u00a0\u2003Est",
    "#Cafe\u0301 Est",
    "\U0001f689 Halt",
    "\uff28 Halt",
    "Long [Change: " + "line 3, " * 600 + "]",
]
INVALID_NUMBERS = [
    None,
    "",
    "-",
    "12a",
    "3,2",
    "4 km",
    "NaN",
    "Infinity",
    "1e999",
    "2d",
    "\t1",
    "1\n",
]
_DATES = [
    "01-02-1999",
    "29-02-2000",
    "15-06-2011",
    "29-02-2001",
    "1-2-1999",
    "planned",
    "",
    None,
]
_LAYOUTS = ["Elevated", "Elevated ", "UNDERGROUND", "At-Grade", " ", None]


def as_arrow(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the schema of the named input table."""
    schema = pa.schema(_TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name in _TABLE_SCHEMAS:
        pq.write_table(as_arrow(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def position(station: str) -> tuple[float, float]:
    """Return a deterministic latitude and longitude inside the service area for a station name."""
    rng = random.Random(station)
    return round(rng.uniform(28.1, 29.4), 5), round(rng.uniform(76.6, 78.4), 5)


def make_stops_from_routes(routes: Iterable[Sequence[str]]) -> list[tuple]:
    """Build clean stop rows from routes, each given as a list of station names."""
    stops = [
        (f"L{n}", i, name)
        for n, route in enumerate(routes)
        for i, name in enumerate(route)
    ]
    return [
        (row_ord, str(i + 1), name, str(i), line, None, None, *map(str, position(name)))
        for row_ord, (line, i, name) in enumerate(stops)
    ]


def add_dirty_rows(stops: list[tuple]) -> list[tuple]:
    """Reverse the rows and add reformatted duplicates and invalid rows, preserving the network."""
    rows = []
    for index, (_, stop_no, name, dist_km, line, *rest) in enumerate(reversed(stops)):
        dirty_rows = [
            (stop_no, f" {name.upper()}  [Change: {line}]", f"+{dist_km}.0", line),
            (stop_no, None, dist_km, line),
            (stop_no, "Ghost", dist_km, ""),
            ("12a", "Ghost", dist_km, line),
        ]
        rows += [
            (stop_no, name, dist_km, line, *rest),
            (*dirty_rows[index % len(dirty_rows)], *rest),
        ]
    return [(row_ord, *row) for row_ord, row in enumerate(rows)]


def make_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all input tables with nulls, invalid values, ties, duplicates and hot keys."""
    rng = random.Random(seed)
    stops = [_random_stop(rng) for _ in range(260)]
    stops += [
        ("1", name, "0", f"Own {name[:9]}", None, None, "28", "78.5")
        for name in EDGE_CASE_NAMES
    ]
    stops += [
        ("1", "Far Away", "0", "Lone", "01-01-1950", None, "29.5", "76.5"),
        *stops[:8],
    ]
    node_ids = [None, 1, 1, 1, 1, *range(2, 12)]
    return {
        "stops": [(3 * index, *stop) for index, stop in enumerate(stops)],
        "stop_files": _random_deliveries(rng),
        "stop_updates": _add_redeliveries(
            rng, [_random_update(rng, n) for n in range(150)]
        ),
        "line_palette": [
            ("Trunk", "#112233"),
            ("Line 1", "#445566"),
            ("line 2", "#778899"),
        ],
        "passenger_counts": _add_redeliveries(
            rng, [_random_report(rng, n) for n in range(200)]
        ),
        "legacy_nodes": [(rng.choice(node_ids), _random_name(rng)) for _ in range(20)]
        + [(50, "X")],
        "legacy_edges": [tuple(rng.choices([*node_ids, 99], k=2)) for _ in range(80)],
    }


def _random_name(rng: random.Random) -> str | None:
    regular_name = f"{rng.choice(['Stop', 'STOP', ' stop '])} {rng.randrange(45)}"
    return rng.choices(
        [regular_name, "Hub", rng.choice([*EDGE_CASE_NAMES, "", None])], [5, 3, 2]
    )[0]


def _random_number_text(rng: random.Random, value: float) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(INVALID_NUMBERS)
    signed_format = "-{}" if value == 0 else "{:+}"
    return rng.choice(["{}", "{}", " {} ", signed_format, "{:e}"]).format(value)


def _random_stop(rng: random.Random) -> tuple:
    line = rng.choice(
        ["Trunk"] * 7 + ["trunk ", "", None] + [f"Line {n}" for n in range(9)]
    )
    random_coords = (
        round(28.5 + rng.random() / 99, 4),
        round(77.2 + rng.random() / 99, 4),
    )
    lat, lon = rng.choices(
        [random_coords, (28.503, 77.203), (77.2, 28.5), (0, 0)], [12, 6, 1, 1]
    )[0]
    return (
        _random_number_text(rng, rng.randrange(30)),
        _random_name(rng),
        _random_number_text(rng, rng.randrange(-2, 40) / 8),
        line,
        rng.choice(_DATES),
        rng.choice(_LAYOUTS),
        _random_number_text(rng, lat),
        _random_number_text(rng, lon),
    )


def _random_update(rng: random.Random, update_id: int) -> tuple:
    stop_no, name, dist_km, line, *rest = _random_stop(rng)
    if update_id % 3 == 0:
        line = "Trunk"
        stop_no = rng.choice(["7", "07", "7.0"])
    changed_at = START_TIME + timedelta(minutes=20 * rng.randrange(30))
    delay = timedelta(seconds=rng.choice([-0.5, 3, 600, 600.000001, 90_000]))
    kind = rng.choices(["upsert", "delete", "Upsert", None], [12, 5, 1, 1])[0]
    return (
        update_id,
        changed_at,
        changed_at + delay,
        kind,
        line,
        stop_no,
        name,
        dist_km,
        *rest,
    )


def _random_report(rng: random.Random, report_id: int) -> tuple:
    service_date = rng.choice([None, *[date(2025, 3, n) for n in range(3, 8)]])
    passengers = rng.choice([None, -1, 0, 500, 500, rng.randrange(9_000)])
    return (
        report_id,
        _random_name(rng),
        service_date,
        passengers,
        START_TIME + timedelta(days=rng.randrange(3)),
    )


def _add_redeliveries(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=20) + rows[3:4] * 30
    rng.shuffle(rows)
    return rows


def _random_deliveries(rng: random.Random) -> list[tuple]:
    def quote_field(field: str | None) -> str:
        field = field or ""
        return '"' + field.replace('"', '""') + '"' if set(field) & set(',"') else field

    def make_records(count: int) -> list[str]:
        return [",".join(map(quote_field, _random_stop(rng))) for _ in range(count)]

    edge_case_records = [
        "1,Short,0,Trunk",
        "1,Long,0,Trunk,,,28.5,77,extra",
        '1,"Open,0,Trunk,,,28.5,77',
        '1,"Closed" early,0,Trunk,,,28.5,77',
        '1,Plain "quote",0,"Trunk","",,"28.5",77',
        "",
        " ",
        HEADER,
    ]
    files = [
        ("a.csv", 2, "\n".join([HEADER, *make_records(30), *edge_case_records])),
        ("a.csv", 1, "\n".join([HEADER, *make_records(5)])),
        ("b.csv", 1, "\r\n".join([HEADER, *make_records(5), ""])),
        ("c.csv", 1, "\n".join([HEADER, *make_records(4)])),
        ("a.csv", 3, HEADER.replace(",", ";")),
        ("b.csv", 1, "\ufeff" + "\r\n".join([HEADER, "", *make_records(9)])),
        ("d.csv", 1, None),
        ("c.csv", 2, HEADER),
        ("d.csv", 2, ""),
        ("e.csv", 1, "\n" + HEADER),
        ("b.csv", 0, "\n".join([HEADER, *make_records(2)])),
    ]
    return [
        (file_id, name, START_TIME + timedelta(hours=hour), text)
        for file_id, (name, hour, text) in enumerate(files, start=1)
    ]
