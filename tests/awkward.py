"""Small synthetic extracts with edge-case values, ties and duplicates."""

from __future__ import annotations

import csv
import io
import json
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import make_arrow_table, utc
from tillhouse.retail import CONTRACTS, CUSTOMERS, PRODUCTS, SALES
from tillhouse.sources.extracts import SCHEMAS

START = utc("2026-07-02 02:00")
MISSING_VALUES = [None, "", "NA", "#N/A N/A", "null"]
EDGE_CASE_TEXT = [
    " ",
    "Ash, Jr.",
    'say "hi"',
    '"',
    "two\nlines",
    "crlf\r\ninside",
    "lone\rreturn",
    "blank\n\nline",
    " padded ",
    "back\\slash\\",
    "#hash",
    "e\u0301 \u00e9 \U0001f33f",
    "na",
]
EDGE_CASE_DATES = [
    "2026-02-30",
    "0000-00-00",
    "9999-12-31",
    "1677-12-31",
    "2026-1-5",
    "20260105",
    "2026-01-05x",
    " 2026-01-05 ",
    "2026-01-05T23:30:00-05:00",
    "2026-01-05 any\ntext",
    "2026-01-05\n",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-1",
    "-0.5",
    "0.00004",
    "0.00005",
    "1e1",
    "+4.50",
    " 2 ",
    ".5",
    "3.",
    "inf",
]
EDGE_CASE_NUMBERS += ["1,5", "$4", "1e14", "\u0663", "2\n"]
TIMESTAMPS = [
    "2025-12-01",
    "2026-01-05",
    "2026-01-05 00:00:00.000001",
    "2026-01-04T19:00:00-05:00",
    "2026-01-20 02:05:38.364950+00:00",
    " 2026-03-01T00:00:00Z ",
    "2026-03-31 23:59:59",
    "2026-08-01",
]
DATES = [
    "2025-12-31",
    "2026-01-05",
    "2026-01-06",
    "2026-01-31",
    "2026-03-01",
    "2026-04-01",
]

# Maps each column to (typical values, edge-case values).
VALUES_BY_COLUMN = {
    "customer_id": (
        [f"C{n}" for n in range(25)] + ["C0"] * 10,
        ["c1", "C1 ", "\uff5e", "\U0001f33f"],
    ),
    "product_id": ([f"P{n}" for n in range(12)], ["p1", " P1", "P,1"]),
    "order_id": ([f"O{n}" for n in range(200)] + ["O0"] * 100, ["o1", " ", 'O"1']),
    "customer_name": (["Ash", "Birch"], EDGE_CASE_TEXT),
    "email": (
        [f"m{n}@shop.example" for n in range(300)],
        [" M1@Shop.Example ", " ", "none"],
    ),
    "state": (["TX", "CA"], ["tx", "TX "]),
    "signup_date": (DATES, EDGE_CASE_DATES),
    "order_date": (DATES, EDGE_CASE_DATES),
    "product_name": (["Red Kettle", "Big Spade"], EDGE_CASE_TEXT),
    "category": (["Kitchen", "Garden"], EDGE_CASE_TEXT),
    "quantity": (["1", "2", "2.5"], EDGE_CASE_NUMBERS),
    "unit_price": (["4.5", "4.50", "19.9999", "0.005"], EDGE_CASE_NUMBERS),
    "sales_channel": (["till", "web"], EDGE_CASE_TEXT),
    "loyalty_tier": (["starter", "premier"], [" "]),
    "effective_from": (
        TIMESTAMPS,
        ["NaT", "2026-01-05 24:00:00", "2026-01-05 10:00", "2026-02-30"],
    ),
    "effective_to": (TIMESTAMPS + [None] * 4, ["2026-01-05T00:00:00+18:01", "unknown"]),
    "is_current": (["True", "False"], ["TRUE", "1", "1.0", "yes", "True "]),
}


def generate_extracts(
    seed: int, allow_missing_keys: bool = True
) -> dict[str, list[tuple]]:
    """Generate rows for every extract. With ``allow_missing_keys=False`` the delivery passes its contracts."""
    rng = Random(seed)

    def generate_rows(
        columns: list[str], count: int, keyless: bool = allow_missing_keys
    ) -> list[tuple]:
        return [_generate_row(rng, columns, keyless) for _ in range(count)]

    def generate_snapshots(
        columns: list[str], days: list[int], count: int
    ) -> list[tuple]:
        initial = generate_rows(columns, count, keyless=False)
        snapshots = [
            initial,
            initial,
            initial[::-1],
            generate_rows(columns, count, keyless=True),
        ]
        snapshots += [
            generate_rows(columns, count, keyless=False),
            initial[: count // 2] + snapshots[2],
        ]
        return [
            (START + timedelta(days=day), *row)
            for day, snapshot in zip(days, snapshots, strict=True)
            for row in snapshot
        ]

    rows_by_table = {
        "raw_customers": generate_rows(CUSTOMERS.columns, 70),
        "raw_products": generate_rows(PRODUCTS.columns, 35),
        "raw_sales": generate_rows(SALES.columns, 500),
        "raw_sales_faulty": generate_rows(
            [*SALES.columns, "sales_channel"], 150, keyless=True
        ),
        "customer_snapshots": generate_snapshots(
            [*CUSTOMERS.columns, "loyalty_tier"], [0, 1, 2, 3, 5, 6], 40
        ),
        "product_snapshots": generate_snapshots(
            PRODUCTS.columns, [1, 2, 4, 5, 6, 8], 30
        ),
        "prior_dim_customer": generate_rows(
            [*CUSTOMERS.columns, "effective_from", "effective_to", "is_current"],
            90,
            keyless=True,
        ),
    }
    unchanged = [
        (*row, TIMESTAMPS[0], None, "True")
        for row in rows_by_table["raw_customers"][:10]
    ]
    rows_by_table["prior_dim_customer"][:0] = unchanged * 2
    tables = {
        name: [(7 * index - 20, *row) for index, row in enumerate(rows)]
        for name, rows in rows_by_table.items()
    }
    tables["order_changes"] = _generate_changes(rng)
    tables["landing_files"] = _files(rng)
    tables["audit_records"] = _generate_audit_records(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every extract as Parquet. Extracts missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_row(rng: Random, columns: list[str], keyless: bool) -> tuple:
    def sample_value(column: str) -> str | None:
        may_be_missing = keyless or column != columns[0]
        [pool] = rng.choices(
            [*VALUES_BY_COLUMN[column], MISSING_VALUES], [16, 3, may_be_missing]
        )
        return rng.choice(pool)

    return tuple(map(sample_value, columns))


def _generate_changes(rng: Random) -> list[tuple]:
    changes = [
        (
            change_id,
            rng.choice("IUUDd"),
            START + timedelta(seconds=rng.randrange(4)),
            START + timedelta(days=rng.randrange(4)),
            *_generate_row(rng, SALES.columns, keyless=True),
        )
        for change_id in range(200)
    ]
    return changes + rng.sample(changes, 40)


def _generate_file_text(rng: Random, columns: list[str]) -> str:
    header = list(columns)
    records = [
        list(_generate_row(rng, columns, keyless=True)) for _ in range(rng.randrange(5))
    ]
    defect_type = rng.randrange(12)
    if defect_type == 0:
        return rng.choice(["", "\ufeff", "\n\n"])
    if defect_type == 1:
        header = [name.upper() for name in header]
    elif defect_type == 2:
        header = [f" {name}" for name in header]
    elif defect_type == 3:
        header[-1] = ""
    elif defect_type == 4:
        header, records = header[::-1], [record[::-1] for record in records]
    elif defect_type == 5:
        header, records = [*header, header[0], "note"], [
            [*record, "", "x"] for record in records
        ]
    elif defect_type == 6:
        records = [rng.choice([record[:2], [*record, "surplus"]]) for record in records]
    line_ending = rng.choice(["\n", "\r\n", "\n\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
        [header, *records]
    )
    body = buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
    return rng.choice(["", "", "\ufeff", "\ufeff\r\n"]) + body


def _files(rng: Random) -> list[tuple]:
    columns_by_dataset = {
        name: contract.columns for name, contract in CONTRACTS.items()
    }
    file_records = []
    for store in range(4):
        for dataset, columns in {
            **columns_by_dataset,
            "returns": SALES.columns,
        }.items():
            contents = [_generate_file_text(rng, columns) for _ in range(3)]
            timestamps = [START + timedelta(days=i // 2) for i in range(10)]
            file_records += [
                (f"store{store}.csv", dataset, ts, rng.choice(contents))
                for ts in timestamps
            ]
    rng.shuffle(file_records)
    return [(file_id, *record) for file_id, record in enumerate(file_records)]


def _generate_audit_records(rng: Random) -> list[tuple]:
    records = []
    for run in range(40):
        job = rng.choice(["north", "north", "south"])
        started_at = START + timedelta(hours=11 * rng.randrange(12))
        for dataset in [*CONTRACTS, "Sales"]:
            for stage in rng.sample(
                ["bronze", "silver", "Silver"], rng.randrange(2, 4)
            ):
                payload = {
                    "invalid_rows": rng.choice([0, 1, 2, None, "1", 1.5]),
                    "duplicate_rows": rng.randrange(2),
                    "output_path": rng.choice(["a", "b", None]),
                    "reused_bronze_path": rng.choice(["a", "b", "c", None]),
                    "quarantine_path": rng.choice(EDGE_CASE_TEXT),
                    "errors": rng.choice([None, [], ["one"], ["one", "two"]]),
                    "nested": {"invalid_rows": 99},
                }
                valid_json = json.dumps(payload)
                bad_payloads = [
                    None,
                    "{}",
                    "",
                    valid_json[:-1],
                    valid_json[:20],
                    valid_json + "}",
                    f"[{valid_json}]",
                ]
                duration_micros = rng.choice([-1, 0, 5_000, 5_001, 100_000, 10_000_001])
                records.append(
                    (
                        f"run-{run}",
                        job,
                        dataset,
                        stage,
                        rng.choice(
                            ["SUCCESS"] * 5 + ["SKIPPED", "FAILED"] * 2 + ["failed"]
                        ),
                        *(
                            rng.choice(counts)
                            for counts in ([0, 10], [0, 8, 10], [0, 2])
                        ),
                        started_at,
                        started_at + timedelta(microseconds=duration_micros),
                        rng.choice([valid_json] * 15 + bad_payloads),
                    )
                )
    return records + rng.sample(records, 30)
