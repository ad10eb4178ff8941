"""A small edge-case dataset. All values are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rooftally.domain import ALLOWED_SOURCES, TYPICAL_SIZES
from rooftally.sources.tables import TABLE_SCHEMAS

COUNTRIES = ["Spain", "United Kingdom", "Netherlands"]
PLACE_NAMES = [
    *(None, "", " ", "\t\xa0", "N/A", "NONE", "null", " NA"),
    *(
        "l'hospitalet",
        "KING'S LYNN",
        "ÁVILA",
        "a\u0301vila",
        "3rd st.john",
        "\u3000Den  Haag ",
        "semi-detached",
    ),
    *(
        'say "hi", ok',
        "back\\slash\\",
        "two\nlines",
        "carriage\r\nreturn",
        "#hash",
        "🏡 house",
        "ｚ wide",
        "Zed",
    ),
]
NUMBER_STRINGS = [
    *(
        None,
        "",
        "NaN",
        "inf",
        "3d",
        "2f",
        "1,5",
        "85 m²",
        "1e999",
        "0x10",
        "1_000",
        "١٢",
        "\xa012",
        ".",
        "+",
        "1.2.3",
    ),
    *(
        "0",
        "-1",
        "-0",
        " 12 ",
        "\t7\n",
        "1e3",
        "+.5",
        "8.",
        "1",
        "8",
        "75",
        "120",
        "250000",
        "410000.5",
        "990000",
    ),
]
AMOUNT_STRINGS = [
    None,
    "on request",
    "-1.#IND",
    "€ 525.000 k.k.",
    "1.234,56",
    "-5",
    "85 m2",
    "€ 1.250.000",
    "9" * 400,
]
DATE_STRINGS = [
    *(
        None,
        "",
        "ayer",
        "2019-02-30",
        "17/03/2021",
        "0000-01-01",
        "2020-1-5",
        "2020-01-05x",
        "2020-01-05\t10:00",
    ),
    *(
        "2020-02-29",
        " 2021-07-04 ",
        "2018-04-28 00:00",
        "2022-08-05T23:40:05",
        "2024-01-06 any\nthing",
    ),
]
TYPES = [
    None,
    "D",
    "s",
    " d",
    "T",
    "F",
    "O",
    "semi-detached",
    "flat with terrace",
    "ÁTICO",
    "Casa o chalet",
    "woning",
]


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[tuple]], files: int = 1
) -> str:
    """Write each table to ``data_dir``, split across ``files`` Parquet files. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        path = data_dir / f"{name}.parquet"
        path.mkdir(parents=True)
        for part in range(files):
            pq.write_table(
                pa.Table.from_pylist(records[part::files], to_arrow_schema(schema)),
                path / f"{part}.parquet",
            )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate unordered rows for every table. Each large table has a hot key with about a third of its rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_row_numbers(count: int) -> list[int]:
        numbers = {-(2**63), 2**63 - 1, -1, 0}
        while len(numbers) < count:
            numbers.add(choice([0, 16_300, 2**33, -(2**40)]) + rng.randrange(count))
        return rng.sample(sorted(numbers), count)

    def skewed_id(cardinality: int) -> str | None:
        return (
            "0"
            if rng.random() < 1 / 3
            else choice([None, "", "NA", " 1 ", *map(str, range(cardinality))])
        )

    file_names = [
        "houses_ciudad_real.csv",
        "houses_álava.csv",
        "houses_a+b 100%_[x].csv",
        "houses_l'alt_camp.csv",
    ]
    return {
        "es_houses": [
            (
                n,
                choice(file_names),
                skewed_id(300),
                *rng.choices(PLACE_NAMES, k=4),
                choice(TYPES),
                *rng.choices(NUMBER_STRINGS, k=5),
            )
            + (choice(DATE_STRINGS), choice([*PLACE_NAMES, 'long, "quoted"\n' * 3000]))
            for n in random_row_numbers(300)
        ],
        "uk_transfers": [
            (
                n,
                skewed_id(100),
                choice(NUMBER_STRINGS),
                choice(DATE_STRINGS),
                choice(TYPES),
                "N",
                "F",
                *rng.choices(PLACE_NAMES, k=3),
            )
            + ("A", choice([None, "A", "A", "C", "D", "d"]))
            for n in random_row_numbers(300)
        ],
        "nl_houses": [
            (
                n,
                choice(PLACE_NAMES),
                choice(TYPES),
                choice(AMOUNT_STRINGS),
                *rng.choices(NUMBER_STRINGS, k=4),
            )
            for n in random_row_numbers(150)
        ],
        "price_index": [
            (
                choice([None, "NA", " Spain", *COUNTRIES[:2]]),
                choice([None, -4, 2019, 2020, 2022]),
            )
            + (
                choice([None, "q1", "Q1", "Q2", "Q4"]),
                choice([None, math.nan, math.inf, 0.0, 98.5, 101.25, 130.0]),
            )
            for _ in range(120)
        ],
        "listings": [
            _generate_listing(rng, n, skewed_id(500)) for n in random_row_numbers(900)
        ],
        "audit_logs": _generate_audit_logs(rng),
        **_generate_warehouse_tables(rng),
    }


def _generate_listing(
    rng: random.Random, row_no: int, property_id: str | None
) -> tuple:
    def sample_value(typical_values: Sequence, edge_cases: Sequence) -> object:
        return rng.choice(typical_values if rng.random() < 0.85 else edge_cases)

    invalid_numbers = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0, 0.5]
    return (
        row_no,
        property_id,
        sample_value(
            [*ALLOWED_SOURCES, "UK Land Registry"],
            [None, " ", "Other Feed", "\xa0dutch HOUSING dataset "],
        ),
        sample_value(COUNTRIES, [None, "", "SPAIN", "  Spain "]),
        sample_value(["Zed", "zed "], PLACE_NAMES),
        sample_value(["Centro"], PLACE_NAMES),
        sample_value(
            ["Villa", "Apartment"], [None, "", "semi-detached house", "Castle"]
        ),
        sample_value(
            [100_000.0 + 1_500 * step for step in range(200)],
            [*invalid_numbers, 103_000.0, 5e7],
        ),
        sample_value([100.0], [*invalid_numbers, 75.0, 12_000.0]),
        sample_value([rng.randrange(100_000, 900_000) / 100], invalid_numbers),
        sample_value([3.0], [*invalid_numbers, 40.0]),
        sample_value([2.0], invalid_numbers),
        None,
        sample_value(["Not available"], PLACE_NAMES),
        sample_value(
            [date(2018, 12, 25) + timedelta(days=61 * step) for step in range(30)],
            [None],
        ),
    )


def _generate_warehouse_tables(rng: random.Random) -> dict[str, list[tuple]]:
    city_names = ["Zed", "Ávila", "None", 'Say "Hi", Ok', "🏡 House", "Ｚ Wide"]
    cities = [
        (7 * index - 3, city_names[index % 6], COUNTRIES[index % 5 % 3])
        for index in range(14)
    ]
    neighborhoods = [
        (100 - index, ["Centro", "X" * 151][index % 9 == 8], cities[index % 14][0])
        for index in range(30)
    ]
    neighborhoods.append((5, "Stray", 4_000))
    facts = []
    for fact_id in rng.sample(range(-50, 2**34, 7_919), 1_200):
        neighborhood_id, _, city_id = (
            neighborhoods[0] if rng.random() < 1 / 3 else rng.choice(neighborhoods)
        )
        area = rng.choice([9_000.0, 0.0] + [float(size) for size in range(30, 300, 3)])
        price = round(
            rng.lognormvariate(8 + city_id % 4 / 4, 0.3) * min(area, 300),
            rng.choice([-4, -4, 2]),
        )
        foreign_keys = (
            city_id,
            rng.choice([neighborhood_id] * 20 + [90, 777]),
            *(rng.randrange(n) for n in (9, 4, 42)),
        )
        rooms = [rng.choice([None, 2.5, 1.0, 2.0, 3.0, 3.0, 4.0]) for _ in range(2)]
        lineage = f"PROP_{rng.randrange(900)}", datetime(
            2024, 3, 31, 2, 30, 15, 250_001
        )
        facts.append(
            (
                fact_id,
                *foreign_keys,
                *lineage,
                price,
                area,
                *rooms,
                round(price / area, 2) if area else -1.0,
            )
        )
    return {
        "dw_facts": facts,
        "seg_facts": [
            (*row[:6], row[0] % 5, *row[6:], 1e5 * (row[0] % 7)) for row in facts
        ],
        "seg_segments": [(3, "Luxury"), (1, "Luxury"), (2, "standard")],
        "dw_city": cities,
        "dw_neighborhood": neighborhoods,
        "dw_property_type": list(enumerate(TYPICAL_SIZES)),
        "dw_source": list(enumerate(ALLOWED_SOURCES[:2])),
        "dw_time": [
            (index, date(2018, 12, 25) + timedelta(days=61 * (index % 38)))
            for index in range(40)
        ],
    }


def _generate_audit_logs(rng: random.Random) -> list[tuple]:
    def generate_entry() -> object:
        counts = [None, 0, 5, 10, 10, 2**40, 1.5, "12", True, [3], 10**30]
        fields = {
            "timestamp": rng.choice(
                [
                    None,
                    "soon",
                    "2024-02-30T10:00:00",
                    "2024-03-31T02:30:00",
                    "2023-05-01T08:00:01.25",
                ]
            ),
            "phase": rng.choice(
                [None, "EXTRACT", "EXTRACT", "extract", "DIMENSION", "LOAD_SQL"]
            ),
            "source": rng.choice([None, "fact_properties", "dim_city"]),
            **{
                name: rng.choice(counts)
                for name in ("input_rows", "output_rows", "discarded_rows")
            },
            "reason": rng.choice(PLACE_NAMES),
            "details": {"note": "x"},
        }
        return rng.choice(
            [{name: value for name, value in fields.items() if rng.random() < 0.9}] * 15
            + [None, 7]
        )

    valid_logs = [
        json.dumps(
            {"pipeline_runs": [generate_entry() for _ in range(size)]},
            indent=rng.choice([None, 2]),
        )
        for size in range(30)
    ]
    malformed_logs = [
        None,
        "",
        "null",
        "{}",
        '{"pipeline_runs": 3}',
        valid_logs[9][:-1],
        valid_logs[9][:200],
        valid_logs[9] + "x",
        f"[{valid_logs[9]}]",
    ]
    logs = list(enumerate(valid_logs + malformed_logs))
    return logs + logs[20:34]
