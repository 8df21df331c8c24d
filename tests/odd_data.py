"""Generate a small, skewed dataset: nearly every row is an edge case, and one hot key holds a third of each table.

All data is synthetic and deliberately corrupted for testing.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests import tables

EDGE_CASE_INTEGERS = [
    "",
    "NULL",
    "1.0",
    "1e1",
    "+2",
    "007",
    "-0",
    "\t3 ",
    "٣",
    "1_0",
    "9223372036854775808",
    "5000000001",
]
EDGE_CASE_NUMBERS = [
    "",
    "NaN",
    "inf",
    "$5",
    "1.2E3",
    "-0.5",
    ".5",
    "7.",
    "+1e-2",
    "0.00005",
    "0.00004",
    "1e14",
    " 9 ",
    "1d",
]
EDGE_CASE_SHORT_DATES = [
    "",
    "2/30/23",
    "02/03/23",
    "2/29/24",
    "13/1/23",
    "2023-01-02",
    "1/2/2023",
    " 1/2/99\t",
]
EDGE_CASE_DATE_IDS = [
    "20240230",
    "2024-01-02",
    "2024012",
    "202401021",
    " 20240102",
    "00000101",
    "NULL",
    "",
]
NAMES = [
    "Ana",
    "ana",
    " Ana\t",
    "",
    "NULL",
    "null ",
    "Éloi",
    "夜 🎬",
    "Ａ",
    "a#b",
    "x" * 41,
    "\xa0Ana",
]
TOKENS = [
    "Planet,",
    "planet",
    "l'Étoile",
    "e\u0301toiles",
    "moon",
    "ΚΟΣΜΟΣ ",
    "İİİ",
    "no\xa0break",
    "—",
    "🎬",
    "Ａ",
]
GENRES = ["Drama", "Drama", " Drama ", "drama", "Épopée", "Crime", "", "Null"]
FLAGS = ["1", "1", "0", "0", " 1\t", "true", "01", "", "NULL"]
CONTENT_TYPES = ["Film", "Film", " FILM ", "Series", "Short", ""]
START_TIME = datetime(2024, 2, 20)


class DirtyDataGenerator(random.Random):
    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.2
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def key(self, keys: int) -> int:
        """Return the hot key 1 with probability 1/3, otherwise a random key in `range(keys)`."""
        return 1 if self.random() < 1 / 3 else self.randrange(keys)

    def nullable(self, row: dict, *non_null_columns: str) -> dict:
        return {
            name: (
                None if name not in non_null_columns and self.random() < 0.06 else value
            )
            for name, value in row.items()
        }

    def repeated(self, rows: list) -> list:
        with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 10)
        )
        return self.sample(with_duplicates, len(with_duplicates))

    def damaged(self, lines: list[str], delimiter: str, header: str) -> list[str]:
        def make_corrupt_variants(line: str) -> list[str]:
            truncated = line[: self.randrange(len(line))]
            return [
                truncated,
                line + delimiter,
                line + delimiter * 2,
                f"{line}{delimiter} ",
                f"{line}{delimiter}x",
                line.removesuffix(delimiter),
            ]

        extra_lines = [header, "", " \t", delimiter * 10, f" {header}"]
        return [
            header,
            *self.repeated(
                [self.mostly(line, make_corrupt_variants(line), 0.15) for line in lines]
                + extra_lines
            ),
        ]


def _generate_corpus_lines(rng: DirtyDataGenerator) -> list[dict]:
    def generate_line() -> str:
        return "".join(
            rng.choice(["", " ", "\t", "  ", "\x0b", "\f"]) + token
            for token in rng.choices(TOKENS, k=6)
        )

    files = {
        f"text-{index}.txt": [
            rng.mostly(generate_line(), ["", "  "]) for _ in range(60)
        ]
        for index in range(3)
    }
    return tables.make_line_rows(files | {"short.txt": ["a b"]})


def _generate_retail_lines(rng: DirtyDataGenerator) -> list[dict]:
    quoted_values = [
        '"Lee, Ana"',
        '"a ""b"", c"',
        '""',
        '""""',
        '" Ana "',
        '"open',
        '"shut"x',
        ' "late, quote"',
        '12" nail',
    ]
    lines = [
        tables.make_sale_line(
            row_id=rng.mostly(row_id, EDGE_CASE_INTEGERS),
            order_id=rng.mostly(f"O{rng.key(60)}", NAMES),
            order_date=rng.mostly(
                f"{rng.randint(1, 2)}/{rng.randint(1, 3)}/23", EDGE_CASE_SHORT_DATES
            ),
            product_id=rng.mostly(f"P:{rng.key(9)}", NAMES),
            customer_id=rng.key(150),
            postal_code=rng.choice(["01000", "1000", ""]),
            **{
                name: rng.mostly(rng.choice(NAMES), quoted_values, 0.1)
                for name in ("customer_name", "state", "category")
            },
            **{
                name: rng.mostly(rng.randint(-99, 400) / 4, EDGE_CASE_NUMBERS)
                for name in ("sales", "quantity", "profit")
            },
        )
        for row_id in range(400)
    ]
    dirty_lines = rng.damaged(lines, ",", tables.make_sale_line(row_id="Row ID"))
    return tables.make_line_rows(
        {"b.csv": dirty_lines[:300], "a.csv": dirty_lines[300:]}
    )


def _generate_order_lines(rng: DirtyDataGenerator) -> list[dict]:
    customers = [
        tables.make_customer_line(
            c_custkey=rng.mostly(rng.key(40), EDGE_CASE_INTEGERS),
            c_name=rng.choice(NAMES),
            c_mktsegment=rng.choice(NAMES[:4]),
            c_comment=rng.choice(["", "x"]),
        )
        for _ in range(60)
    ]
    orders = [
        tables.make_order_line(
            o_orderkey=rng.mostly(order_key, EDGE_CASE_INTEGERS),
            o_custkey=rng.mostly(rng.key(30) * 2 - 1, EDGE_CASE_INTEGERS),
            o_totalprice=rng.mostly(
                rng.choice(["1.005", "1.00495", "12", "1e10"]), EDGE_CASE_NUMBERS
            ),
            o_orderdate=rng.choice(
                ["2023-01-02", "2024-02-29", "2023-02-29", "2023-1-2", ""]
            ),
            o_shippriority=rng.mostly(0, EDGE_CASE_INTEGERS),
            o_comment=" ".join(rng.choices([*TOKENS, '"'], k=rng.randrange(4))),
        )
        for order_key in range(200)
    ]
    files = {
        "orders-1.tbl": rng.damaged(orders, "|", "Order ID|x"),
        "notes.tbl": orders[:3],
    }
    return tables.make_line_rows(
        files | {"customers-1.tbl": rng.damaged(customers, "|", "Customer ID|x")}
    )


def _generate_export_lines(rng: DirtyDataGenerator) -> list[dict]:
    viewings = [
        tables.make_viewing_line(
            viewing_id=rng.mostly(rng.randrange(40), EDGE_CASE_INTEGERS),
            member_id=rng.mostly(rng.key(25), EDGE_CASE_INTEGERS),
            title_id=rng.mostly(rng.key(40) * 3, EDGE_CASE_INTEGERS),
            start_date_id=rng.mostly("20240229", EDGE_CASE_DATE_IDS),
            start_hour_id=rng.mostly(rng.randint(-1, 24), EDGE_CASE_INTEGERS),
            watch_seconds=rng.mostly(
                rng.randint(-20, 90) * 10 ** rng.randrange(7), EDGE_CASE_NUMBERS
            ),
            is_complete=rng.choice(FLAGS),
            viewing_cost=rng.mostly("0.1234", EDGE_CASE_NUMBERS),
        )
        for _ in range(500)
    ]
    titles = [
        tables.make_title_line(
            title_id=rng.mostly(rng.key(45) * 3, EDGE_CASE_INTEGERS),
            title_name=rng.mostly(
                rng.choice(NAMES), ["One, Two", "A,Short,Tale", "Film, , x"]
            ),
            content_type=rng.choice(CONTENT_TYPES),
            main_genre=rng.choice(GENRES),
            secondary_genres=rng.mostly("NULL", ["Crime, Drama", "Film,,Short"]),
            runtime_minutes=rng.mostly(rng.randint(-9, 150), EDGE_CASE_INTEGERS, 0.4),
            added_date=rng.mostly("2023-01-02", ["", " ", "2023-02-30", "soon"]),
        )
        for _ in range(160)
    ]
    members = [
        tables.make_member_line(
            member_id=rng.mostly(rng.key(22), EDGE_CASE_INTEGERS),
            country=rng.choice(NAMES),
        )
        for _ in range(70)
    ]
    lines_by_file = {
        "viewings-1": viewings,
        "titles-1": titles,
        "members-1": members,
        "locations": members,
        "x": viewings[:9],
    }
    return tables.make_line_rows(
        {
            f"{stem}.csv": rng.damaged(lines, ",", "id_x,y")
            for stem, lines in lines_by_file.items()
        }
    )


def _generate_viewings(rng: DirtyDataGenerator) -> list[dict]:
    versions = {}
    for _ in range(900):
        day = START_TIME + timedelta(rng.randrange(30))
        hour = rng.randint(-1, 24)
        load_delay = timedelta(
            hours=hour + rng.choice([1, 48, 49, 500]), microseconds=rng.randrange(2)
        )
        row = {
            "viewing_id": rng.key(1200),
            "member_id": rng.key(60),
            "title_id": rng.mostly(rng.key(30) * 5, [5_000_000_001, -4], 0.05),
            "device_id": rng.randrange(6000),
            "location_id": rng.key(9),
            "start_date_id": rng.mostly(
                f"{day:%Y%m%d}", [*EDGE_CASE_DATE_IDS, "20241115", "20241230"], 0.1
            ),
            "start_hour_id": hour,
            "watch_seconds": rng.mostly(
                rng.randint(-2, 9) * 450.5,
                [float("nan"), float("inf"), -float("inf")],
                0.1,
            ),
            "is_complete": rng.choice(FLAGS),
            "viewing_cost": Decimal(rng.randint(-9, 999)) / 10_000,
            "loaded_at": day + load_delay,
        }
        versions[row["viewing_id"], row["loaded_at"]] = rng.nullable(
            row, "viewing_id", "loaded_at"
        )
    return rng.repeated(list(versions.values()))


def _add_delivery_metadata(rng: DirtyDataGenerator, rows: list[dict]) -> list[dict]:
    """Add an increasing `record_no` and an out-of-order `loaded_at` to dimension rows, nulling other fields at random."""
    return [
        rng.nullable(row)
        | {
            "record_no": 3 * i,
            "loaded_at": START_TIME + timedelta(minutes=30 * rng.randrange(1200)),
        }
        for i, row in enumerate(rows)
    ]


def _generate_titles(rng: DirtyDataGenerator) -> list[dict]:
    rows = [
        {
            "title_id": rng.mostly(rng.key(34) * 5, [5_000_000_001, -4], 0.08),
            "title_name": rng.choice(NAMES),
            "content_type": rng.choice(CONTENT_TYPES),
            "main_genre": rng.choice(GENRES),
            "secondary_genres": ",".join(rng.choices(GENRES, k=rng.randrange(4))),
            "runtime_minutes": rng.choice([None, 0, -5, 1, 90, 2_000_000_000]),
            "is_original": rng.choice(FLAGS),
            "added_date": START_TIME.date() + timedelta(rng.randint(-30, 30)),
        }
        for _ in range(100)
    ]
    return _add_delivery_metadata(rng, rows)


def _generate_members(rng: DirtyDataGenerator) -> list[dict]:
    rows = [
        {
            "member_id": rng.key(70),
            "country": rng.mostly("Ana", NAMES, 0.4),
            "plan": rng.mostly("solo", ["duo", " duo ", "NULL"], 0.3),
            "status": rng.mostly(
                "active", ["cancelled", " cancelled", "Cancelled", "paused"], 0.3
            ),
            "age": rng.choice([-1, 17, 18, 24, 25, 49, 50, 120, 121]),
            "age_band": rng.choice(["18-24", " 25-34", "35-49", "50+", "50", "NULL"]),
            "tenure_months": rng.mostly(12, [-1, 0, 600, 601]),
            "signup_date": date(2023, 12, 31) + timedelta(rng.randrange(100)),
        }
        for _ in range(180)
    ]
    return _add_delivery_metadata(rng, rows)


def _generate_locations() -> list[dict]:
    locations = [
        ("A", "North", "+05:30"),
        ("A", "North", " -03:30 "),
        (" A", None, "+00:00"),
        (None, "South", "-00:30"),
        ("NULL", "south", "+99:99"),
        ("", "South", "+5:30"),
        ("B", "South", None),
    ]
    return [
        dict(zip(("country", "region", "utc_offset"), location), location_id=i)
        for i, location in enumerate(locations)
    ]


def _generate_order_rows(rng: DirtyDataGenerator) -> list[dict]:
    rows = [
        {
            "row_id": row_id,
            "order_id": rng.mostly(f"O{rng.key(40)}", NAMES, 0.1),
            "order_date": date(2022, 12, 25)
            + timedelta(rng.randrange(12) + rng.choice([0, 364, 650])),
            "ship_date": rng.mostly(f"1/{rng.randint(1, 9)}/24", EDGE_CASE_SHORT_DATES),
            "customer_id": rng.mostly(f"K{rng.key(50)}", NAMES),
            "product_id": rng.mostly(f"P:{rng.key(25)}", NAMES),
            "sub_category": rng.choice(NAMES[:8]),
            **{
                name: rng.choice(NAMES[:4])
                for name in ("ship_mode", "region", "state", "category")
            },
            **{name: Decimal(rng.randint(-5, 20)) / 4 for name in ("sales", "profit")},
            "discount": Decimal(rng.randrange(4)) / 10,
        }
        for row_id in range(500)
    ]
    return rng.repeated([rng.nullable(row, "row_id") for row in rows])


def _generate_completion_model(
    rng: DirtyDataGenerator, titles: list[dict], members: list[dict]
) -> list[dict]:
    level_sources = {"main_genre": titles, "country": members, "main_device": members}
    features = [
        *level_sources,
        "title_id",
        "member_id",
        "intercept",
        "runtime_minutes",
        "age",
        "Age",
        "unknown",
    ]
    rows = [
        {
            "record_no": record_no,
            "feature": (feature := rng.choice(features)),
            "title_id": rng.choice(titles)["title_id"],
            "member_id": rng.choice(members)["member_id"],
            "level": rng.choice(level_sources.get(feature, [{}])).get(feature),
            "weight": rng.choice(
                [rng.gauss(0, 0.02)] * 8 + [float("nan"), float("inf")]
            ),
        }
        for record_no in range(400)
    ]
    return [rng.nullable(row, "record_no") for row in rows]


def write_dirty_tables(data_dir: Path, seed: int = 1) -> str:
    rng = DirtyDataGenerator(seed)
    return tables.write_tables(
        data_dir,
        corpus_lines=_generate_corpus_lines(rng),
        retail_csv_lines=_generate_retail_lines(rng),
        order_tbl_lines=_generate_order_lines(rng),
        viewing_csv_lines=_generate_export_lines(rng),
        viewings=_generate_viewings(rng),
        titles=(titles := _generate_titles(rng)),
        members=(members := _generate_members(rng)),
        locations=_generate_locations(),
        store_order_rows=_generate_order_rows(rng),
        completion_model=_generate_completion_model(rng, titles, members),
    )
