"""Synthetic rows sampled from small pools of edge-case values, so that nulls, ties and conflicts are common."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.sources.dataset import NEXT_LOAD_PARTS
from touchline.sources.schemas import SOURCE_TABLES

TABLES = sorted(
    {
        *SOURCE_TABLES,
        *sum(NEXT_LOAD_PARTS.values(), []),
        "player_history",
        "landing_files",
    }
)

IDS = [-3, 0, 9, 10, 2**62 + 1, 2**62 + 2]
DATE_STRINGS = [
    *(
        "1500-03-01",
        "2000-02-29",
        "2023-12-31",
        "2024-02-29",
        " 2024-02-29 20:45:00",
        "2025-02-28",
        "2025-03-01",
    ),
    *(
        "\xa02025-07-01\t",
        "2026-01-31",
        "2026-05-08T18:30",
        "2023-02-30",
        "2026",
        "tbd",
        "NA",
        "",
    ),
]
DATES = [
    date(2022, 1, 1),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2025, 3, 1),
    date(2025, 12, 31),
    date(2026, 1, 1),
]
TEXTS = [
    "a",
    " a",
    "A",
    'b,"c"\n\\',
    "é",
    "𐌰",
    "\N{HALFWIDTH KATAKANA LETTER A}",
    " ",
    "",
    "NA",
    "null",
]
CSV_CONTENTS = [
    "",
    "\r\n\r\n",
    "player_id,name\n",
    '\N{BYTE ORDER MARK}"name",player_id,game_id,goals\r\n'
    + '"x ""y""\r\nz", 7 ,1e2,-2.7\r\n\r\nNA,631.0\r\n,,,\r\n1,2,3,4,5',
    "\ngame_id,date,height_in_cm,position,PLAYER_ID\n"
    + '2.5, 2024-02-29x,1234567890123456789,TRUE,""\n+3,None,-0,false,.5\n',
]
# Candidate values keyed by column name suffix; the first matching suffix is used.
VALUES = {
    "competition_id": ["LG01", " LG01", "lg01", "odd", ""],
    "appearance_id": [*TEXTS, *map(str, range(40))],
    "game_id": [*IDS, *range(20, 40)],
    "_id": IDS,
    "effective_date": DATES,
    "end_date": DATES,
    "date": DATE_STRINGS,
    "date_of_birth": DATE_STRINGS,
    "position": ["Attack", " Attack", "attack", "Forward", "Midfield", "Missing"],
    "type": ["domestic_league", "domestic_league ", "other", ""],
    "season": [2023, 2024],
    "_eur": [-5, 0, 99_999, 100_000, 1_000_000, 10**13],
    "minutes_played": [-1, 0, 90, 120, 900],
    "is_deleted": [True, *[False] * 60],
    "is_current": [True, False],
    "table_name": ["players", "appearances", "games", "Players"],
    "content": CSV_CONTENTS,
    "arrived_at": [
        datetime(2026, 7, 1) + timedelta(minutes=30 * step) for step in range(150)
    ],
}
NON_NULL_COLUMNS = (
    "effective_date",
    "is_current",
    "table_name",
    "content",
    "arrived_at",
)


def generate_edge_case_rows(
    table_name: str, schema: pa.Schema, num_rows: int
) -> pa.Table:
    """Generate edge-case rows for a table, duplicating 10% of them unless it has the unique ``file_path`` key."""
    rng = random.Random(table_name)

    def generate_column(field: pa.Field) -> list:
        if field.name == "file_path":
            return [f"odd/{i}.csv" for i in range(num_rows)]
        fallback = TEXTS if field.type == pa.string() else [-1, 0, 1, 2]
        values = next(
            (
                values
                for suffix, values in VALUES.items()
                if field.name.endswith(suffix)
            ),
            fallback,
        )
        return rng.choices(
            values if field.name in NON_NULL_COLUMNS else [*values, None], k=num_rows
        )

    table = pa.table([generate_column(field) for field in schema], schema=schema)
    return (
        table
        if "file_path" in schema.names
        else pa.concat_tables([table, table[: num_rows // 10]])
    )


def copy_with_edge_cases(data_dir: str, output_dir: Path, num_rows: int = 300) -> str:
    """Copy a dataset to ``output_dir``, appending edge-case rows to each table, and return the output path."""
    for name in TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [table, generate_edge_case_rows(name, table.schema, num_rows)]
            ),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
