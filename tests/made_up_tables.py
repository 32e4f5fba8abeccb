"""Small test tables of edge-case rows. All values and malformed lines are synthetic."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = (
    "Item_Identifier,Item_Weight,Item_Fat_Content,Item_Visibility,Item_Type,Item_MRP,"
    "Outlet_Identifier,Outlet_Establishment_Year,Outlet_Size,Outlet_Location_Type,Outlet_Type,"
    "Item_Outlet_Sales"
)

EXPORTS = {
    "train_plain.csv": [
        HEADER,
        "FDA1,9.3,Low Fat,0.016,Dairy,249.8,OUT1,1999,Medium,City,Grocer,3735.1",
        "FDA1,9.3,Low Fat,0.016,Dairy,249.8,OUT1,1999,Medium,City,Grocer,3735.1",
        'DRB2,NA,reg,0,"Teas, ""loose""", 5.4E+01 ,OUT2,1999.0,#N/A N/A, City ,Grocer,"1"',
        "NCC3,,LF,.5,back\\room,5.,,2004,None,\N{SNOWMAN},NULL,-nan",
        "",
        " ",
        HEADER,
        "FDA1,12.5kg,Low Fat,0.016,Dairy,249.8,OUT1,1999,Medium,City,Grocer,1",
        "FDA1,1d,Low Fat,0.016,Dairy,249.8,OUT1,1999,Medium,City,Grocer,1",
        "FDA1,inf,Low Fat,0.016,Dairy,249.8,OUT1,1999,Medium,City,Grocer,1",
        "FDA1,1,Low Fat,1e999,Dairy,249.8,OUT1,1999,Medium,City,Grocer,1",
        "FDA1,1,Low Fat,0.016,Dairy,249.8,OUT1,1999.5,Medium,City,Grocer,1",
        'FDA1,1,Low Fat,0.016,"Dairy,249.8,OUT1,1999,Medium,City,Grocer,1',
        'FDA1,1,Low Fat,0.016,"Dai"ry,249.8,OUT1,1999,Medium,City,Grocer,1',
        "FDA1,1,Low Fat",
        "FDA1,1,Low Fat,0.016,Dairy,249.8,OUT1,1999,Medium,City,Grocer,1,extra",
        ",,,,,,,,,,,",
    ],
    "test 100%+odd=name/\N{SNOWMAN}.csv": [
        '\N{BYTE ORDER MARK}"ITEM_MRP",Note,item_outlet_sales,Item_Identifier',
        '12,"' + 'long, ""quoted"" ' * 2000 + '",unknown,FDX9',
        "99999999999999999999,a\rb,7,FDX9",
    ],
    "_hidden.csv": ["Item_Type,Outlet_Type", "Item_Type,Outlet_Type", "Dairy,Grocer"],
    "": ["Item_MRP", "1"],
    "train_broken_header.csv": ['"Item_MRP', "1"],
    "train_only_header.csv": [HEADER],
}

# Maps each column to (typical values, edge-case values).
_COLUMN_VALUE_CHOICES = {
    "item_fat_content": (
        ["Low Fat", "Regular", "LF", "low fat", "reg"],
        [None, "", "lf", "reg "],
    ),
    "item_type": (
        ["Dairy", "dairy", "Dairy ", 'A "b", c.d', "\N{SNOWMAN}", ""],
        [None, "Rare"],
    ),
    "outlet_identifier": (["OUT1", "OUT2", "OUT3", "out1", ""], [None]),
    "outlet_establishment_year": (
        [1983, 1992, 1993, 2002, 2003, 2012],
        [None, 1982, 2013, 20030],
    ),
    "outlet_size": (["Small", "Large", "", None, None], ["Medium"]),
    "outlet_location_type": (["City", "Rural", None], ["\U0001f3d4", "～"]),
    "outlet_type": (["Grocer", "Kiosk", "it's a\\depot"], [None]),
}
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -1.0, -0.5, 0.0]
_EDGE_CASE_IDENTIFIERS = [
    None,
    "",
    "FD",
    "fdA1",
    "XXA1",
    " FDA1",
    "DR\U0001f375",
    "NC" + "x" * 200,
]


def _generate_attributes(rng: random.Random) -> dict:
    def maybe_corrupt(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.04 else value

    # Skew the data: one item accounts for a third of the rows.
    item_id = f"{rng.choice(['FD', 'DR', 'NC'])}{rng.choice('ABb')}{rng.randrange(12)}"
    row = {
        name: maybe_corrupt(rng.choice(typical), edge_cases)
        for name, (typical, edge_cases) in _COLUMN_VALUE_CHOICES.items()
    }
    row |= {
        "item_identifier": maybe_corrupt(
            rng.choice(["FDA0", item_id, item_id]), _EDGE_CASE_IDENTIFIERS
        ),
        "item_weight": maybe_corrupt(
            rng.choice([None, round(rng.uniform(1, 20), 1)]), _EDGE_CASE_NUMBERS
        ),
        "item_visibility": maybe_corrupt(
            rng.choice([0.0, rng.random(), rng.random()]), _EDGE_CASE_NUMBERS
        ),
        "item_mrp": maybe_corrupt(
            rng.choice([9.99, round(rng.uniform(1, 99), 2)]), _EDGE_CASE_NUMBERS
        ),
    }
    if row["item_type"] == "dairy":
        row["item_weight"] = None
    if row["item_type"] == "Dairy ":
        row["item_visibility"] = 0.0
    if row["outlet_type"] == "Kiosk" and row["outlet_location_type"] != "City":
        row["outlet_size"] = None
    return {name: row[name] for name in HEADER.lower().split(",")[:-1]}


def _generate_sales(rng: random.Random, row: dict) -> dict:
    price = row["item_mrp"] if 0 < (row["item_mrp"] or 0) < 100 else 1.0
    sales = (
        price
        * (8 if row["outlet_type"] == "Grocer" else 2)
        * rng.lognormvariate(0, 0.3)
    )
    return {
        "item_outlet_sales": (
            rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.05 else sales
        )
    }


def _generate_messages(
    rng: random.Random, id_column: str, time_column: str, labelled: bool
) -> list[dict]:
    unseen_values = [
        {"item_identifier": "FDA-new"},
        {"item_identifier": "FDZ1"},
        {"item_type": "New"},
        {"outlet_type": "New"},
        {"outlet_size": "New"},
        {"outlet_location_type": "New"},
        {"item_mrp": 5000.0},
    ]
    messages = []
    for message_id in range(200):
        row = _generate_attributes(rng) | (
            rng.choice(unseen_values) if rng.random() < 0.3 else {}
        )
        event_time = datetime(2013, 3, 4, 23, 30) + timedelta(
            hours=rng.randrange(0, 60, 5)
        )
        metadata = {
            id_column: message_id,
            time_column: None if rng.random() < 0.1 else event_time,
        }
        messages.append(
            metadata | row | (_generate_sales(rng, row) if labelled else {})
        )
    messages += rng.choices(messages, k=30) + messages[:1] * 100
    rng.shuffle(messages)
    return messages


def write_edge_case_tables(output_dir) -> None:
    """Write all five tables to a directory as Parquet files."""
    rng = random.Random(7)
    row_ids = rng.sample(range(-99, 9999), 600)
    train = [{"row_id": row_id} | _generate_attributes(rng) for row_id in row_ids]
    lines = [(name, text) for name, texts in EXPORTS.items() for text in texts]
    tables = {
        "train_rows": [row | _generate_sales(rng, row) for row in train],
        "test_rows": [
            {"row_id": row_id} | _generate_attributes(rng) for row_id in range(300)
        ],
        "csv_lines": [
            {"line_id": 3 * index, "file_name": name, "line_text": text}
            for index, (name, text) in enumerate(lines)
        ][::-1],
        "score_requests": _generate_messages(
            rng, "request_id", "requested_at", labelled=False
        ),
        "sales_reports": _generate_messages(
            rng, "report_id", "reported_at", labelled=True
        ),
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
