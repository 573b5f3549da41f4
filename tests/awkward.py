"""Small synthetic tables with a high proportion of edge cases.

They cover nulls throughout, ties, boundary values for every rule, duplicate natural keys and malformed files.
They are also skewed: one invoice ID, one branch and one total each account for a third of the rows.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.rows import HEADER, make_csv_line, make_raw_row, write_tables

_DAYS = [
    date(2023, 1, 30),
    date(2023, 12, 30),
    *(date(2023, 12, 31) + timedelta(days=n) for n in range(34)),
]
_TIMES = [
    "00:00:00",
    "00:00:30",
    "00:30:00",
    "00:59:59",
    "01:00:00",
    "06:00:00",
    "17:00:00",
    "23:30:00",
    "23:59:30",
]
_AMOUNTS = [
    "21",
    "21",
    "21",
    "-21",
    "0",
    "0.0000000001",
    "123456789012.3456789012",
    "7.5",
    None,
]
_RAW_VALUES = {
    "branch": ["north"] * 4
    + [
        " NORTH\u3000",
        "nort",
        "norta",
        "o'neil\t",
        "élan",
        "",
        "x" * 50,
        "y" * 51,
        None,
    ],
    "city": ["port town"] * 6 + ["\xa0Port town", "тула", " ", None],
    "customer_type": ["member"] * 5 + ["WALK-IN", "3rd party", "z" * 21, None],
    "gender": ["female"] * 4 + ["MALE", "female" + " " * 20, "g" * 11, None],
    "product_line": ["toys"] * 5 + ["children's  games", '12" records', "", None],
    "unit_price": ["10"] * 4 + ["10.005", "10.0050000001", None],
    "quantity": [2, 2, 2, -2, 0, 2_000_000_000, None],
    "sales_amount": _AMOUNTS,
    "sale_date": [
        *_DAYS[2:4] * 4,
        _DAYS[10],
        _DAYS[11],
        date(2000, 1, 1),
        date(2034, 1, 1),
        None,
    ],
    "sale_time": [*_TIMES * 2, "24:00:00", "12:00:00.5", "1:00:00", "12:00:00\n", None],
    "payment": ["cash"] * 4 + ["e-WALLET", "", "p" * 21, None],
    "rating": ["7", "7", "7", "99", None],
}


def _make_raw_rows(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(600):
        overrides = {name: rng.choice(choices) for name, choices in _RAW_VALUES.items()}
        invoice_id = rng.choice(
            [
                None,
                "",
                "a-1",
                "A-1 ",
                *(f"A-{rng.randrange(400, 800)}" for _ in range(40)),
            ]
        )
        row = make_raw_row(
            0, invoice_id="A-0" if i % 3 == 0 else invoice_id, **overrides
        )
        if i % 7 == 6:
            row = dict(rows[-3])
        load_index = i // 30
        load_metadata = {
            "raw_id": i**2 - 50,
            "load_id": load_index * 2,
            "loaded_at": datetime(2024, 1, 1 + load_index, 2, 30),
        }
        rows.append({**row, **load_metadata})
    rng.shuffle(rows)
    return rows


def _make_fact_rows(rng: random.Random) -> list[dict]:
    def sample_foreign_key(max_id: int) -> int | None:
        return (
            rng.choice([None, 999])
            if rng.random() < 0.06
            else rng.randrange(1, max_id + 1)
        )

    return [
        {
            "invoice_id": f"A-{i}",
            "branch_id": 1 if i % 3 == 0 else sample_foreign_key(9),
            "customer_id": sample_foreign_key(5),
            "product_id": sample_foreign_key(7),
            "date_id": sample_foreign_key(len(_DAYS) + 3),
            "time_id": sample_foreign_key(len(_TIMES) + 2),
            "payment_id": sample_foreign_key(3),
            "quantity": rng.choice(_RAW_VALUES["quantity"]),
            "total": rng.choice(_AMOUNTS),
            "gross_income": rng.choice(_AMOUNTS),
            "rating": rng.choice(_RAW_VALUES["rating"]),
        }
        for i in range(1, 500)
    ]


def _make_members(id_column: str, columns: str, rows: list[tuple]) -> list[dict]:
    return [
        {id_column: surrogate_key, **dict(zip(columns.split(), row))}
        for surrogate_key, row in enumerate(rows, 1)
    ]


def _make_dimensions() -> dict[str, list[dict]]:
    branch_names = ["North", "North", "Nort", "Ort", "", None, "Y" + "y" * 50]
    branches = [
        *((name, "Port Town") for name in branch_names),
        ("North", "Hill"),
        ("North", None),
        ("Unused", None),
    ]
    customers = [
        ("Member", "Female"),
        ("Member", None),
        ("Member", None),
        (None, "Male"),
        ("Walk-In", "Male"),
    ]
    products = [
        ("Toys", 0),
        (None, 1),
        ("", None),
        ("Books", 2),
        ("Audio", 3),
        ("Food", 4),
        ("Zoo", 5),
        ("Idle", 6),
    ]
    days = [
        (day, day and f"{day:%A}") for day in (None, None, _DAYS[2], *reversed(_DAYS))
    ]
    times = [
        *zip(_TIMES, ["Night", "Morning", "Afternoon", "Evening", "Dusk"] * 2),
        ("24:00:00", None),
        (None, None),
    ]
    return {
        "branch_dim": _make_members("branch_id", "branch_name city", branches),
        "customer_dim": _make_members("customer_id", "customer_type gender", customers),
        "product_dim": _make_members("product_id", "product_line unit_price", products),
        "date_dim": _make_members("date_id", "full_date weekday", days),
        "time_dim": _make_members("time_id", "sale_time time_bucket", times),
        "payment_dim": _make_members(
            "payment_id", "payment_method", [("Cash",), ("",), (None,), ("Cheque",)]
        ),
    }


def _make_csv_files() -> list[dict]:
    valid_lines = [
        make_csv_line(
            invoice_id="B-1",
            unit_price="1.25e1",
            quantity="2.5",
            sale_date="7/4/2024",
            sale_time="12:05:00 AM",
        ),
        make_csv_line(
            invoice_id='"B-2"',
            branch='" Drenth, Upper "',
            product_line='"12"" records"',
            sale_time="9:05",
        ),
        make_csv_line(
            invoice_id="B" * 15,
            gender='"N/A"',
            rating="#N/A",
            quantity="-0.5",
            sale_time="09:05:00.500",
        ),
        make_csv_line(
            invoice_id="B-1",
            sales_amount="0.00000000005",
            cogs=".5",
            sale_time="9:05:00.000",
            city='""',
        ),
        make_csv_line(invoice_id="B-4", unit_price=" 10 ", sale_time="24:00"),
        "B-5,south",
        " ",
    ]
    invalid_lines = [
        make_csv_line() + ",",
        make_csv_line(invoice_id="B" * 16, rating="good"),
        make_csv_line(quantity="2147483648", sale_date="2/30/2024"),
        make_csv_line(unit_price="1e18", sale_time="24:00:01"),
        make_csv_line(sales_amount="2 1", sale_time="13:00:00 PM"),
        make_csv_line(sale_date="2024-7-1"),
    ]
    valid_csv = "\n".join([HEADER, *valid_lines])
    text_by_path = {
        "plain.csv": valid_csv,
        "plain copy+%20.csv": valid_csv,
        "_hidden: тула [1].csv": "\ufeff\r\n"
        + "\r\n\r\n".join([HEADER.upper(), *valid_lines])
        + "\r\n",
        "broken.csv": "\n".join([HEADER, valid_lines[0], *invalid_lines]),
        "swapped.csv": "\n".join(
            [HEADER.replace("branch,city", ' City ,"branch"'), valid_lines[1]]
        ),
        "longer.csv": HEADER + ",till\n",
        "headless.csv": "\n".join(valid_lines),
        "empty.csv": "",
        "blank.csv": "\n\r\n",
        "upper.CSV": valid_csv,
        "day=1/nested.csv": valid_csv,
        "../outside.csv": valid_csv,
    }
    arrival_times = (
        datetime(2024, 10, 1) + timedelta(seconds=i // 2 * 1.75)
        for i in range(len(text_by_path))
    )
    return [
        {"file_path": path, "file_text": text_by_path[path], "arrived_at": arrived_at}
        for path, arrived_at in zip(text_by_path, arrival_times)
    ]


def _make_partner_files() -> list[dict]:
    records = [
        make_csv_line(
            branch='"Upper\r\n\n""Town"""', sale_date="05-oct-2024", sale_time="1:08 pm"
        ),
        make_csv_line(
            sale_date='"OCTOBER 5, 2024"', sale_time="12:00:01 am", payment='"cash\r"'
        ),
        make_csv_line(sale_date="2024/10/05"),
    ]
    valid_csv = "\r\n".join(['\ufeff"Invoice\nNo",Branch', "", *records])
    uploads = [
        ("again.csv", "\n".join([HEADER, make_csv_line(invoice_id="replaced")])),
        *(
            (name, valid_csv)
            for name in (
                "again.csv",
                "_a.csv",
                ".b.csv",
                "02:30 [1] 5%+.csv",
                "old/c.csv",
                "d.CSV",
            )
        ),
        ("broken.csv", "\n".join([valid_csv, make_csv_line(sale_date="31-Sep-2024")])),
        ("empty.csv", ""),
    ]
    return [
        {"file_id": file_id, "file_path": path, "file_text": text}
        for file_id, (path, text) in enumerate(uploads)
    ]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    file_tables = {
        "csv_files": _make_csv_files(),
        "partner_files": _make_partner_files(),
    }
    return write_tables(
        output_dir,
        raw_sales_data=_make_raw_rows(rng),
        sales_fact=_make_fact_rows(rng),
        **file_tables,
        **_make_dimensions(),
    )
