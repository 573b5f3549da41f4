"""Test edge cases of the data quality checks on input files and raw rows against hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.rows import HEADER, make_csv_line, make_raw_row


def files(**contents: str) -> list[dict]:
    """Build CSV file records with arrival times 1.5 seconds apart."""
    arrival_times = (
        datetime(2024, 10, 1) + timedelta(seconds=1.5 * i) for i in range(len(contents))
    )
    return [
        {
            "file_path": f"{name}.csv",
            "file_text": contents[name],
            "arrived_at": arrived_at,
        }
        for name, arrived_at in zip(contents, arrival_times)
    ]


def raw(*row_overrides: dict) -> list[dict]:
    """Build one raw row per dict of overrides, with raw IDs starting at 1."""
    return [
        make_raw_row(raw_id, **overrides)
        for raw_id, overrides in enumerate(row_overrides, 1)
    ]


def test_lenient_load_counts_only_parse_failures(answer):
    records = [
        make_csv_line(quantity="2.5", rating="NA") + ",extra",
        make_csv_line(quantity="two", sale_time="25:00"),
        "x" * 16,
    ]
    csv_files = files(a="\n\n".join([HEADER, *records]))
    actual = answer(
        "csv_lenient_load",
        "record_no quantity sale_time coerced_fields",
        csv_files=csv_files,
    )
    assert actual == [(1, 3, "12:00:00", 0), (2, None, None, 2), (3, None, None, 0)]


def test_header_drift_ignores_formatting_and_breaks_ties_by_path(answer):
    csv_files = files(
        d="y,x", c="Y,X", b='\ufeff\r\n"X", y \r\n', a="x,y", e="x,y,z", f="x,x", g="\n"
    )
    assert answer(
        "csv_header_drift",
        "file_path field_count first_difference reordered",
        csv_files=csv_files,
    ) == [
        ("c.csv", 2, 1, True),
        ("d.csv", 2, 1, True),
        ("e.csv", 3, 3, False),
        ("f.csv", 2, 2, False),
    ]


def test_resent_files_are_exact_duplicates_of_earliest_file(answer):
    csv_files = files(c="é", b="é", d="É", a="é", e="", f="")
    actual = answer(
        "csv_resent_files",
        "file_path original_path delay_seconds size_bytes",
        csv_files=csv_files,
    )
    assert actual == [("a.csv", "c.csv", 4, 2), ("b.csv", "c.csv", 1, 2)]


def test_load_audit_attributes_invoice_to_first_load_with_complete_row(answer):
    rows = raw(
        {"invoice_id": "stored"},
        {"invoice_id": "x", "city": None},
        {"invoice_id": "y"},
        *({"invoice_id": invoice_id, "load_id": 5} for invoice_id in "xxy"),
    )
    columns = (
        "load_id raw_rows incomplete_rows inserted skipped facts_before facts_after"
    )
    actual = answer(
        "fact_load_audit",
        columns,
        raw_sales_data=rows,
        sales_fact=[{"invoice_id": "stored"}],
    )
    assert actual == [(1, 3, 1, 1, 1, 1, 2), (5, 3, 0, 1, 2, 2, 3)]


def test_reassembly_takes_each_column_group_from_first_valid_row(answer):
    rows = raw(
        {
            "invoice_id": "x",
            "city": None,
            "gender": None,
            "sale_time": "24:00:00",
            "quantity": None,
        },
        {"invoice_id": "x", "branch": " ", "sale_time": None},
        {"invoice_id": "x", "sale_time": "09:00:00"},
        {"invoice_id": "y", "payment": None},
    )
    columns = "invoice_id branch_name gender sale_time quantity source_rows"
    actual = answer("invoice_reassembly", columns, raw_sales_data=rows)
    assert actual == [("x", "", None, "09:00:00", None, 3)]


def test_reverting_to_earlier_values_creates_new_version(answer):
    load_times = [datetime(2024, 7, day) for day in (2, 3, 4, 4)]
    row_overrides = [
        {"rating": None},
        {"rating": None, "city": "elsewhere"},
        {"rating": 5},
        {"rating": None},
    ]
    rows = raw(
        *(
            {"invoice_id": "x", "loaded_at": loaded_at, **overrides}
            for loaded_at, overrides in zip(load_times, row_overrides)
        )
    )
    actual = answer(
        "invoice_version_history",
        "version_no raw_id valid_from valid_to copies",
        raw_sales_data=rows,
    )
    assert actual == [
        (1, 1, load_times[0], load_times[2], 2),
        (2, 3, load_times[2], load_times[2], 1),
        (3, 4, load_times[2], None, 1),
    ]


def test_text_widths_count_code_points_of_normalized_labels_and_untrimmed_ids(answer):
    rows = raw(
        {"gender": f" {'é' * 10}\t", "invoice_id": "i" * 15},
        {"gender": "g" * 11, "invoice_id": "i" * 15 + " "},
    )
    actual = answer(
        "check_text_widths",
        "raw_id column_name text_length max_length",
        raw_sales_data=rows,
    )
    assert actual == [(2, "gender", 11, 10), (2, "invoice_id", 16, 15)]


def test_dimension_usage_checks_only_the_corresponding_foreign_key(answer):
    actual = answer(
        "unused_dimension_members",
        "table_name member_id",
        sales_fact=[
            {"invoice_id": "x", "branch_id": 1, "payment_id": None, "date_id": 2}
        ],
        branch_dim=[{"branch_id": 1}, {"branch_id": 2}],
        payment_dim=[{"payment_id": 1}],
    )
    assert actual == [("branch_dim", 2), ("payment_dim", 1)]


def test_rejected_rows_report_first_reason_and_whether_complete_copy_exists(answer):
    rows = raw(
        {"invoice_id": "x", "branch": "", "gender": None, "unit_price": None},
        {"invoice_id": "x", "payment": None, "sale_time": "12:00:00.5"},
        {"invoice_id": None, "city": None},
        {"gender": "g" * 11},
    )
    assert answer(
        "fact_rejected_rows",
        "raw_id reason reason_count has_complete_copy",
        raw_sales_data=rows,
    ) == [
        (2, "bad_sale_time", 2, True),
        (3, "null_invoice_id", 2, False),
        (4, "label_too_long", 1, False),
    ]


def test_conflicts_include_null_differences_and_ignore_label_formatting(answer):
    rows = raw(
        *(
            {"invoice_id": "x", **overrides}
            for overrides in (
                {},
                {"branch": " NORTH"},
                {"rating": None, "city": "hill"},
            )
        ),
        *(
            {"invoice_id": "y", "gender": None, "payment": payment}
            for payment in ("cash", "CASH ")
        ),
    )
    columns = "invoice_id copies versions differing_columns first_raw_id last_raw_id"
    assert answer("invoice_conflicts", columns, raw_sales_data=rows) == [
        ("x", 3, 2, "city,rating", 1, 3)
    ]


def test_amount_check_has_inclusive_one_cent_tolerance(answer):
    rows = raw(
        {"sales_amount": "21.01"},
        {"sales_amount": "20.9899999999"},
        {"quantity": -2},
        {"tax_5_percent": 2, "sales_amount": None},
        {"cogs": None, "sales_amount": 99},
    )
    assert answer(
        "invoice_amount_check",
        "raw_id rule_name stated_amount expected_amount",
        raw_sales_data=rows,
    ) == [
        (2, "sales_amount", Decimal("20.9899999999"), 21),
        (3, "cogs", 20, -20),
        (4, "tax_5_percent", 2, 1),
    ]


def test_every_refund_gets_a_status(answer):
    refunds = [
        {"sale_time": "11:59:59"},
        {"sales_amount": -22},
        {"sale_date": date(2024, 7, 2), "branch": "NORTH "},
        {"sale_date": date(2024, 7, 31)},
        {"sale_date": date(2024, 7, 31), "sale_time": "12:00:01"},
        {"unit_price": 11},
        {"city": None},
        {"sale_time": "24:00:00"},
    ]
    rows = raw({}, *({"sales_amount": -21, **overrides} for overrides in refunds))
    columns = "refund_invoice_id status sale_invoice_id seconds_since_sale"
    assert answer("refund_matches", columns, raw_sales_data=rows) == [
        ("A-2", "no_sale", None, None),
        ("A-3", "exceeds_sale", "A-1", 0),
        ("A-4", "matched", "A-1", 86_400),
        ("A-5", "sale_reused", "A-1", 30 * 86_400),
        ("A-6", "no_sale", None, None),
        ("A-7", "no_sale", None, None),
        ("A-8", "unmatchable", None, None),
        ("A-9", "unmatchable", None, None),
    ]


def test_column_profile_does_not_normalize_values(answer):
    cities = ["éa", "ÉA", "\xa0", "", None]
    quantities = [-1, 3, 3, None, None]
    rows = raw(
        *(
            {"city": city, "quantity": quantity, "rating": None}
            for city, quantity in zip(cities, quantities)
        )
    )
    columns = "column_name null_count distinct_count blank_count max_length min_value max_value"
    profile = {
        name: stats
        for name, *stats in answer("raw_column_profile", columns, raw_sales_data=rows)
    }
    assert len(profile) == 17
    assert profile["city"] == [1, 4, 2, 2, None, None]
    assert profile["quantity"] == [2, 2, None, None, -1, 3]
    assert profile["rating"] == [5, 0, None, None, None, None]
    assert profile["sale_date"] == [0, 1, None, None, None, None]


def test_late_arrival_report_buckets_delays_and_computes_p95(answer):
    delays = [-1, 0, 2, 7, 8, *[1] * 15]
    rows = raw(
        *({"sale_date": date(2024, 7, 2) - timedelta(days=delay)} for delay in delays)
    )
    rows += [make_raw_row(98, sale_date=None), make_raw_row(99, branch=None)]
    columns = "branch_name row_count future_rows on_time_rows late_rows very_late_rows max_delay p95_delay"
    actual = answer("late_arrival_report", columns, raw_sales_data=rows)
    assert actual == [(None, 1, 0, 1, 0, 0, 1, 1), ("North", 20, 1, 16, 2, 1, 8, 7)]


def test_reconciliation_prefers_fact_date_over_raw_date(answer):
    fact_date = date(2024, 6, 1)
    facts = [("A-1", 1, None), ("A-2", 1, 20), ("old", 9, 5)]
    assert answer(
        "raw_fact_reconciliation",
        "full_date status invoices raw_total fact_total",
        raw_sales_data=raw(
            {"sales_amount": None}, {}, {}, {"invoice_id": "A-2", "sales_amount": 20}
        ),
        sales_fact=[
            dict(zip(("invoice_id", "date_id", "total"), fact)) for fact in facts
        ],
        date_dim=[{"date_id": 1, "full_date": fact_date}],
    ) == [
        (None, "fact_only", 1, None, 5),
        (fact_date, "matched", 1, None, None),
        (fact_date, "total_differs", 1, 21, 20),
        (date(2024, 7, 1), "raw_only", 1, 21, None),
    ]


def test_price_drift_deduplicates_before_filtering_null_prices(answer):
    rows = raw(
        {"sale_date": date(2024, 7, 31), "unit_price": 20},
        {},
        {"sale_date": date(2024, 8, 1)},
        {"unit_price": None},
        {"invoice_id": "A-4", "unit_price": 999},
        {"product_line": "free"},
    )
    products = [
        {"product_id": n, "product_line": line, "unit_price": n}
        for n, line in ((5, "Toys"), (0, "Free"))
    ]
    columns = (
        "product_line month_start invoices min_price max_price avg_price price_ratio"
    )
    assert answer(
        "product_price_drift", columns, raw_sales_data=rows, product_dim=products
    ) == [
        ("Free", date(2024, 7, 1), 1, 10, 10, 10, None),
        ("Toys", date(2024, 7, 1), 2, 10, 20, 15, 3),
        ("Toys", date(2024, 8, 1), 1, 10, 10, 10, 2),
    ]


def test_spelling_variants_are_counted_per_column(answer):
    rows = raw(
        *(
            {"branch": name, "city": "o'neil"}
            for name in ("o'neil", "o'neil", " O'NEIL", "o'  neil", None)
        )
    )
    columns = "column_name raw_value clean_value row_count spellings"
    actual = answer("label_spelling_variants", columns, raw_sales_data=rows)
    assert actual[:4] == [
        ("branch", " O'NEIL", "O'Neil", 1, 2),
        ("branch", "o'  neil", "O'  Neil", 1, 1),
        ("branch", "o'neil", "O'Neil", 2, 2),
        ("city", "o'neil", "O'Neil", 5, 1),
    ]


def test_branch_names_cluster_transitively_by_edit_distance_within_city(answer):
    names = ["mill", "mill", "mile", "mile", "miles", "lime", " "]
    rows = raw(
        *({"branch": name} for name in names), {"branch": "mills", "city": "hill"}
    )
    columns = "branch_name canonical_name cluster_size cluster_rows"
    assert answer("branch_spelling_clusters", columns, raw_sales_data=rows) == [
        ("Lime", "Lime", 1, 1),
        ("Mile", "Mile", 3, 5),
        ("Miles", "Mile", 3, 5),
        ("Mill", "Mile", 3, 5),
        ("Mills", "Mills", 1, 1),
    ]


def test_each_row_belongs_to_four_end_exclusive_sliding_windows(answer):
    rows = raw(
        {"sale_time": "00:14:59"},
        {"sale_time": "00:15:00", "sales_amount": None},
        {"sale_time": "24:00:00"},
    )
    actual = answer(
        "stream_city_sliding_sales",
        "window_start row_count total_sales",
        raw_sales_data=rows,
    )
    window_starts = [
        datetime(2024, 6, 30, 23, 15) + timedelta(minutes=15 * step)
        for step in range(5)
    ]
    assert actual == list(zip(window_starts, [1, 2, 2, 2, 1], [21, 21, 21, 21, None]))
