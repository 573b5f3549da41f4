"""Edge-case tests for each report, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

from starmart.schema import DIMENSIONS, FACT_TABLE, MEASURES

BASE_DATE = date(2024, 1, 1)
DEFAULT_SALE = {
    "branch_name": "North",
    "city": "Port",
    "customer_type": "Member",
    "gender": "Female",
    "product_line": "Toys",
    "full_date": BASE_DATE,
    "weekday": "Monday",
    "sale_time": "12:00:00",
    "time_bucket": "Afternoon",
    "payment_method": "Cash",
    "quantity": 1,
    "total": 10,
}


def make_warehouse_tables(*sales: dict) -> dict[str, list[dict]]:
    """Build warehouse tables from sales given as overrides of ``DEFAULT_SALE``. Explicit IDs are used unchanged."""
    member_ids = {dimension: {} for dimension in DIMENSIONS}
    facts = []
    for invoice_number, overrides in enumerate(sales, 1):
        sale = {**DEFAULT_SALE, "invoice_id": f"A-{invoice_number}", **overrides}
        for dimension, ids in member_ids.items():
            sale.setdefault(
                dimension.id,
                ids.setdefault(tuple(map(sale.get, dimension.values)), len(ids) + 1),
            )
        facts.append(
            {
                name: value
                for name, value in sale.items()
                if name.endswith("_id") or name in MEASURES
            }
        )
    return {FACT_TABLE: facts} | {
        dimension.table: [
            {dimension.id: member_id, **dict(zip(dimension.values, row))}
            for row, member_id in ids.items()
        ]
        for dimension, ids in member_ids.items()
    }


def day(offset: int) -> date:
    return BASE_DATE + timedelta(days=offset)


def test_export_keeps_null_labels_and_excludes_orphans(answer):
    tables = make_warehouse_tables(
        {"city": None, "unit_price": 3}, {"time_id": None}, {"payment_id": 9}
    )
    actual = answer(
        "star_flat_export", "invoice_id branch_name city unit_price total", **tables
    )
    assert actual == [("A-1", "North", None, 3, 10)]


def test_rollup_distinguishes_null_labels_from_subtotals(answer):
    tables = make_warehouse_tables(
        {},
        {"product_line": None, "total": None},
        {"branch_name": "South", "total": -4},
        {"product_id": 9},
    )
    columns = "rollup_level city branch_name product_line invoices total_sales"
    assert answer("sales_rollup_by_place", columns, **tables) == [
        (0, "Port", "North", None, 1, None),
        (0, "Port", "North", "Toys", 1, 10),
        (0, "Port", "South", "Toys", 1, -4),
        (1, "Port", "North", None, 2, 10),
        (1, "Port", "South", None, 1, -4),
        (2, "Port", None, None, 3, 6),
        (3, None, None, None, 3, 6),
    ]


def test_cube_includes_all_facts_in_every_grouping_set(answer):
    tables = make_warehouse_tables(
        {"rating": 4},
        {"gender": None, "rating": 7, "branch_id": 9},
        {"gender": None, "branch_id": None},
    )
    cube = answer(
        "sales_cube_by_segment",
        "grouping_mask gender invoices branches total_sales avg_rating",
        **tables,
    )
    by_gender = [(None, 2, 1, 20, 7), ("Female", 1, 1, 10, 4)]
    all_genders = [(None, 3, 2, 30, 5.5)]
    assert cube == [
        (mask, *cell)
        for mask in range(16)
        for cell in (all_genders if mask & 4 else by_gender)
    ]


def test_unknown_time_bucket_only_affects_invoice_count(answer):
    tables = make_warehouse_tables(
        {},
        {"city": "Hill", "total": -3},
        {"time_bucket": "Dusk"},
        {"time_bucket": "Night", "total": None},
    )
    columns = "branch_name weekday invoices morning_sales afternoon_sales evening_sales night_sales"
    assert answer("weekday_time_bucket_sales", columns, **tables) == [
        ("North", "Monday", 4, 0, 7, 0, 0)
    ]


def test_top_product_lines_sort_null_totals_first_and_null_names_last(answer):
    totals = {None: 10, "a": 10, "B": 10, "Unpriced": None, "Best": 15, "Sixth": 5}
    tables = make_warehouse_tables(
        *({"product_line": line, "total": total} for line, total in totals.items())
    )
    actual = answer(
        "top_product_lines_per_branch",
        "sort_order product_line revenue_share",
        **tables,
    )
    assert actual == [
        (1, "Unpriced", None),
        (2, "Best", 0.3),
        (3, "B", 0.2),
        (4, "a", 0.2),
        (5, None, 0.2),
    ]


def test_scorecard_ranks_ties_equally_and_includes_branches_without_sales(answer):
    sales = [("A", 14), ("A", -4), ("B", 10), ("C", 9)]
    orphan = {"branch_name": "D", "branch_id": 9}
    tables = make_warehouse_tables(
        *({"branch_name": name, "total": total} for name, total in sales), orphan
    )
    assert answer(
        "branch_scorecard",
        "branch_name invoices refunds product_lines avg_total city_rank",
        **tables,
    ) == [
        ("A", 2, 1, 1, 5, 1),
        ("B", 1, 0, 1, 10, 1),
        ("C", 1, 0, 1, 9, 3),
        ("D", 0, 0, 0, None, None),
    ]


def test_payment_mix_zero_fills_methods_unused_in_a_month(answer):
    tables = make_warehouse_tables(
        *[{"full_date": day(30)}] * 3, {"payment_method": None}, {"full_date": day(31)}
    )
    assert answer(
        "payment_mix_by_month",
        "month_start payment_method num_transactions invoice_share",
        **tables,
    ) == [
        (BASE_DATE, None, 1, 0.25),
        (BASE_DATE, "Cash", 3, 0.75),
        (day(31), None, 0, 0),
        (day(31), "Cash", 1, 1),
    ]


def test_growth_compares_calendar_months_and_requires_positive_baseline(answer):
    sales = {
        date(2023, 1, 31): 5,
        date(2023, 12, 31): -2,
        BASE_DATE: 10,
        date(2024, 2, 29): 30,
        date(2024, 4, 1): 7,
    }
    tables = make_warehouse_tables(
        *(
            {"full_date": sale_date, "total": total}
            for sale_date, total in sales.items()
        )
    )
    columns = "month_start prior_month_sales prior_year_sales month_ratio year_ratio"
    assert answer("monthly_branch_growth", columns, **tables)[2:] == [
        (BASE_DATE, -2, 5, None, 2),
        (date(2024, 2, 1), 10, None, 3, None),
        (date(2024, 4, 1), None, None, None, None),
    ]


def test_daily_series_fills_missing_dates_and_resets_year_to_date(answer):
    tables = make_warehouse_tables(
        {"full_date": day(-1), "total": 420}, {"full_date": day(6), "total": 7}
    )
    assert answer(
        "branch_daily_moving_sales",
        "full_date invoices avg_7_days year_to_date",
        **tables,
    ) == [
        (day(-1), 1, 420, 420),
        *(
            (day(offset), 0, average, 0)
            for offset, average in enumerate([210, 140, 105, 84, 70, 60])
        ),
        (day(6), 1, 1, 7),
    ]


def test_trading_gap_requires_three_missed_chain_trading_days(answer):
    chain_sales = [
        {"full_date": day(offset)}
        for offset in (0, 1, 2, 3, 4, 5, 8, 9, 10, 11, 12, 13)
    ]
    tables = make_warehouse_tables(
        *chain_sales,
        *({"branch_name": "South", "full_date": day(offset)} for offset in (1, 4, 10)),
    )
    actual = answer(
        "branch_trading_gaps",
        "branch_id gap_start gap_end missed_days is_open",
        **tables,
    )
    assert actual == [(2, day(5), day(9), 3, False), (2, day(11), day(13), 3, True)]


def test_anomaly_requires_seven_baseline_days_and_absolute_z_score_above_three(answer):
    last_sales = {
        "beyond": (28, 14),
        "just at": (28, 13),
        "too few": (29, 99),
        "below": (7, 6),
    }
    sales = [
        {"branch_name": name, "full_date": day(offset), "total": total}
        for name, last_sale in last_sales.items()
        for offset, total in [*enumerate([9, 9, 9, 10, 11, 11, 11]), last_sale]
    ]
    columns = "branch_id baseline_days baseline_mean baseline_sd z_score"
    actual = answer("branch_sales_anomalies", columns, **make_warehouse_tables(*sales))
    assert [tuple(round(value, 9) for value in row) for row in actual] == [
        (1, 7, 10, 1, 4),
        (4, 7, 10, 1, -4),
    ]


def test_peak_hour_window_spans_month_boundary_and_excludes_upper_bound(answer):
    sale_times = [(30, "23:30:00")] * 2 + [
        (31, "00:29:59"),
        (31, "00:30:00"),
        (40, "09:00:00"),
        (40, "09:10:00"),
    ]
    tables = make_warehouse_tables(
        *({"full_date": day(offset), "sale_time": time} for offset, time in sale_times)
    )
    assert answer(
        "branch_peak_hour", "month_start window_start invoices total_sales", **tables
    ) == [
        (BASE_DATE, datetime(2024, 1, 31, 23, 30), 3, 30),
        (day(31), datetime(2024, 2, 1, 0, 29, 59), 2, 20),
    ]


def test_percentiles_use_nearest_rank_method(answer):
    tables = make_warehouse_tables(
        *({"total": total} for total in (None, -5, 0, 1, 1, 4, 6, 7, 8, 9, 100))
    )
    assert answer(
        "invoice_total_percentiles", "invoices p25 p50 p75 p90 p99", **tables
    ) == [(10, 1, 4, 8, 9, 100)]


def test_revenue_ranking_breaks_ties_by_code_point(answer):
    totals = {"a": 5, "B": 5, "c": 10, "zero": 0, "refund": -1, "null": None}
    tables = make_warehouse_tables(
        *(
            {"invoice_id": invoice_id, "total": total, "branch_id": None}
            for invoice_id, total in totals.items()
        )
    )
    actual = answer(
        "invoice_revenue_ranking",
        "sales_rank invoice_id running_sales running_share",
        **tables,
    )
    assert actual == [(1, "c", 10, 0.5), (2, "B", 15, 0.75), (3, "a", 20, 1)]
