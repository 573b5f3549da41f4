import csv
import io
import itertools
import random
from datetime import date

import numpy as np
import pytest

from starmart.plans.drills import stop_before_publishing
from starmart.plans.ingest import delivery, layout, load, queries
from starmart.plans.star import Star
from starmart.schema import INVOICE_COLUMNS, RAW_TABLE, RAW_COLUMNS
from starmart.sources.landing import Dialect, Landing
from starmart.sources.store import Store
from tests.compare import assert_same_rows
from tests.rows import (
    HEADER,
    make_csv_line,
    read_rows,
    values,
    write_files,
    write_tables,
)


def make_invoice_csv_lines(*invoice_ids: object) -> list[str]:
    return [
        HEADER,
        *(make_csv_line(invoice_id=invoice_id) for invoice_id in invoice_ids),
    ]


@pytest.fixture
def landing(spark, tmp_path):
    return lambda files: Landing(spark, write_files(tmp_path / "landing zone", files))


def test_loads_only_top_level_csv_files_and_appends_on_rerun(landing, store):
    ignored = dict.fromkeys(
        ["B.CSV", "n.txt", "x.csv.tmp", "landing zone/c.csv", "folder.csv/d.csv"],
        make_invoice_csv_lines("no"),
    )
    landing_zone = landing(
        {
            "b 1+%41.csv": make_invoice_csv_lines(3),
            "a.csv": make_invoice_csv_lines(1, 2),
            "bad.csv": make_invoice_csv_lines(4, "x" * 16),
            **ignored,
        }
    )
    first_load = load.load_files(landing_zone, store)
    second_load = load.load_files(landing_zone, store)

    assert (first_load.load_id, first_load.rows_loaded, second_load.load_id) == (
        1,
        3,
        2,
    )
    assert values(
        second_load.refused, "file_path", "first_bad_record", "first_fault"
    ) == [("bad.csv", 2, "invoice_id")]
    ordered_rows = [
        row[1:]
        for row in values(store.read(RAW_TABLE), "raw_id", "file_path", "invoice_id")
    ]
    assert ordered_rows == [("a.csv", "1"), ("a.csv", "2"), ("b 1+%41.csv", "3")] * 2
    assert store.read(RAW_TABLE).select("raw_id").distinct().count() == 6


def test_files_split_across_tasks_keep_record_numbers_and_are_rejected_atomically(
    landing, store, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 4_000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    landing_zone = landing(
        {
            "good.csv": [""] * 5_000 + make_invoice_csv_lines(*range(1, 200)),
            "bad.csv": make_invoice_csv_lines(*range(99), "x" * 16),
        }
    )
    assert landing_zone.lines().select("block_start").distinct().count() > 4
    load.load_files(landing_zone, store)
    ordered_rows = [
        row[1:]
        for row in values(store.read(RAW_TABLE), "raw_id", "record_no", "invoice_id")
    ]
    assert ordered_rows == [(record_no, str(record_no)) for record_no in range(1, 200)]


def test_interrupted_load_resumes_with_remaining_files(landing, store):
    landing_zone = landing(
        {
            "a.csv": make_invoice_csv_lines(1),
            "c.csv": make_invoice_csv_lines("x" * 16),
            "d.csv": make_invoice_csv_lines(2, 2),
        }
    )

    def run_load(target_store: Store) -> list[load.RawLoad]:
        return load.load_new_files(landing_zone, target_store, files_per_load=2)

    assert stop_before_publishing(
        run_load, store, lambda change: load.FILE_LOG in change.base
    )
    assert values(store.read(RAW_TABLE), "invoice_id") == ["1"]
    landing({"b.csv": make_invoice_csv_lines(3)})
    assert [raw_load.rows_loaded for raw_load in run_load(store)] == [3]
    assert run_load(store) == []
    assert values(store.read(RAW_TABLE), "invoice_id") == ["1", "2", "2", "3"]
    assert values(store.read(load.FILE_LOG), "file_path") == [
        "a.csv",
        "b.csv",
        "c.csv",
        "d.csv",
    ]


def test_empty_files_and_special_file_names_are_loaded_and_logged_once(landing, store):
    special_names = [
        "_a.csv",
        ".b.csv",
        "_day=1.csv",
        "till 2024-10-01T02:30.csv",
        "c[1]*.csv",
        "plain 5%.csv",
    ]
    landing_zone = landing(
        {
            **dict.fromkeys([*special_names, "n.txt"], make_invoice_csv_lines(1, 2)),
            "zero.csv": [],
            "blank.csv": ["", "\r", ""],
        }
    )
    expected = [(name, "loaded", 2) for name in special_names]
    expected += [
        ("zero.csv", "loaded", 0),
        ("blank.csv", "loaded", 0),
        ("n.txt", "ignored", None),
    ]

    assert [
        raw_load.rows_loaded for raw_load in load.load_new_files(landing_zone, store)
    ] == [12]
    assert load.load_new_files(landing_zone, store) == []
    for report_df in (
        store.read(load.FILE_LOG),
        delivery.build_file_report(landing_zone.files()),
    ):
        assert values(report_df, "file_path", "status", "records") == sorted(expected)
    assert load.load_files(landing_zone, store).rows_loaded == 12
    ordered_rows = [
        row[1:]
        for row in values(
            store.read(RAW_TABLE), "raw_id", "file_path", "record_no", "invoice_id"
        )
    ]
    assert (
        ordered_rows
        == [
            (name, record_no, str(record_no))
            for name in sorted(special_names)
            for record_no in (1, 2)
        ]
        * 2
    )


def test_incremental_load_does_not_read_loaded_files_between_new_ones(
    landing, store, monkeypatch
):
    load.load_new_files(landing({"b.csv": make_invoice_csv_lines(1)}), store)
    opened_files, parse_lines = [], load.parse_lines

    def parse_lines_spy(lines_df, *args):
        opened_files.extend(path.rpartition("/")[2] for path in lines_df.inputFiles())
        return parse_lines(lines_df, *args)

    monkeypatch.setattr(load, "parse_lines", parse_lines_spy)
    load.load_new_files(
        landing(
            {"a.csv": make_invoice_csv_lines(2), "c.csv": make_invoice_csv_lines(3)}
        ),
        store,
    )
    assert sorted(opened_files) == ["a.csv", "c.csv"]


def test_many_small_files_use_few_tasks_and_return_same_lines(spark, landing):
    small_files = {
        f"{i} +%41.csv": make_invoice_csv_lines(i, f"é{i}") for i in range(200)
    }
    edge_case_files = {
        "untidy.csv": ["\ufeffhead\r", "", "\r", "a\rb\r\r", '"c', "\ufeff\0\x85 "],
        "empty.csv": [],
    }
    landing_zone = landing(
        {
            **small_files,
            **edge_case_files,
            "large.csv": ["x" * 600_000] * 2,
            "wide.csv": ["y" * 1_048_000],
        }
    )
    listing = landing_zone.listing()
    tracker = spark.sparkContext.statusTracker()

    def collect_sorted_by_file(lines_df) -> list[tuple]:
        return sorted(
            ((row.file_path, row.line) for row in lines_df.collect()),
            key=lambda line: line[0],
        )

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        actual = collect_sorted_by_file(landing_zone.lines(listing))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = {
        stage
        for job in tracker.getJobIdsForGroup("small files")
        for stage in tracker.getJobInfo(job).stageIds
    }
    assert 0 < sum(tracker.getStageInfo(stage).numTasks for stage in stages) < 20
    batched_lines = [
        line
        for start in range(7)
        for line in collect_sorted_by_file(landing_zone.lines(listing[start::7]))
    ]
    assert (
        actual
        == collect_sorted_by_file(landing_zone.lines())
        == sorted(batched_lines, key=lambda line: line[0])
    )
    assert [path.rpartition("/")[2] for path in landing_zone.lines().inputFiles()] == [
        "large.csv"
    ]


def test_dialect_supports_custom_formats_and_quoted_newlines(spark, landing, store):
    record = make_csv_line(
        branch='"Upper\r\n\n""Town"""', sale_date="5.10.2024", sale_time="1:08 pm"
    )
    landing_zone = landing(
        {"a.csv": ['\ufeff"Invoice\nNo",Branch\r', "", record + "\r", record]}
    )
    assert load.load_files(landing_zone, store).rows_loaded == 0
    load.load_files(
        Landing(
            spark,
            landing_zone.location,
            Dialect(["d.M.yyyy"], ["h:mm a"], multi_line=True),
        ),
        store,
    )
    assert values(
        store.read(RAW_TABLE), "record_no", "branch", "sale_date", "sale_time", "rating"
    ) == [
        (record_no, 'Upper\r\n\n"Town"', date(2024, 10, 5), "13:08:00", 7)
        for record_no in (1, 2)
    ]


def test_each_record_is_loaded_or_quarantined(landing, store):
    invalid_line = make_csv_line(sale_date="2/30/2024", rating="good")
    result = load.load_with_quarantine(
        landing(
            {
                "a.csv": [
                    *make_invoice_csv_lines(1),
                    invalid_line + "\r",
                    make_csv_line(invoice_id=3),
                ]
            }
        ),
        store,
    )
    assert values(store.read(RAW_TABLE), "record_no") == [1, 3]
    assert values(result.refused, "record_no", "reason", "record_text") == [
        (2, "sale_date", invalid_line)
    ]


def test_file_report_handles_landing_zone_and_large_files(landing):
    landing_zone = landing(
        {
            "small.csv": make_invoice_csv_lines(1),
            "large.csv": make_invoice_csv_lines(1, 2, "x" * 16),
            "old/a b.csv": make_invoice_csv_lines(1),
        }
    )
    expected = [("small.csv", "loaded", 1, 0, None), ("large.csv", "rejected", 3, 1, 3)]
    report_df = delivery.build_file_report(landing_zone.files(), large_file_bytes=350)
    assert_same_rows(
        report_df.collect(), [*expected, ("old/a b.csv", "ignored", None, None, None)]
    )


def test_layout_repair_restores_swapped_and_shuffled_columns(
    spark, landing, store, small_tables
):
    rows = [
        row
        for row in read_rows(small_tables, RAW_TABLE)
        if row["sale_time"] != "24:00:00"
    ][:12]
    standard_order = list(INVOICE_COLUMNS)

    def swap_columns(a: str, b: str) -> list[str]:
        return [{a: b, b: a}.get(name, name) for name in standard_order]

    def make_lines(column_order: list[str], header: list[str] | None) -> list[str]:
        buffer = io.StringIO()
        csv.writer(buffer).writerows(
            [
                header or [],
                *([row.get(name, 3) for name in column_order] for row in rows),
            ]
        )
        return buffer.getvalue().splitlines()

    shuffled_order = random.Random(4).sample(standard_order, len(standard_order))
    # Tax and income have identical values, so without a header only their relative order distinguishes them.
    tax_index, income_index = sorted(
        map(shuffled_order.index, ("tax_5_percent", "gross_income"))
    )
    shuffled_order[tax_index], shuffled_order[income_index] = (
        "tax_5_percent",
        "gross_income",
    )
    files = {
        "usual.csv": make_lines(standard_order, standard_order),
        "named.csv": make_lines(
            swap_columns("branch", "city"), swap_columns("branch", "city")
        ),
        "silent labels.csv": make_lines(
            swap_columns("gender", "payment"), standard_order
        ),
        "silent amounts.csv": make_lines(
            swap_columns("cogs", "sales_amount"), standard_order
        ),
        "renamed.csv": make_lines(
            swap_columns("unit_price", "quantity"), [f"col{i}" for i in range(17)]
        ),
        "headless.csv": make_lines(shuffled_order, None),
        "extra.csv": make_lines(["till", *standard_order], ["till", *standard_order]),
    }
    layout.load_repaired(landing(files), Star.at(spark, small_tables), store)

    repaired_df = layout.read_repaired_records(store)
    expected = [
        (path, record_no, *map(row.get, standard_order))
        for path in files
        for record_no, row in enumerate(rows, 1)
    ]
    assert_same_rows(repaired_df.drop("header", "moved_columns").collect(), expected)
    layouts = {
        path: rest
        for path, *rest in values(
            store.read(layout.LAYOUTS), "file_path", "header", "moved_columns"
        )
    }
    assert layouts["usual.csv"] == ["usual", ""]
    assert layouts["named.csv"] == ["changed", "branch,city"]
    assert layouts["headless.csv"][0] == "absent"


def test_layout_repair_accounts_for_every_record_in_malformed_files(
    spark, landing, store, small_tables
):
    files = {
        "usual.csv": [HEADER, make_csv_line(), make_csv_line() + ",surplus"],
        "no gender.csv": [
            HEADER.replace("gender,", ""),
            make_csv_line().replace("female,", ""),
        ],
        "no values.csv": [HEADER, ",NA,"],
    }
    result = layout.load_repaired(landing(files), Star.at(spark, small_tables), store)
    loaded = values(store.read(RAW_TABLE), "file_path", "gender", "rating")
    assert loaded == [
        ("no gender.csv", None, 7),
        ("no values.csv", None, None),
        ("usual.csv", "female", 7),
    ]
    assert values(result.refused, "file_path", "reason") == [
        ("usual.csv", "too_many_fields")
    ]


def test_solve_linear_assignment_matches_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(200):
        scores = rng.integers(-3, 4, size=(4, rng.integers(4, 7))).astype(float)
        assignment = layout.solve_linear_assignment(scores)
        best_score = max(
            scores[range(4), order].sum()
            for order in itertools.permutations(range(scores.shape[1]), 4)
        )
        assert (
            len(set(assignment)) == 4
            and scores[range(4), assignment].sum() == best_score
        )


def test_layout_repair_query_reports_moved_columns(spark, tmp_path):
    swapped_lines = [
        HEADER,
        *[make_csv_line(sale_date="12:00:00", sale_time="2024-07-01")] * 2,
    ]
    lines_by_path = {
        "usual.csv": make_invoice_csv_lines("A-1"),
        "swapped.csv": swapped_lines,
    }
    files = [
        {"file_path": path, "file_text": "\n".join(lines)}
        for path, lines in lines_by_path.items()
    ]
    repaired_df = queries.csv_layout_repair(
        spark, write_tables(tmp_path, csv_files=files)
    )
    assert values(repaired_df, "file_path", "moved_columns", "sale_time") == [
        *[("swapped.csv", "sale_date,sale_time", "12:00:00")] * 2,
        ("usual.csv", "", "12:00:00"),
    ]


def test_raw_preview_returns_five_complete_rows(spark, awkward_tables):
    raw_rows = {row["raw_id"]: row for row in read_rows(awkward_tables, RAW_TABLE)}
    preview_df = queries.raw_preview(spark, awkward_tables)
    preview_rows = {row.raw_id: row.asDict() for row in preview_df.collect()}
    assert preview_df.columns == list(RAW_COLUMNS)
    assert len(preview_rows) == 5 and all(
        row == raw_rows[raw_id] for raw_id, row in preview_rows.items()
    )
