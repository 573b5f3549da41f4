from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from starmart.operators import ranges
from starmart.plans.drills import stop_before_publishing, stop_before_writing
from starmart.plans.quality.constraints import (
    ConstraintViolationError,
    find_orphan_keys,
    validate_load,
)
from starmart.plans.star import DimensionStats, Star
from starmart.plans.warehouse import (
    copies,
    corrections,
    dimensions,
    rollback,
    summary,
    upkeep,
)
from starmart.plans.warehouse.facts import load_warehouse
from starmart.plans.warehouse.nightly import run_nightly
from starmart.plans.warehouse.staging import Incoming, load_staging, build_staging_table
from starmart.schema import (
    BRANCH,
    DIMENSION_IDS,
    DIMENSIONS,
    FACT_TABLE,
    MEASURES,
    PRODUCT,
    RAW_TABLE,
    SCHEMAS,
    WAREHOUSE_TABLES,
    Dimension,
)
from starmart.sources.landing import Landing
from starmart.sources.store import TableNotFoundError, Store, create_working_copy
from tests.compare import assert_same_rows
from tests.rows import make_dataframe, make_raw_row, values, write_files, write_tables

# Synthetic input. The last four rows cover an exact duplicate, a missing time, a missing payment and a missing invoice ID.
SOURCE_CSV = """\
a,b,c,d,e,f,g,h,i,j,k,l,m,n,o,p,q
A-001,north,port town,member,female,home and garden,10,2,1,21,1/5/2019,6:00:00 AM,e-wallet,20,4.761904762,1,9.0
A-002, NORTH ,PORT TOWN,MEMBER,male,HOME AND GARDEN,20,1,1,21,2019-01-05,11:59:59,E-WALLET,20,4.761904762,1,7.0
A-003,north,hill city,normal,female,toys,40,1,2,42,1/6/2019,12:00:00 PM,cash,40,4.761904762,2,5.0
A-004,south,lake side,normal,,books,30,2,3,63,1/6/2019,16:59:59,credit card,60,4.761904762,3,
A-005,south,lake side,member,female,food,80,1,4,84,1/8/2019,17:00,cash,80,4.761904762,4,8.0
A-006,south,lake side,normal,male,sports,50,2,5,105,1/8/2019,20:59:59,cash,100,4.761904762,5,6.0
A-007,east,bay view,member,male,audio,60,2,6,126,1/8/2019,21:00:00,credit card,120,4.761904762,6,4.0
A-008,east,bay view,normal,male,audio,20,1,1,21,1/9/2019,5:59:59,cash,20,4.761904762,1,8.5
A-001,north,port town,member,female,home and garden,10,2,1,21,1/5/2019,6:00:00 AM,e-wallet,20,4.761904762,1,9.0
A-009,north,port town,member,female,toys,40,1,2,42,1/5/2019,,cash,40,4.761904762,2,5.0
A-010,north,port town,member,female,toys,40,1,2,42,1/5/2019,6:00:00,NA,40,4.761904762,2,5.0
,north,port town,member,female,toys,40,1,2,42,1/5/2019,6:00:00,cash,40,4.761904762,2,5.0
"""


@pytest.fixture
def incoming(spark):
    return lambda *rows: Incoming.from_raw(make_dataframe(spark, RAW_TABLE, list(rows)))


@pytest.fixture
def awkward_store(spark, awkward_tables) -> Store:
    return create_working_copy(spark, awkward_tables, [RAW_TABLE, *WAREHOUSE_TABLES])


def test_nightly_load_matches_expected_results_and_rerun_leaves_warehouse_unchanged(
    spark, store, tmp_path
):
    landing = Landing(
        spark, write_files(tmp_path / "landing", {"tills.csv": SOURCE_CSV.splitlines()})
    )
    run = run_nightly(landing, store, dashboard=store)

    assert run.staging.rows_extracted == 12
    assert {
        table: row_count
        for table, row_count in run.staging.rows_written.items()
        if row_count != 12
    } == {"stg_time": 11}
    assert [load.rows_after for load in run.warehouse.dimensions.values()] == [
        4,
        5,
        6,
        4,
        8,
        4,
    ]
    assert (run.warehouse.facts_before, run.warehouse.facts_after) == (0, 8)
    assert {("Home And Garden", 10), ("Audio", 60)} < set(
        values(store.read(PRODUCT.table), *PRODUCT.values)
    )

    def read_report(name: str) -> list[tuple]:
        return [row[:2] for row in store.read(name).orderBy("sort_order").collect()]

    assert read_report("sales_per_branch") == [
        ("South", 252),
        ("East", 147),
        ("North", 84),
    ]
    assert [line for line, _ in read_report("top_product_lines")] == [
        "Audio",
        "Sports",
        "Food",
        "Books",
        "Home And Garden",
    ]
    assert read_report("payment_popularity") == [
        ("Cash", 4),
        ("Credit Card", 2),
        ("E-Wallet", 2),
    ]
    assert [(day.day, sales) for day, sales in read_report("daily_sales_trend")] == [
        (5, 42),
        (6, 105),
        (8, 315),
        (9, 21),
    ]
    assert dict(store.read("avg_rating_by_customer_type").collect()) == {
        "Member": 7.0,
        "Normal": 6.5,
    }

    before = store.snapshot()
    rerun = run_nightly(landing, store)
    assert (rerun.staging.rows_extracted, len(rerun.unused_folders)) == (24, 7)
    assert all(
        store.snapshot().entry(table) == before.entry(table)
        for table in WAREHOUSE_TABLES
    )


def test_incremental_load_is_noop_without_new_files_and_inserts_no_facts_on_key_violation(
    spark, store, tmp_path
):
    landing = Landing(
        spark, write_files(tmp_path / "landing", {"1.csv": SOURCE_CSV.splitlines()[:3]})
    )
    run_nightly(landing, store, new_only=True)
    before = store.snapshot()
    assert run_nightly(landing, store, new_only=True).staging.rows_extracted == 0
    assert store.snapshot().base == before.base

    with store.change() as txn:
        txn.append(
            BRANCH.table, txn.read(BRANCH.table).withColumn("city", F.lit("Elsewhere"))
        )
    write_files(tmp_path / "landing", {"2.csv": SOURCE_CSV.splitlines()})
    with pytest.raises(ConstraintViolationError, match="repeated primary keys"):
        run_nightly(landing, store, new_only=True)
    assert store.read(FACT_TABLE).count() == 2


def test_rollback_replaces_or_deletes_only_facts_loaded_in_period(
    spark, store, incoming
):
    def make_loaded_row(raw_id: int, invoice_id: str, day: int, **overrides) -> dict:
        return make_raw_row(
            raw_id,
            invoice_id=invoice_id,
            loaded_at=datetime(2024, 8, day),
            quantity=raw_id,
            **overrides,
        )

    load_warehouse(store, incoming(make_loaded_row(1, "earlier", 1)))
    rows = [
        make_loaded_row(2, "earlier", 2),
        make_loaded_row(3, "copied", 2),
        make_loaded_row(4, "lone", 7),
        make_loaded_row(5, "copied", 8, city=None),
    ]
    rows += [
        make_loaded_row(6, "copied", 8),
        make_loaded_row(7, "copied", 9),
        make_loaded_row(8, "later", 8),
    ]
    with store.change() as txn:
        txn.append(RAW_TABLE, make_dataframe(spark, RAW_TABLE, rows))
    load_warehouse(store, Incoming.from_raw(store.read(RAW_TABLE)))

    period = datetime(2024, 8, 2), datetime(2024, 8, 8)
    assert rollback.roll_back_loads(store, *period) == rollback.RollbackResult(
        3, facts_deleted=1, facts_replaced=1
    )
    assert values(store.read(FACT_TABLE), "invoice_id", "quantity") == [
        ("copied", 6),
        ("earlier", 1),
        ("later", 8),
    ]
    assert values(store.read(rollback.WITHDRAWN_ROWS_TABLE), "raw_id") == [2, 3, 4]
    assert values(store.read(RAW_TABLE), "raw_id") == [5, 6, 7, 8]
    before = store.snapshot()
    assert rollback.roll_back_loads(store, *period) == rollback.RollbackResult(0, 0, 0)
    assert store.snapshot().base == before.base


def test_custom_dimension_accepts_any_columns_and_is_unchanged_by_empty_input(
    spark, store
):
    source_df = spark.createDataFrame(
        [(3, "a", 1), (1, None, 2), (2, None, 3)], "seen long, colour string, size int"
    )
    load = partial(
        dimensions.load_custom_dimension,
        store,
        name="look_dim",
        columns=["colour", "size"],
        order="seen",
    )
    assert load(source_df) == 3
    assert (load(source_df, unique=["colour"]), load(source_df.limit(0))) == (2, 0)
    assert values(store.read("look_dim"), "member_id", "colour", "size") == [
        (1, None, 2),
        (2, "a", 1),
    ]


def test_corrections_to_adjacent_invoice_ids_rewrite_only_one_file(
    store, incoming, settings, monkeypatch
):
    monkeypatch.setattr(ranges, "MIN_RANGE_ROWS", 10)
    settings({"spark.sql.shuffle.partitions": 8})
    hot_key_rows = [
        make_raw_row(raw_id, invoice_id="A-0", quantity=raw_id)
        for raw_id in range(900, 1_000)
    ]
    load_warehouse(
        store,
        incoming(*(make_raw_row(raw_id) for raw_id in range(100, 300)), *hot_key_rows),
    )
    files_before = set(store.read(FACT_TABLE).inputFiles())
    corrections.apply_corrections(
        store,
        incoming(*(make_raw_row(raw_id, quantity=9) for raw_id in range(295, 300))),
    )
    assert (
        len(files_before) > 4
        and len(files_before - set(store.read(FACT_TABLE).inputFiles())) == 1
    )
    assert dict(store.read(FACT_TABLE).groupBy("quantity").count().collect()) == {
        2: 195,
        9: 5,
        900: 1,
    }


def test_merges_misspelt_branches_but_not_distinct_branches_with_similar_names(
    spark, tmp_path
):
    fact_counts = {
        "Terminal 1": 51,
        "Terminal 2": 49,
        "Terminal 3": 1,
        "Termnal 2": 3,
        "Gate A": 30,
        "Gate B": 1,
    }
    fact_counts |= {
        "Harbor": 20,
        "Harbour": 3,
        "Harbon": 2,
        "Harbours": 1,
        "Termnl 2": 1,
    }
    members = [
        {"branch_id": branch_id, "branch_name": name, "city": "Port"}
        for branch_id, name in enumerate(fact_counts)
    ]
    facts = [
        {"invoice_id": f"{name}/{n}", "branch_id": branch_id}
        for branch_id, name in enumerate(fact_counts)
        for n in range(fact_counts[name])
    ]
    store = create_working_copy(
        spark,
        write_tables(tmp_path, branch_dim=members, sales_fact=facts),
        [BRANCH.table, FACT_TABLE],
    )
    assert upkeep.merge_misspelt_branches(store) == 6
    assert values(
        store.read(upkeep.BRANCH_MERGES_TABLE), "branch_name", "main_name", "status"
    ) == [
        ("Gate B", "Gate A", "other_number"),
        ("Harbon", "Harbor", "merged"),
        ("Harbour", "Harbor", "too_large"),
        ("Harbours", "Harbor", "ambiguous"),
        ("Terminal 2", "Terminal 1", "other_number"),
        ("Terminal 3", "Terminal 1", "other_number"),
        ("Termnal 2", "Terminal 2", "merged"),
        ("Termnl 2", "Terminal 2", "merged"),
    ]
    expected_remappings = [
        *((f"Harbon/{n}", 8, 6) for n in range(2)),
        *((f"Termnal 2/{n}", 3, 1) for n in range(3)),
    ]
    expected_remappings.append(("Termnl 2/0", 10, 1))
    assert (
        values(store.read(upkeep.BRANCH_MOVES_TABLE), "invoice_id", "old_id", "new_id")
        == expected_remappings
    )
    assert store.read(FACT_TABLE).filter("branch_id = 1").count() == 53


def test_staging_overwrites_only_selected_tables_and_requires_raw_table(
    spark, store, tmp_path
):
    with pytest.raises(TableNotFoundError):
        load_staging(store, store)
    for raw_id, tables in enumerate((["stg_date", "stg_time"], ["stg_date"])):
        source = Store(
            spark,
            write_tables(tmp_path / str(raw_id), raw_sales_data=[make_raw_row(raw_id)]),
        )
        load_staging(source, store, tables)
    assert (
        values(store.read("stg_date"), "raw_id"),
        values(store.read("stg_time"), "raw_id"),
    ) == ([1], [0])
    assert (
        build_staging_table(source.read(RAW_TABLE), "stg_other").collect()
        == source.read(RAW_TABLE).collect()
    )


def test_interrupted_load_exposes_no_partial_writes_and_preserves_committed_ids(
    store, incoming, scratch
):
    batch = incoming(
        make_raw_row(2, branch="south"), make_raw_row(1), make_raw_row(3, city="c" * 51)
    )
    job = partial(load_warehouse, incoming=batch)
    dimensions.extend_dimensions(
        store, incoming(make_raw_row(0, branch="SOUTH")), scratch, [BRANCH]
    )

    assert stop_before_writing(job, store, {"time_dim"})
    assert store.read(BRANCH.table).count() == 1
    assert stop_before_publishing(job, store, lambda txn: FACT_TABLE in txn.updates)
    assert not store.snapshot().has(FACT_TABLE)
    job(store)
    assert values(store.read(BRANCH.table), "branch_id", "branch_name") == [
        (1, "South"),
        (2, "North"),
    ]
    assert values(store.read(FACT_TABLE), "invoice_id", "branch_id") == [
        ("A-1", 2),
        ("A-2", 1),
    ]
    assert values(
        store.read(dimensions.REJECTED_KEYS_TABLE), "table_name", "raw_id"
    ) == [(BRANCH.table, 3)]


def test_surrogate_keys_are_contiguous_across_partitions(
    store, incoming, scratch, monkeypatch
):
    monkeypatch.setattr(dimensions, "_MEMBERS_PER_TASK", 5)
    rows = [make_raw_row(-n, branch=str(n)) for n in range(200)]
    dimensions.extend_dimensions(store, incoming(*rows), scratch, [BRANCH])
    assert values(store.read(BRANCH.table), "branch_id", "branch_name") == [
        (n, str(200 - n)) for n in range(1, 201)
    ]


def test_extend_dimensions_supports_user_defined_dimension(store, incoming, scratch):
    city_dimension = Dimension(
        "city_dim", "stg_branch", "city_id", ("city",), first_seen=("branch_name",)
    )
    batch = incoming(
        make_raw_row(3, city="HILL", branch="b"),
        make_raw_row(2, city="hill", branch="a"),
        make_raw_row(4, city=None),
    )
    dimensions.extend_dimensions(store, batch, scratch, [city_dimension])
    assert values(store.read("city_dim"), *city_dimension.schema.names) == [
        (1, "Hill", "A"),
        (2, None, "North"),
    ]


def test_load_validation_reports_each_constraint_violation(awkward_store):
    with awkward_store.change() as txn:
        existing_df = txn.read(FACT_TABLE)
        duplicates_df = txn.append(FACT_TABLE, existing_df).rows
        with pytest.raises(ConstraintViolationError) as exc_info:
            validate_load(
                txn,
                duplicates_df,
                existing_df,
                dict.fromkeys(DIMENSIONS, DimensionStats()),
            )
    for violation in ("499 null or repeated", "stored twice", "orphaned", "null id"):
        assert violation in str(exc_info.value)


def test_dimension_rebuild_requires_valid_input_and_preserves_all_facts(
    awkward_store, incoming
):
    before = awkward_store.snapshot()
    assert (
        dimensions.rebuild_dimension(
            awkward_store, PRODUCT, incoming(make_raw_row(1, product_line="x" * 101))
        )
        == 0
    )
    assert awkward_store.snapshot().base == before.base
    assert (
        dimensions.rebuild_dimension(awkward_store, PRODUCT, incoming(make_raw_row(1)))
        == 1
    )
    assert values(
        awkward_store.read(FACT_TABLE).select("product_id").distinct(), "product_id"
    ) == [None, 9]
    assert_same_rows(
        *(
            tables.read(FACT_TABLE).drop("product_id").collect()
            for tables in (awkward_store, before)
        )
    )


def test_corrections_preserve_ids_add_only_referenced_members_and_are_idempotent(
    store, incoming
):
    load_warehouse(store, incoming(make_raw_row(1)))
    batch = incoming(
        make_raw_row(2, invoice_id="A-1", branch="elsewhere", sales_amount=None),
        make_raw_row(3, invoice_id="A-1", payment=None),
        make_raw_row(4, branch="south"),
    )
    assert corrections.apply_corrections(store, batch) == corrections.UpsertResult(
        inserted=1, updated=1
    )
    assert values(store.read(FACT_TABLE), "invoice_id", "branch_id", "total") == [
        ("A-1", 1, None),
        ("A-4", 2, 21),
    ]
    assert values(store.read(BRANCH.table), "branch_name") == ["North", "South"]
    assert corrections.apply_corrections(store, batch) == corrections.UpsertResult(
        inserted=0, updated=0
    )


@pytest.mark.parametrize(
    "repair",
    [
        lambda store: corrections.repair_customer_keys(
            store, Incoming.from_raw(store.read(RAW_TABLE))
        ),
        upkeep.adopt_orphans,
        upkeep.merge_misspelt_branches,
    ],
    ids=["customer keys", "orphans", "misspelt branches"],
)
def test_repair_updates_only_foreign_keys_and_is_idempotent(awkward_store, repair):
    before_df = awkward_store.read(FACT_TABLE)
    updated_count = repair(awkward_store)
    after_df = awkward_store.read(FACT_TABLE)
    assert 0 < updated_count == after_df.exceptAll(before_df).count()
    assert_same_rows(
        after_df.select("invoice_id", *MEASURES).collect(),
        before_df.select("invoice_id", *MEASURES).collect(),
    )
    assert repair(awkward_store) == 0


def test_orphan_repair_restores_referential_integrity(awkward_store):
    upkeep.adopt_orphans(awkward_store)
    star = Star(awkward_store.read)
    assert find_orphan_keys(star.fact, star).count() == 0
    assert star.fact.dropna(subset=DIMENSION_IDS).count() == star.fact.count()


def test_summary_merge_counts_each_invoice_once_and_rewrites_only_affected_months(
    awkward_store, incoming
):
    def get_files_by_month() -> dict:
        summary_df = awkward_store.read(summary.SUMMARY_TABLE)
        return dict(
            summary_df.select(
                F.date_format("full_date", "yyyy-MM"), "_metadata.file_path"
            ).collect()
        )

    summary.build_summary(awkward_store)
    files_before = get_files_by_month()
    late_batch = incoming(
        make_raw_row(1), make_raw_row(2, invoice_id="late", sale_date=date(2023, 1, 30))
    )
    assert [
        summary.merge_into_summary(awkward_store, late_batch) for _ in range(2)
    ] == [1, 0]
    assert [
        month
        for month, path in get_files_by_month().items()
        if path != files_before[month]
    ] == ["2023-01"]
    assert sum(values(awkward_store.read(summary.SUMMARY_TABLE), "added_invoices")) == 1


def test_raw_compaction_removes_duplicates_and_preserves_schema(awkward_store):
    ingestion_columns = ["raw_id", "load_id", "loaded_at"]
    before_df = awkward_store.read(RAW_TABLE)
    assert stop_before_publishing(copies.compact_raw, awkward_store, lambda txn: True)
    assert awkward_store.read(RAW_TABLE).count() == before_df.count()
    copies.compact_raw(awkward_store)
    assert awkward_store.read(RAW_TABLE).schema == SCHEMAS[RAW_TABLE]
    assert_same_rows(
        awkward_store.read(RAW_TABLE).drop(*ingestion_columns).collect(),
        before_df.drop(*ingestion_columns).distinct().collect(),
    )
