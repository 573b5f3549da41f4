import pytest

from starmart.cli import main
from starmart.schema import FACT_TABLE
from starmart.streaming.revenue import BRANCH_SALES_TABLE
from tests.rows import HEADER, make_csv_line, values, write_files


def test_cli_end_to_end_with_two_nightly_loads(spark, store, tmp_path, capsys):
    feed_dir = str(tmp_path / "feed")
    for night in (1, 2):
        lines = [
            HEADER,
            make_csv_line(invoice_id="every night"),
            make_csv_line(invoice_id=night),
        ]
        landing_dir = write_files(tmp_path / "landing", {f"{night}.csv": lines})
        main(
            [
                "nightly",
                store.location,
                landing_dir,
                "--new-only",
                "--index-buckets",
                "2",
            ],
            spark,
        )
        main(["feed", store.location, feed_dir], spark)
    assert values(store.read("stg_sales"), "invoice_id") == [
        "1",
        "2",
        "every night",
        "every night",
    ]
    assert values(store.read(FACT_TABLE), "invoice_id") == ["1", "2", "every night"]

    main(["stream", store.location, "branch-sales", feed_dir], spark)
    assert values(store.read(BRANCH_SALES_TABLE), "invoices") == [3]
    main(["maintain", store.location, "compact-raw"], spark)
    main(["nightly", store.location, landing_dir, "--new-only"], spark)
    assert store.read("raw_sales_data").count() == store.read("stg_sales").count() == 3
    main(["show", store.location, "sales_per_branch"], spark)
    assert "|North      |63.0000000000|" in capsys.readouterr().out

    for _ in range(2):
        main(["export", store.location, str(tmp_path / "analysts")], spark)
    exported_df = spark.read.parquet(
        str(tmp_path / "analysts"), recursiveFileLookup=True
    )
    assert values(exported_df, "invoice_id") == ["1", "2", "every night"]
    main(["rollback", store.location, "2000-01-01", "3000-01-01"], spark)
    assert store.read(FACT_TABLE).count() == store.read("stg_sales").count() == 0


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "branch_peak_hour" in capsys.readouterr().out
