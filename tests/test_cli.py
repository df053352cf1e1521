"""Tests for the command-line interface."""

import shutil
from pathlib import Path

from stockflow.cli import main
from stockflow.schemas import REPLENISHMENT_INPUTS
from tests.chain import write_text_feeds
from tests.support import assert_matches_sql, day, collect_tuples


def test_load_analyze_and_query(spark, tiny_dir, tmp_path, capsys):
    curated_dir, reports_dir, settings_path = (
        str(tmp_path / name) for name in ("curated", "reports", "settings.toml")
    )
    Path(settings_path).write_text("gaps_as_zero = true\ndefault_lead_time = 9")
    assert (
        main(
            [
                "load",
                tiny_dir,
                curated_dir,
                "--format",
                "parquet",
                "--settings",
                settings_path,
            ]
        )
        == 0
    )
    assert collect_tuples(
        spark.read.parquet(f"{curated_dir}/{REPLENISHMENT_INPUTS}"), "lead_time_days"
    ) == [(9,), (9,)]
    assert (
        main(
            [
                "analyze",
                curated_dir,
                reports_dir,
                "--curated-format",
                "parquet",
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert main(["query", "top_skus", tiny_dir, "--output", str(tmp_path / "top")]) == 0
    assert main(["list"]) == 0
    assert main(["load", reports_dir, curated_dir]) == 1
    captured = capsys.readouterr()
    assert (
        "|forecast_error_histogram|0 " in captured.out
        and "stream_current_stock" in captured.out
    )
    assert "table sales_daily" in captured.err


def test_stream_resumes_from_state_directory(spark, tiny_dir, tmp_path):
    source_dir = tmp_path / "raw" / "sales_daily.parquet"
    output_dir = str(tmp_path / "totals")
    source_dir.mkdir(parents=True)
    shutil.copy(Path(tiny_dir, "products.parquet"), source_dir.parent)
    command = [
        "query",
        "stream_daily_sales",
        str(source_dir.parent),
        "--keep",
        str(tmp_path / "state"),
        "--output",
        output_dir,
    ]
    for batch_number in (1, 2):
        shutil.copy(
            Path(tiny_dir, source_dir.name), source_dir / f"{batch_number}.parquet"
        )
        assert main(command) == 0
        assert collect_tuples(
            spark.read.parquet(output_dir), "units_sold", "row_count"
        ) == [(0, batch_number), (4 * batch_number, batch_number)]
    assert (
        main(["query", "top_skus", tiny_dir, "--keep", str(tmp_path / "nothing")]) == 1
    )


def test_query_reads_uploads_from_subdirectory_and_streams_csv(
    spark, tiny_dir, tmp_path, capsys
):
    raw_dir = write_text_feeds(tiny_dir, tmp_path / "raw")
    output_dir = str(tmp_path / "out")
    Path(raw_dir, "sales_files").mkdir()
    Path(raw_dir, "sales_files", "monday.csv").write_text(
        "sku_id,store_id,date,units_sold\na,s,2024-01-01,3\n"
    )
    assert main(["query", "read_sales_files", raw_dir, "--output", output_dir]) == 0
    assert collect_tuples(spark.read.parquet(output_dir)) == [
        (1, day(1), "S", "A", 3, None)
    ]
    for query_name in ("stream_current_stock", "stream_daily_sales"):
        assert main(["query", query_name, raw_dir, "--output", output_dir]) == 0
        assert_matches_sql(spark.read.parquet(output_dir), query_name, tiny_dir)
    assert (
        main(
            [
                "query",
                "stream_current_stock",
                write_text_feeds(tiny_dir, tmp_path / "bare", ["row_no"]),
            ]
        )
        == 1
    )
    assert "its header lacks row_no" in capsys.readouterr().err


def test_unused_command_lists_superseded_versions(spark, sample_dir, tmp_path, capsys):
    for _ in range(2):
        assert (
            main(
                [
                    "query",
                    "upsert_product_catalog",
                    sample_dir,
                    "--keep",
                    str(tmp_path / "products"),
                ]
            )
            == 0
        )
    capsys.readouterr()
    assert main(["unused", str(tmp_path)]) == 0
    assert [
        int(Path(line).parent.name[:10])
        for line in capsys.readouterr().out.splitlines()
    ] == [1, 2]
    assert main(["unused", sample_dir]) == 1
