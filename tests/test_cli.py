"""End-to-end CLI tests covering arguments, output files and exit codes."""

from pathlib import Path

import pytest

from tests.compare import assert_rows_equal, collect_values
from tests.frames import make_sale, sales
from tests.small_run import FILES, EXPECTED_SUMMARY_ITEMS, stored
from tillroll.cli import main
from tillroll.commands import INCREMENTAL_TABLES
from tillroll.registry import discover_queries
from tillroll.sinks.catalog_table import create_scratch_database
from tillroll.sinks.snapshots import Snapshot


@pytest.fixture
def two_copies(tmp_path):
    folder = str(tmp_path / "load")
    sales(make_sale(), make_sale()).write.parquet(folder)
    return ["--parquet-folder", folder]


@pytest.mark.parametrize("command", [["rollup"], ["stream", "summary"]])
def test_batch_and_stream_commands_publish_same_summary(spark, land, output, command):
    assert main([*command, "--csv-folder", land(FILES), "--output-root", output]) == 0
    assert_rows_equal(stored(spark, output, "summary_store"), EXPECTED_SUMMARY_ITEMS)


def test_rollup_fails_without_readable_source(output, caplog):
    assert main(["rollup", "--table", "absent_sales", "--output-root", output]) == 1
    assert "no source could be read" in caplog.text


def test_rollup_reads_loaded_catalog_table(spark, land, tmp_path, output, capsys):
    table_args = ["--table", f"{create_scratch_database(spark)}.sales"]
    location_args = ["--location", str(tmp_path / "sales")]
    assert (
        main(["load-table", "--csv-folder", land(FILES), *table_args, *location_args])
        == 0
    )
    assert main(["rollup", *table_args, "--output-root", output]) == 0
    assert "source: catalog\ninput: 3 rows, 7 units" in capsys.readouterr().out


def test_load_files_reports_new_file_count(land, output, capsys):
    for _ in range(2):
        assert (
            main(["load-files", "--csv-folder", land(FILES), "--target", output]) == 0
        )
    assert capsys.readouterr().out == "new files: 2\nnew files: 0\n"


def test_check_files_reports_issue_counts(land, output, capsys):
    april_csv = FILES["april/2.csv"]
    folder = land(
        {
            **FILES,
            "again.csv": april_csv,
            "more.csv": april_csv + "x",
            "bad.csv": "qty\n1\n2\n",
        }
    )
    assert main(["check-files", "--csv-folder", folder, "--output", output]) == 1
    assert capsys.readouterr().out.splitlines() == [
        "unusable files: 1",
        "repeated files: 1",
        "cut short files: 2",
        "refused records: 3",
    ]


def test_rollup_supports_mixed_headers(spark, land, output, caplog):
    folder = land(
        {**FILES, "kiosk.csv": "amount,category\n5,Gum\n", "bad.csv": "qty\n1\n"}
    )
    assert (
        main(
            [
                "rollup",
                "--csv-folder",
                folder,
                "--mixed-headers",
                "--output-root",
                output,
            ]
        )
        == 0
    )
    expected = [*EXPECTED_SUMMARY_ITEMS, ("Gum", "UNKNOWN", 5, 0, 1)]
    assert_rows_equal(stored(spark, output, "summary_store"), expected)
    assert "skipping 1 of 4 files" in caplog.text and "bad.csv" in caplog.text


def test_query_command_writes_full_result(spark, data_dir, output):
    assert (
        main(["query", "summary_by_region", "--data-dir", data_dir, "--output", output])
        == 0
    )
    assert spark.read.parquet(output).columns == [
        "region",
        "total_quantity",
        "total_sales",
    ]


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.splitlines())


def test_documentation_lists_every_query():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name for name in discover_queries() if f"| `{name}` |" not in documentation
    ] == []


def test_exports_refreshed_store_and_lists_old_version_as_unused(
    spark, land, tmp_path, output, capsys
):
    for action in ("add", "replace"):
        assert (
            main(
                [
                    "refresh-top-five",
                    "--csv-folder",
                    land(FILES),
                    "--output-root",
                    output,
                ]
            )
            == 0
        )
        assert capsys.readouterr().out.count(action) == 3
    store_args = ["--path", f"{output}/stores/top_five_store"]
    export_path = str(tmp_path / "export")
    assert main(["show", *store_args, "--output", export_path, "--format", "csv"]) == 0
    assert sorted(
        collect_values(spark.read.csv(export_path, header=True), "units_sold")
    ) == ["1", "2", "4"]
    assert main(["unused-folders", *store_args]) == 0
    assert [Path(line).is_dir() for line in capsys.readouterr().out.splitlines()] == [
        True
    ]


def test_unused_folders_rejects_non_table_path(tmp_path, capsys):
    (tmp_path / "data" / "precious").mkdir(parents=True)
    assert main(["unused-folders", "--path", str(tmp_path)]) == 1
    assert capsys.readouterr().out == ""


@pytest.mark.parametrize("kind", INCREMENTAL_TABLES)
def test_apply_load_is_idempotent_and_show_prints_result(
    two_copies, output, capsys, kind
):
    for _ in range(2):
        assert (
            main(
                [
                    "apply-load",
                    kind,
                    *two_copies,
                    "--load-id",
                    "may",
                    "--target",
                    output,
                ]
            )
            == 0
        )
    assert capsys.readouterr().out == "load may: applied\nload may: already applied\n"
    assert main(["show", "--path", output, "--kind", kind]) == 0
    stdout = capsys.readouterr().out
    assert stdout.count("North") == 1 and "margin_sum" not in stdout


@pytest.mark.parametrize("job", ["top-five", "daily", "drop-repeats"])
def test_streaming_job_writes_table_under_job_name(spark, two_copies, output, job):
    assert main(["stream", job, *two_copies, "--output-root", output]) == 0
    assert Snapshot.latest(spark, f"{output}/live/{job}").read().count() == 1


def test_csv_stream_ingests_but_daily_job_fails_without_loaded_at(
    spark, land, output, caplog
):
    path_args = ["--csv-folder", land(FILES), "--output-root", output]
    assert main(["stream", "ingest", *path_args]) == 0
    assert set(
        collect_values(spark.read.parquet(f"{output}/live/ingest"), "file_path")
    ) == set(FILES)
    assert main(["stream", "daily", *path_args]) == 1
    assert "loaded_at" in caplog.text
