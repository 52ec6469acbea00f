"""Test the CLI using the example config files."""

from pathlib import Path

import pytest

from tests import shop
from tillhouse import cli

EXAMPLE_CONFIG_DIR = Path(__file__).parents[1] / "config"


@pytest.fixture
def tillhouse(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test SparkSession and returns the exit code and stdout."""
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)
    return lambda *args: (cli.main([*map(str, args)]), capsys.readouterr().out.strip())


@pytest.fixture
def folders(tmp_path):
    for example in EXAMPLE_CONFIG_DIR.glob("*.toml"):
        (tmp_path / example.name).write_text(
            example.read_text().replace('"lake/', f'"{tmp_path}/')
        )
    return shop.set_up_shop(tmp_path)


def test_strict_run_rejection_rollback_and_publish(spark, tillhouse, folders, tmp_path):
    config = tmp_path / "strict.toml"
    exit_code, batch_id = tillhouse("strict", config, "--at", "2026-07-30T02:00")
    assert exit_code == 0 and batch_id.startswith("retail-")

    shop.write_deliveries(folders, sales="order_id\nO1\n")
    assert tillhouse("strict", config) == (cli.EXIT_REJECTED, "")
    assert tillhouse("roll-back", config, batch_id)[0] == 0
    assert tillhouse("publish", config)[0] == 0
    assert (
        spark.read.csv(str(tmp_path / "published/kpis.csv"), header=True).count() == 3
    )
    assert spark.table("gold.fact_sales").count() == 4
    assert len(list(tmp_path.glob("published/fact_sales/order_date=*"))) == 3


def test_diagnoses_run_and_releases_quarantined_sales(tillhouse, folders, tmp_path):
    config = tmp_path / "strict.toml"
    _, batch_id = tillhouse("strict", config)
    assert "C999|absent" in tillhouse("diagnose", config)[1].replace(" ", "")

    shop.write_deliveries(folders, customers=shop.CUSTOMERS_CSV.replace("C003", "C999"))
    tillhouse("strict", config)
    assert tillhouse("release", config, batch_id, tmp_path / "late") == (
        0,
        "1 released, 2 held",
    )
    assert tillhouse("runs", config)[1].count("complete|") == 2


@pytest.mark.usefixtures("folders")
def test_basic_job_prints_quality_report(tillhouse, tmp_path):
    exit_code, stdout = tillhouse("basic", tmp_path / "basic.toml")
    assert exit_code == 0 and "referential_integrity" in stdout


def test_ingest_files_skips_already_loaded_files(tillhouse, folders, tmp_path):
    for status in ("SUCCESS", "SKIPPED"):
        assert (
            tillhouse("ingest-files", folders.landing, tmp_path / "zone")[1].count(
                status
            )
            == 3
        )


def test_lists_queries_and_saves_query_results(spark, tillhouse, sample_dir, tmp_path):
    assert "strict_kpis: The strict job's total revenue" in tillhouse("queries")[1]
    assert (
        tillhouse("query", "strict_kpis", sample_dir, "--save", tmp_path / "kpis")[0]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "kpis")).count() == 3
