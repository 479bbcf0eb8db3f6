"""CLI tests, including an end-to-end run from a raw hit log to a served prediction."""

from datetime import date
from pathlib import Path

import pytest

from cartcast import cli
from cartcast.model.network import Design, Network
from cartcast.names import CLIENT
from cartcast.queries.registry import all_queries
from cartcast.sources import catalog
from tests.support.awkward import HOT_CLIENT
from tests.support.compare import assert_same_rows, collect_sorted_values


def test_end_to_end_from_hit_log_to_predictions(warehouse, source, capsys):
    def run_cli(command):
        cli.main(
            [*command.split(), "--warehouse", warehouse.folder.path], warehouse.spark
        )

    run_cli(
        f"rebuild-reports --inputs {source.root} --first 2025-05-01 --last 2025-05-31"
    )
    with pytest.raises(ValueError, match="no complete sessions"):
        run_cli("retrain --run-day 2025-05-27")
    run_cli(
        "retrain --run-day 2025-07-15 --refit-bounds --hidden-size 10 --history-length 3"
    )
    run_cli("run-night --day 2025-05-26 --run-id first --free-space")
    run_cli(f"lookup --client {HOT_CLIENT}")

    assert "2025-05-26" in capsys.readouterr().out
    day = date(2025, 5, 26)
    visitors = collect_sorted_values(
        warehouse.read(catalog.USER_REPORTS, [day]), CLIENT
    )
    assert (
        collect_sorted_values(warehouse.read(catalog.PREDICTIONS), CLIENT) == visitors
    )
    network = Network.load(warehouse.read(catalog.MODEL_WEIGHTS))
    assert len(network.refitted_bounds) == 18
    assert network.design == Design(hidden_size=10, history_length=3)

    tables_dir = Path(warehouse.folder.path, "tables")
    assert not [
        file
        for spec in catalog.WORK_TABLES
        for file in tables_dir.glob(f"{spec.name}/data/*")
    ]
    [weights_file] = warehouse.read(catalog.MODEL_WEIGHTS).inputFiles()
    warehouse.table(catalog.MODEL_WEIGHTS).clear()
    run_cli("list-unused")
    assert [folder in weights_file for folder in capsys.readouterr().out.split()] == [
        True
    ]


def test_query_command_writes_result(source, awkward, tmp_path):
    output_path = str(tmp_path / "funnel")
    command = f"query --name daily_shopping_funnel --inputs {source.root} --output {output_path}"
    cli.main(command.split(), source.spark)
    assert_same_rows(
        source.spark.read.parquet(output_path),
        awkward.expected("daily_shopping_funnel"),
    )


def test_rejects_unsupported_interval_before_writing(warehouse):
    command = (
        "load-history --landing pages --run-day 2025-05-03 --prediction-interval 7"
    )
    with pytest.raises(SystemExit):
        cli.main(
            [*command.split(), "--warehouse", warehouse.folder.path], warehouse.spark
        )
    assert not warehouse.folder.exists()


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_command_help_includes_description(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    assert cli.COMMANDS[name].__doc__.split()[0] in capsys.readouterr().out


def test_lists_all_queries_with_descriptions(capsys):
    cli.main(["list-queries"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)
