import csv
import inspect

import pytest

from mallscope import cli
from mallscope.sources import tables
from mallscope.sources.warehouse import Warehouse
from tests.support import values

COMMANDS = cli.JOBS | cli.PIPELINES | cli.REPORTS | cli.STREAMS | cli.OTHER_LOAD_JOBS


def read_exported_csv(directory):
    (file,) = directory.glob("*.csv")
    return list(csv.DictReader(file.read_text(encoding="utf-8").splitlines()))


def test_command_parameters_match_job_signatures():
    for job, parameters in COMMANDS.items():
        inspect.signature(job).bind(
            **{parameter.keyword: None for parameter in parameters}
        )


def test_end_to_end_from_raw_traces_to_csv_export(spark, sample_dir, tmp_path):
    (tmp_path / "rules.toml").write_text("visit_points = [10, 20]\n")

    def run_cli(command):
        cli.main(
            f"--raw {sample_dir} --output {tmp_path}/out --settings {tmp_path}/rules.toml {command}".split()
        )

    run_cli("job mall-traces --first 20200101 --last 20200110 --mall outlets")
    run_cli("job mall-day-stats --first 20200101 --last 20200110")
    run_cli("job vip-weekly --start 20200101 --end 20200110")
    run_cli("job vip-portrait --start 20200101 --end 20200110")
    run_cli(
        f"select vip-portrait --cnt >=2 --cnt <4 --limit 7 --folder {tmp_path}/selection"
    )
    run_cli(
        f"report filter-funnel --start 20200101 --folder {tmp_path}/funnel --single-file"
    )

    selected_rows = read_exported_csv(tmp_path / "selection")
    assert [row["end_date"] for row in selected_rows] == ["20200110"] * 7
    assert all(
        row["cnt_w"] in "23" and float(row["loyalty"]) >= 20 for row in selected_rows
    )
    assert [row["part_mall"] for row in read_exported_csv(tmp_path / "funnel")] == [
        "outlets"
    ] * 7


@pytest.mark.parametrize(
    "command", ["load trace", "load trace --period 20200101", "stream ingest-traces"]
)
def test_loads_trace_files_from_landing_directory(spark, tmp_path, command):
    (tmp_path / "landing").mkdir()
    # Synthetic trace record.
    (tmp_path / "landing" / "trace_20200101.txt").write_text("20200101|||u|||1|2|3\n")
    cli.main(f"--raw {tmp_path}/raw {command} --landing {tmp_path}/landing".split())
    assert values(
        Warehouse(spark, f"{tmp_path}/raw").read(tables.SIGNAL_TRACE), "userid"
    ) == ["u"]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("job target-visits --first 20200230", "not a date"),
        ("job target-visits --first 20200101", "no table target_traces"),
        ("select vip-portrait --folder x --salary >1", "unrecognized arguments"),
        ("select vip-portrait --folder x --cnt many", "followed by a number"),
    ],
)
def test_invalid_commands_exit_with_error_message(
    spark, tmp_path, capsys, command, complaint
):
    with pytest.raises(SystemExit):
        cli.main(f"--raw {tmp_path} {command}".split())
    assert complaint in capsys.readouterr().err
