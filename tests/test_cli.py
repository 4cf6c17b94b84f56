"""Tests for the CLI and its configuration. The database URL and password are dummy values."""

from __future__ import annotations

from pathlib import Path

import pytest

from millwright.cli import main
from millwright.configuration import ConfigurationError, load_configuration, locate
from millwright.jobs import JOBS
from millwright.sources.schemas import PURCHASES
from tests.support import make_purchase_line, collect_sorted, write_rows

DATABASE_SECTION = """
[source]
url = "jdbc:postgresql://erp.example.com/maintenance"
properties = { user = "etl", password = "${MADE_UP_PASSWORD}" }
"""


def test_refresh_reads_locations_from_config(spark, small_source, tmp_path, capsys):
    config_path = tmp_path / "refresh.toml"
    config_path.write_text(
        f'[source]\npath = "{small_source}"\n[destination]\npath = "{tmp_path / "out"}"\n'
    )
    assert main(["refresh", "--config", str(config_path)]) == 0
    assert "into reprogramacion_otm" in capsys.readouterr().out

    assert main(["releases", "--config", str(config_path)]) == 0
    releases = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert list(releases.values()) == [
        "item, motivo_compra",
        "motivo_reprogramacion, reprogramacion_otm",
    ]
    assert [
        len(list(Path(release_dir).glob("*.parquet/_SUCCESS")))
        for release_dir in releases
    ] == [2, 2]


def test_refresh_reports_failed_job_and_exits_with_status_1(spark, tmp_path, capsys):
    write_rows(
        tmp_path / "in" / "purchases.parquet",
        PURCHASES,
        [make_purchase_line(1, "lavado")],
    )
    assert (
        main(
            [
                "refresh",
                "--source",
                str(tmp_path / "in"),
                "--destination",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    report = capsys.readouterr().out
    assert "reschedules: FAILED" in report and "order_history" in report
    assert (
        "purchases: extracted 1 rows, loaded 1 into motivo_compra, 0 into item"
        in report
    )


def test_job_accepts_parameters_and_writes_output(spark, small_source, tmp_path):
    output = str(tmp_path / "words")
    assert (
        main(
            [
                "run",
                "unmatched_token_ranking",
                "--source",
                small_source,
                "--set",
                "top=1",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert collect_sorted(spark.read.parquet(output).select("kind", "token_rank")) == [
        ("item", 1),
        ("reason", 1),
    ]


def test_job_parameters_come_from_config_unless_overridden_by_cli(
    spark, small_source, tmp_path
):
    config_path = tmp_path / "jobs.toml"
    config_path.write_text(
        f'[source]\npath = "{small_source}"\n[jobs.unmatched_token_ranking]\ntop = 2\n'
    )
    for n_rows, extra_args in ((4, []), (2, ["--set", "top=1"])):
        output = str(tmp_path / f"words{n_rows}")
        assert (
            main(
                [
                    "run",
                    "unmatched_token_ranking",
                    "--config",
                    str(config_path),
                    "--output",
                    output,
                    *extra_args,
                ]
            )
            == 0
        )
        assert spark.read.parquet(output).count() == n_rows


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(JOBS)


@pytest.mark.parametrize(
    "arguments",
    [
        ["refresh", "--source", "somewhere"],
        ["refresh", "--config", "no-such-file.toml"],
        ["run", "no_such_job", "--source", "somewhere"],
        ["run", "reason_modes", "--source", "somewhere", "--set", "top=1"],
        ["run", "reason_modes", "--source", "somewhere", "--set", "top"],
    ],
)
def test_invalid_command_exits_with_status_2(spark, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_passwords_are_read_from_environment_and_not_exposed(
    spark, tmp_path, monkeypatch
):
    config_path = tmp_path / "database.toml"
    config_path.write_text(DATABASE_SECTION)
    with pytest.raises(ConfigurationError, match="MADE_UP_PASSWORD"):
        load_configuration(str(config_path))

    monkeypatch.setenv("MADE_UP_PASSWORD", "not-a-secret")
    configuration = load_configuration(str(config_path))
    database = locate(spark, configuration.source)
    assert database.properties == {"user": "etl", "password": "not-a-secret"}
    assert "not-a-secret" not in f"{configuration} {database}"


def test_rejects_location_with_both_path_and_url(tmp_path):
    config_path = tmp_path / "mixed.toml"
    config_path.write_text(
        '[source]\npath = "somewhere"\nurl = "jdbc:derby:memory:none"\n'
    )
    with pytest.raises(ConfigurationError, match="either a path"):
        load_configuration(str(config_path))
