"""Tests for the two CLI entry points: the job runner and the SQL script runner."""

from pathlib import Path

import pytest

from haulwatch import cli
from haulwatch.catalog import all_jobs
from haulwatch.plans import script
from haulwatch.session import fork_session
from tests.support.tables import (
    epoch_ms_to_datetime,
    collect_sorted_tuples,
    write_tables,
)


def test_no_arguments_lists_all_jobs_with_summaries(capsys):
    cli.main([])
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert summaries.keys() == all_jobs().keys()
    assert all(summary.endswith(".") for summary in summaries.values())


def test_describe_includes_returns_section_for_every_job(capsys):
    for name in all_jobs():
        cli.main([name, "--describe"])
        assert "Returns:" in capsys.readouterr().out, name


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["no_such_job", "--data-dir", "."], "there is no job"),
        (["vehicle_speed"], "--data-dir"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err


def test_job_runs_from_settings_file_and_cleans_up_scratch(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", vehicle_info=[(0, 1, 200, 2000, 5, epoch_ms_to_datetime(5))]
    )
    settings_path = tmp_path / "settings.toml"
    result_path = str(tmp_path / "result")
    settings_path.write_text(
        f"data_dir = '{data_dir}'\n[limits]\nengine_temperature = 199\n"
    )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.glob("haulwatch/*"))

    cli.main(
        [
            "sensor_alerts_stream",
            "--settings",
            str(settings_path),
            "--result",
            result_path,
        ],
        spark,
    )

    alerts = collect_sorted_tuples(
        spark.read.parquet(result_path), "alert_type", "alert_value"
    )
    assert alerts == [("ENGINE_OVERHEAT", 200)]
    assert set(scratch_dir.glob("haulwatch/*")) == paths_before


@pytest.mark.parametrize(
    "text, expected",
    [
        ("A; B", ["A", "B"]),
        ("-- note; here\nA;;\n\n/* x; y */", ["A"]),
        ("A 'x;--y' \"/*\" `;`;", ["A 'x;--y' \"/*\" `;`"]),
        ("A 'it\\'s;'; B", ["A 'it\\'s;'", "B"]),
        ("SELECT /*+ REBALANCE */ 1", ["SELECT /*+ REBALANCE */ 1"]),
        ("begin A CASE END; B; end; C", ["begin A CASE END; B; end", "C"]),
        ("BEGIN BEGIN A; END; B; END; C", ["BEGIN BEGIN A; END; B; END", "C"]),
        ("BEGIN IF x THEN A; END IF; END; C", ["BEGIN IF x THEN A; END IF; END", "C"]),
    ],
)
def test_script_is_split_on_top_level_semicolons(text, expected):
    assert list(script.split_statements(text)) == expected


@pytest.mark.parametrize("arguments", [[], ["one.sql", "two.sql"]])
def test_script_runner_requires_exactly_one_path(arguments):
    with pytest.raises(SystemExit, match="usage"):
        script.main(arguments)


def test_script_runs_set_and_ddl_statements_in_order(spark, tmp_path):
    path = tmp_path / "script.sql"
    session = fork_session(spark, {})
    path.write_text(
        "SET answer = 42; -- why\nCREATE TEMPORARY VIEW v AS SELECT ${answer} AS x"
    )
    script.main([str(path)], session)
    assert collect_sorted_tuples(session.table("v")) == [(42,)]
    assert not spark.catalog.tableExists("v")
