import inspect

import pytest

from martloom import cli
from martloom.commands import ANALYSES, JOBS
from martloom.plans.airline import AIRLINE_TABLES
from martloom.plans.report.questions_sql import ALL_ANSWERS
from martloom.sinks.tables import replace_table
from tests.building import make_airports, flight, make_source
from tests.comparing import assert_matches_sql, collect_sorted


def parse(command):
    return cli.build_parser().parse_args(command.split())


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for name, function in (JOBS | ANALYSES).items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert inspect.getdoc(function).split()[0] in capsys.readouterr().out


def test_job_requires_target(capsys):
    with pytest.raises(SystemExit, match="2"):
        parse("report --from-database sales")
    assert "required: --target" in capsys.readouterr().err


def test_analysis_reads_prefixed_tables_and_saves_result(spark, database):
    source = make_source(
        spark, airports=make_airports(A="a", B="b"), flights=[flight(1, leaves=24)]
    )
    for name in ("airports", "flights"):
        replace_table(source[name], f"{database}.sales_{name}")
    command = f"""destinations-on-day --from-database {database} --table-prefix sales_
               --city a --day 2016-09-14 --save {database}.reached"""
    cli.run(spark, parse(command))
    assert collect_sorted(spark.table(f"{database}.reached")) == [(17, "b", 1)]


def test_report_from_catalog_tables_is_idempotent(spark, tiny_tables, database):
    for name in AIRLINE_TABLES:
        command = f"load-table --from-folder {tiny_tables} --name {name} --target {database}.{name}"
        cli.run(spark, parse(command))
    for _ in range(2):
        cli.run(
            spark,
            parse(f"report --from-database {database} --target {database}.answers"),
        )
    assert_matches_sql(spark.table(f"{database}.answers"), ALL_ANSWERS, tiny_tables)


def test_stream_stops_after_processing_available_files(spark, database, tmp_path):
    make_source(spark, flights_v=[flight(1)])["flights_v"].write.parquet(
        str(tmp_path / "inbox")
    )
    command = f"stream-flights --inbox {tmp_path}/inbox --table {database}.t --checkpoint {tmp_path}/c"
    cli.run(spark, parse(command))
    assert collect_sorted(spark.table(f"{database}.t"), "flight_id") == [(1,)]
