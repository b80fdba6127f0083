import pytest

from swayline import cli
from swayline.session import required_settings


@pytest.mark.parametrize(
    "arguments", [[], *([name] for name in cli.discover_jobs())], ids=str
)
def test_every_job_prints_help(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*arguments, "--help"])
    assert exc_info.value.code == 0 and "usage: swayline" in capsys.readouterr().out


def test_option_types_match_job_parameter_types():
    command = (
        "two_person_magnitude_job --data-dir d --pids A B --max-batches 3 --delay-s 0.5"
    )
    options = cli.build_parser().parse_args(command.split())
    assert (options.pids, options.max_batches, options.delay_s) == (["A", "B"], 3, 0.5)
    assert (options.batch_size, options.work_dir) == (500, None)


def test_job_writes_result_to_output_path(spark, small_data, work):
    output = (work / "result").path
    timezone_key = "spark.sql.session.timeZone"
    with required_settings(spark, {timezone_key: spark.conf.get(timezone_key)}):
        cli.main(
            [
                "first_readings",
                "--data-dir",
                small_data,
                "--count",
                "3",
                "--output",
                output,
            ]
        )
    assert spark.read.parquet(output).count() == 3
