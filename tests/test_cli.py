import pytest

from tests.builders import appointment, write_tables
from turnout.cli import main
from turnout.jobs import JOBS
from turnout.sources.sinks import read_table


def test_list_describes_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)


def test_run_applies_date_window_and_writes_output(spark, tmp_path):
    appointments = [appointment(n, f"2021-0{n}-15 09:00") for n in (1, 2, 3)]
    source = write_tables(tmp_path / "source", appointments=appointments)
    output = str(tmp_path / "result")
    window_args = ["--start", "2021-02-01", "--now", "2021-04-01T08:00"]
    main(
        [
            "run",
            "calendar_features",
            "--source",
            source,
            *window_args,
            "--output",
            output,
        ]
    )
    assert [row.appt_id for row in read_table(spark, output).collect()] == [2]


def test_run_with_repair_cleans_source_data(spark, tmp_path):
    source = write_tables(
        tmp_path / "source", diagnoses=[(1, "305.10", "problem", None)]
    )
    output = str(tmp_path / "result")
    repair_args = ["--repair", "--start", "2021-02-01"]
    main(
        [
            "run",
            "chart_conditions",
            "--source",
            source,
            *repair_args,
            "--output",
            output,
        ]
    )
    assert read_table(spark, output).select("patient_id", "tobacco").collect() == [
        (1, 1)
    ]


@pytest.mark.usefixtures("spark")
def test_run_prints_result_by_default(tmp_path, capsys):
    source = write_tables(tmp_path, providers=[(1, None, "Dentist", None)])
    main(["run", "specialty_frequencies", "--source", source])
    assert "dentist" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["feature_table_refresh"], "needs --start"),
        (
            ["feature_table_refresh", "--start", "2021-02-01", "--now", "2021-02-15"],
            "is empty",
        ),
        (["chart_conditions", "--target", "somewhere"], "use --output"),
        (["chart_conditions", "--exclude", "1"], "cannot --exclude"),
        (["chart_conditions", "--repair"], "--repair needs --start"),
        (
            ["stream_insurance_mix", "--repair", "--start", "2021-02-01"],
            "reads a stream",
        ),
    ],
)
def test_rejects_invalid_arguments(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--source", "nowhere"])
    assert complaint in capsys.readouterr().err
