import json

import pytest

from starmart.cli import build_parser, discover_jobs, main


@pytest.fixture(autouse=True)
def session(spark):
    """Ensure the test SparkSession is active so the CLI reuses it."""


def test_every_job_supports_help(capsys):
    parser = build_parser()
    for job_name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_settings_and_dates_are_read_from_options(shop, tmp_path, capsys):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps(
            {"labels": {"statuses": ["New", "OK", "Held", "Refused", "Sent", "Void"]}}
        )
    )
    date_args = ["--first-day", "2015-03-01", "--last-day", "2015-03-01"]
    assert (
        main(
            [
                "daily_status_snapshot",
                "--source",
                shop,
                "--settings",
                str(settings_path),
                *date_args,
            ]
        )
        == 0
    )
    assert "|2015-03-01   |Void  |1 " in capsys.readouterr().out
