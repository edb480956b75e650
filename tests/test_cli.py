from datetime import date

import pytest

from tablemend.catalog import JOB_REGISTRY
from tablemend.cli import build_parser


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for job in JOB_REGISTRY:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job.__name__, "--help"])
        assert (
            exc_info.value.code == 0 and "the folder to read" in capsys.readouterr().out
        )
    assert all(job.__name__ in parser.format_help() for job in JOB_REGISTRY)


@pytest.mark.parametrize(
    ("job", "option", "text", "value"),
    [
        ("search_entries", "lock-date", "2024-08-31", date(2024, 8, 31)),
    ],
)
def test_options_are_parsed_to_expected_types(job, option, text, value):
    options = build_parser().parse_args([job, "source", f"--{option}", text])
    assert getattr(options, option.replace("-", "_")) == value
