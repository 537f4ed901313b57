import pytest

from filmlake.cli import discover_jobs, main


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )
