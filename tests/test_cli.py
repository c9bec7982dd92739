from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tillbook import cli
from tillbook.catalog import discover_entry_points


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_entry_points())


def test_options_are_converted_to_parameter_types():
    args = cli.build_parser().parse_args(
        ["product_recommendations", "in", "--before", "2024-03-01", "--top", "3"]
    )
    assert (args.before, args.top) == (date(2024, 3, 1), 3)


def test_report_is_printed_and_saved_without_overwriting(shop, tmp_path, capsys):
    argv = [
        "churn_by_quarter",
        shop,
        "--year",
        "2023",
        "--save",
        str(tmp_path / "churn"),
        "--format",
        "csv",
    ]
    cli.main(argv)
    assert "25.00" in capsys.readouterr().out
    assert (
        next(tmp_path.glob("churn/part-*")).read_text().splitlines()[1]
        == "2023,1,1,4,25.00"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(argv)
