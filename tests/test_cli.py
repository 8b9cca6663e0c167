"""The command line."""

from barforge.__main__ import main


def test_show(spark, small, capsys):
    assert main(["show", "sector_list", small, "--rows", "3"]) == 0
    assert "sector" in capsys.readouterr().out


def test_run_reports_its_outcome(spark, small, scratch, capsys):
    code = main(["run", small, scratch, "--as-of", "2026-12-31"])
    out = capsys.readouterr().out
    assert '"new_rows"' in out and code in (0, 1)
    assert code == (1 if '"exit_code": 1' in out else 0)


def test_ingest_lands_the_matching_files_once(spark, small, scratch):
    from barforge.plans import jobs
    from barforge.sources import Warehouse

    command = ["ingest", small, scratch, "--glob", "vendor_bars.parquet"]
    assert main(command) == 0
    landed = Warehouse(spark, scratch).read("raw_prices").count()
    assert landed == jobs.full_reload(spark, small).count()
    assert main(command) == 0
    assert Warehouse(spark, scratch).read("raw_prices").count() == landed
