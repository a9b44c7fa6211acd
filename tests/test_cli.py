"""End-to-end tests that chain jobs through the CLI, as a scheduler would."""

import pytest

from tallyhouse.cli import main
from tests.feeds import write_ledger_feeds, write_loan_feeds
from tests.support import bag, make_df, jan, session_settings


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(*args):
        main(["--warehouse", warehouse.folder, *map(str, args)], spark)
        return capsys.readouterr().out.strip()

    return run_command


def test_ledger_pipeline_from_feeds_to_form_export_and_reimport(
    warehouse, run, tmp_path
):
    feeds = write_ledger_feeds(tmp_path / "feeds")
    assert "ft_posting_f" in run(
        "load-ledger", "--feeds", feeds, "--single-line", "ft_posting_f"
    )
    assert "240.00" in run("close", "--report-date", "2018-02-01")
    run("reload-turnover", "--first", "2018-01-02")
    run("roll-balances", "--first", "2018-02-01")
    run("backfill-form", "--first", "2018-01-15", "--last", "2018-02-15")
    assert (
        run("import-csv", "--path", run("export-csv", "--output", tmp_path / "outbox"))
        == "4"
    )
    assert bag(warehouse.table("dm.dm_f101_round_f_v2").read()) == bag(
        warehouse.table("dm.dm_f101_round_f").read()
    )
    assert "116.00" in run("show", "--name", "dm.dm_account_balance_f")
    assert "fill_form_101" in run("log")


def test_loan_jobs_run_on_adopted_tables(warehouse, run, tmp_path, sample_dir):
    for name in ("rd.loan_holiday", "rd.account", "rd.account_balance", "dm.client"):
        run(
            "adopt",
            "--name",
            name,
            "--path",
            f"{sample_dir}/{name.replace('.', '_')}.parquet",
        )
    balances = bag(warehouse.table("rd.account_balance").read())
    client_count = warehouse.table("dm.client").read().count()
    run("refill-loans", "--feeds", write_loan_feeds(tmp_path / "feeds"))
    assert "2018-01-01" in run("refresh-loan-mart")
    run("clean-clients")
    assert warehouse.table("dm.client").read().count() < client_count
    run("repair-balances")
    assert bag(warehouse.table("rd.account_balance").read()) != balances
    with pytest.raises(ValueError, match="undo that repair first"):
        run("repair-balances", "--trust", "opening")
    run("undo-repair")
    assert bag(warehouse.table("rd.account_balance").read()) == balances


def test_streams_and_reports_run_on_extracts_directory(warehouse, run, sample_dir):
    run("stream", "--job", "breaks", "--extracts", sample_dir)
    run("report", "--query", "balances.breaks_trust_closing", "--extracts", sample_dir)
    report_df = (
        warehouse.table("reports.breaks_trust_closing")
        .read()
        .drop("correct_sum")
        .distinct()
    )
    assert (
        bag(warehouse.table("live.balance_break_alerts").read())
        == bag(report_df)
        != bag([])
    )
    with pytest.raises(SystemExit):
        run("report", "--query", "balances.no_such_query", "--extracts", sample_dir)


def test_stored_balances_are_validated_and_repaired_using_trusted_side(
    spark, warehouse, run
):
    rows = [
        (1, jan(1), 0, 100),
        (1, jan(2), 90, 120),
        (2, jan(1), 5, 5),
        (2, jan(1), 5, 6),
    ]
    balances = warehouse.table("rd.account_balance")
    balances.replace(make_df(spark, "rd_account_balance", rows))
    warehouse.table("rd.account").replace(make_df(spark, "rd_account", []))
    warehouse.table("dm.dict_currency").replace(
        make_df(spark, "currency_cd string, currency_name string", [])
    )

    output = run(
        "show",
        "--name",
        balances.name,
        "--key",
        "account_rk=1",
        "effective_date=2018-01-02",
    )
    assert "120.00" in output and "2018-01-01" not in output
    run(
        "duplicates",
        "--name",
        balances.name,
        "--columns",
        "account_rk",
        "effective_date",
    )
    assert bag(warehouse.table("reports.duplicates").read()) == bag([(2, jan(1), 2)])
    run("breaks", "--trust", "opening")
    assert bag(warehouse.table("reports.balance_breaks").read()) == bag(
        [(1, jan(1), 100, jan(2), 90, 90)]
    )
    run("repair-balances", "--trust", "opening")
    assert bag(balances.read()) == bag([(1, jan(1), 0, 90), *rows[1:]])


def test_table_round_trips_through_jdbc(spark, warehouse, run):
    df = make_df(
        spark,
        "rd_account_balance",
        [(1, jan(1), 0, 100), (2, jan(20), None, 5), (None, None, 1, 1)],
    )
    warehouse.table("rd.sent").replace(df)
    with session_settings(
        spark,
        {"spark.tallyhouse.jdbc.url": "jdbc:derby:memory:command_line;create=true"},
    ):
        assert run("export-db", "--name", "rd.sent", "--db-table", "sums") == "3"
        assert (
            run(
                "import-db",
                "--name",
                "rd.fetched",
                "--db-table",
                "sums",
                "--split-by",
                "effective_date",
            )
            == "3"
        )
    assert bag(warehouse.table("rd.fetched").read()) == bag(df)
