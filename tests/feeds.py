"""Minimal banking CSV feeds for tests. All rows, including the invalid ones, are synthetic."""

from pathlib import Path

from tests.support import write_file

POSTING_HEADER = "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT;BOOKED_AT\n"
BALANCE_HEADER = "ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT\n"


def write_ledger_feeds(folder: Path) -> Path:
    """Write ledger feeds with no chart of accounts.

    Account 1 is active (asset) and in local currency; account 2 is passive (liability) with exchange rate 2.
    """
    write_file(
        folder / "ft_posting_f/extract.csv",
        POSTING_HEADER
        + "02-01-2018;2;1;10;20;2018-01-02T10:00:00Z\n"
        + "02-01-2018;2;1;10.00;20.00;2018-01-02T10:00:00Z\n"
        + "01.02.2018;1;2;4;2;2018-02-01T10:00:00Z\n"
        + "03-01-2018;2;;10;20;2018-01-03T10:00:00Z\n"
        + "03-01-2018;2;1;ten;20;2018-01-03T10:00:00Z\n",
    )
    deliveries = {
        "ft_balance_f": BALANCE_HEADER
        + "31.12.2017;1;1;100\n2017-12-31;1;1;100\n31.12.2017;2;2;50\n31.13.2017;2;2;5\n",
        "md_account_d": "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;"
        "CURRENCY_CODE\n2017-01-01;2050-12-31;1;30101000;А;1;643\n2017-01-01;2050-12-31;2;40702000;П;2;036\n",
        "md_currency_d": "CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR\n"
        "2;2017-01-01;;036;É\x98\n",
        "md_exchange_rate_d": "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_RK;REDUCED_COURCE;CODE_ISO_NUM\n"
        "2017-01-01;;2;2;036\n",
    }
    for table, text in deliveries.items():
        encoding = "latin-1" if table == "md_currency_d" else "utf-8"
        write_file(folder / table / "load_date=2018-01-01/a.csv", text, encoding)
    (folder / "md_ledger_account_s").mkdir()
    return folder


def write_loan_feeds(folder: Path) -> Path:
    """Write loan feeds in which deal 1 appears twice, plus once with a null key, and product 7 has two names."""
    files = {
        "deal_info/refill.csv": "deal_rk,deal_num,deal_name,deal_sum,client_rk,account_rk,agreement_rk,deal_start_date,"
        "department_rk,product_rk,deal_type_cd,effective_from_date,effective_to_date\n"
        '1,№1,"Заём, «новый»",100,,,,2018-01-05,,7,AUTO,2018-01-01,\n'
        "1,№1,Заём старый,100,,,,2018-01-01,,7,AUTO,2018-01-01,\n"
        ",№1,Без ключа,100,,,,2018-01-01,,7,AUTO,2018-01-01,\n",
        "product/refill.csv": "product_rk,product_name,effective_from_date,effective_to_date\n"
        "7,Автокредит,2018-01-01,\n7,Ипотека,2018-01-01,\n",
        "dict_currency/load_date=2018-01-01/a.csv": "currency_cd,currency_name,effective_from_date,effective_to_date\n"
        "643,Рубль,2018-01-01,\n",
    }
    for name, text in files.items():
        write_file(folder / name, text, "cp1251")
    return folder
