"""Raw extracts from the bank's source systems, stored as ``<name>.parquet`` in a single directory.

The data is not validated: it may contain nulls, duplicate rows, duplicate keys and orphaned
foreign keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.warehouse import Table, Warehouse

# Column names match the source systems, including the misspellings "debet" and "reduced_cource".
SCHEMAS = {
    "ft_posting_f": """
        oper_date string, credit_account_rk bigint, debet_account_rk bigint,
        credit_amount decimal(18,2), debet_amount decimal(18,2), booked_at timestamp""",
    "ft_balance_f": """
        on_date string, account_rk bigint, currency_rk bigint, balance_out decimal(18,2), load_date date""",
    "md_account_d": """
        data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string,
        char_type string, currency_rk bigint, currency_code string, load_date date""",
    "md_currency_d": """
        currency_rk bigint, data_actual_date date, data_actual_end_date date, currency_code string,
        code_iso_char string, load_date date""",
    "md_exchange_rate_d": """
        data_actual_date date, data_actual_end_date date, currency_rk bigint,
        reduced_cource decimal(12,6), code_iso_num string, load_date date""",
    "md_ledger_account_s": """
        chapter string, chapter_name string, section_number int, section_name string,
        subsection_name string, ledger1_account int, ledger1_account_name string, ledger_account int,
        ledger_account_name string, characteristic string, start_date date, end_date date, load_date date""",
    "rd_deal_info": """
        deal_rk bigint, deal_num string, deal_name string, deal_sum decimal(18,2), client_rk bigint,
        account_rk bigint, agreement_rk bigint, deal_start_date date, department_rk bigint,
        product_rk bigint, deal_type_cd string, effective_from_date date, effective_to_date date,
        from_feed boolean""",
    "rd_product": """
        product_rk bigint, product_name string, effective_from_date date, effective_to_date date,
        from_feed boolean""",
    "rd_loan_holiday": """
        deal_rk bigint, loan_holiday_type_cd string, loan_holiday_start_date date,
        loan_holiday_finish_date date, loan_holiday_fact_finish_date date, loan_holiday_finish_flg boolean,
        loan_holiday_last_possible_date date, effective_from_date date, effective_to_date date""",
    "rd_account": "account_rk bigint, currency_cd string, department_rk bigint",
    "rd_account_balance": """
        account_rk bigint, effective_date date, account_in_sum decimal(18,2), account_out_sum decimal(18,2)""",
    "dm_client": """
        client_rk bigint, effective_from_date date, effective_to_date date, client_name string,
        birth_date date, document_no string, phone string, segment_cd string, address string""",
}


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract as a stream. Each micro-batch reads all available files, so a delivery is never split."""
    # A glob pattern lets the path match either a single file or a directory.
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )


def store_extract(
    warehouse: Warehouse, data_dir: str, name: str, table_name: str
) -> Table:
    """Overwrite a warehouse table with the unmodified extract."""
    table = warehouse.table(table_name)
    table.replace(read_extract(warehouse.spark, data_dir, name))
    return table
