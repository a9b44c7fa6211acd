"""Expected export and import results in plain DuckDB SQL over the raw extracts."""

from __future__ import annotations

from tallyhouse.plans.ledger.sql import FORM_101

FORM_101_AS_TEXT = f"SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ({FORM_101})"
BALANCES_AS_TEXT = "SELECT CAST(COLUMNS(*) AS VARCHAR) FROM rd_account_balance"

CLIENTS_WITHOUT_EMPTY_TEXT = """
SELECT * REPLACE (nullif(client_name, '') AS client_name, nullif(document_no, '') AS document_no,
                  nullif(phone, '') AS phone, nullif(segment_cd, '') AS segment_cd, nullif(address, '') AS address)
FROM dm_client
"""

DISTINCT_BALANCE_ROWS = "SELECT DISTINCT * FROM ft_balance_f"
