"""Client data cleansing and reports in plain DuckDB SQL over the raw extract."""

from __future__ import annotations

from tallyhouse.plans.postings.sql import connected_components_sql

DEDUPLICATED_CLIENTS = """
SELECT DISTINCT ON (client_rk, effective_from_date) * FROM dm_client
ORDER BY effective_to_date, client_name, birth_date, document_no, phone, segment_cd, address
"""

DUPLICATE_ROWS = """
SELECT client_rk, effective_from_date, unnest(generate_series(2, count(*))) AS count_dup
FROM dm_client GROUP BY client_rk, effective_from_date
"""

DISTINCT_CLIENT_ROWS = "SELECT *, count(*) AS copies FROM dm_client GROUP BY ALL"

SEGMENT_HISTORY = """
WITH versions AS (
    SELECT client_rk, effective_from_date AS starts, max(segment_cd) AS segment_cd FROM dm_client
    WHERE client_rk IS NOT NULL AND effective_from_date IS NOT NULL GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY client_rk ORDER BY starts)
              - row_number() OVER (PARTITION BY client_rk, segment_cd ORDER BY starts) AS island
    FROM versions)
SELECT client_rk, min(starts) AS effective_from_date,
       coalesce(lead(min(starts)) OVER (PARTITION BY client_rk ORDER BY min(starts)) - 1, DATE '2999-12-31')
           AS effective_to_date,
       segment_cd, count(*) AS versions
FROM islands GROUP BY client_rk, segment_cd, island
"""

IDENTITY_GROUPS = f"""
WITH held AS (
    SELECT * FROM (
        SELECT client_rk, 'document ' || upper(regexp_replace(document_no, '[^A-Za-z0-9]', '', 'g')) AS token
        FROM dm_client
        UNION SELECT client_rk, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g') FROM dm_client)
    WHERE client_rk IS NOT NULL AND regexp_matches(token, '[1-9]')
    QUALIFY count(*) OVER (PARTITION BY token) <= 50),
sharing AS MATERIALIZED (
    SELECT one.client_rk AS a, other.client_rk AS b FROM held one JOIN held other USING (token)
    UNION SELECT client_rk, client_rk FROM dm_client WHERE client_rk IS NOT NULL)
SELECT node AS client_rk, group_rk, count(*) OVER (PARTITION BY group_rk) AS group_size
FROM ({connected_components_sql("sharing")})
"""
