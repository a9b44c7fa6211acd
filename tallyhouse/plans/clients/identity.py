"""Identity resolution for clients registered under multiple IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import aliased_columns, explode_records, record
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import join_lookup
from tallyhouse.sources.scratch import materialize


def resolve_identity_groups(clients: DataFrame, most_holders: int) -> DataFrame:
    """Group clients that are transitively linked by shared document or phone numbers.

    Identifiers are normalized to ignore case and formatting. Those with no nonzero digit, or shared
    by more than ``most_holders`` clients, are treated as placeholders and excluded from matching.
    An unmatched client forms a group of one.
    """
    clients = clients.filter("client_rk IS NOT NULL")
    normalized_identifiers = explode_records(
        [
            record(
                kind="'document'",
                value="upper(regexp_replace(document_no, '[^A-Za-z0-9]', ''))",
            ),
            record(kind="'phone'", value="regexp_replace(phone, '[^0-9]', '')"),
        ]
    )
    identifiers = (
        clients.select("client_rk", normalized_identifiers)
        .filter("value RLIKE '[1-9]'")
        .distinct()
    )
    identifier_stats = identifiers.groupBy("kind", "value").agg(
        *aliased_columns(holders="count(*)", first_holder="min(client_rk)")
    )
    # Link clients sharing an identifier to the one with the lowest ID, to avoid generating all pairwise edges.
    shared_identifiers = join_lookup(
        identifiers,
        identifier_stats.filter(f"holders BETWEEN 2 AND {most_holders}"),
        ["kind", "value"],
        "inner",
    )
    edges = shared_identifiers.selectExpr("client_rk AS a", "first_holder AS b").filter(
        "a <> b"
    )

    components = connected_components(materialize(edges, "links")).withColumnRenamed(
        "node", "client_rk"
    )
    client_groups = (
        clients.select("client_rk").distinct().join(components, "client_rk", "left")
    )
    group_cols = aliased_columns(
        group_rk="coalesce(group_rk, client_rk)", group_size="coalesce(group_size, 1)"
    )
    return client_groups.select("client_rk", *group_cols)
