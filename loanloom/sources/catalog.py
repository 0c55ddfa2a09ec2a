"""Catalog views over a warehouse's Parquet files, refreshed whenever the warehouse switches to a new snapshot.

Each view is stored as a SQL template in which ``$name`` is a table placeholder and ``$joined_star`` is the fact table
joined to its dimensions. A view is replaced with a single command regardless of how many tables it joins, so readers
see each load atomically.
"""

from collections.abc import Collection
from string import Template
from typing import TYPE_CHECKING

from loanloom.functions.sql import quoted
from loanloom.operators.key_ranges import build_key_range_predicate
from loanloom.schema.star import FACT, JOIN_ORDER, STAR_TABLES
from loanloom.session import concurrently

if TYPE_CHECKING:
    from loanloom.sources.warehouse import Snapshot

JOINED_STAR = "joined_star"

# Merges no partitions, but forces a separate shuffle for the next join, which Spark needs to split a skewed key.
_KEEP_SPLITTABLE = "/*+ COALESCE(1000000) */"


def build_view_template(snapshot: "Snapshot", description: str, query: str) -> str:
    """Build the template to store in ``snapshot.views`` for a query with ``$name`` table placeholders."""
    return f"COMMENT {quoted(description)} TBLPROPERTIES (warehouse = {quoted(snapshot.root)}) AS {query}"


def define_view(snapshot: "Snapshot", view: str) -> None:
    """Create or replace a view from ``snapshot.views`` over its tables' files in that snapshot."""
    template = Template(snapshot.views[view])
    table_queries = {
        name: (
            _build_star_join_sql(snapshot)
            if name == JOINED_STAR
            else f"({snapshot.stored(name).statement()})"
        )
        for name in template.get_identifiers()
    }
    snapshot.spark.sql(
        f"CREATE OR REPLACE VIEW {view} {template.substitute(table_queries)}"
    )


def _build_star_join_sql(snapshot: "Snapshot") -> str:
    """Build SQL equivalent to an inner join of the fact table and its dimensions, letting Spark prune unused large ones.

    Spark eliminates a left join to a table grouped by the join key if none of its columns are read. A large
    dimension whose keys are unique and have few gaps is joined that way, with a filter to exclude orphaned fact rows.
    """
    key_predicates = concurrently(
        snapshot.spark,
        lambda dim: build_key_range_predicate(snapshot[dim.table], dim.key),
        JOIN_ORDER,
    )
    joins = []
    for dimension, predicate in zip(JOIN_ORDER, key_predicates):
        table, key = snapshot.stored(dimension.table), dimension.key
        dimension_sql = table.statement()
        if predicate:
            columns = ", ".join(
                name if name == key else f"first({name}) AS {name}"
                for name in table.columns
            )
            dimension_sql = f"SELECT {_KEEP_SPLITTABLE} {columns} FROM ({dimension_sql}) GROUP BY {key}"
        joins.append(
            f"{'LEFT' if predicate else 'INNER'} JOIN ({dimension_sql}) USING ({key})"
        )
    has_valid_keys = " AND ".join(filter(None, key_predicates)) or "true"
    return f"(SELECT * FROM ({snapshot.stored(FACT).statement()}) WHERE {has_valid_keys}) {' '.join(joins)}"


def is_published(snapshot: "Snapshot", view: str) -> bool:
    """Return whether the view exists in this session's catalog and belongs to this warehouse."""
    if not snapshot.spark.catalog.tableExists(view):
        return False
    return (
        snapshot.spark.sql(f"SHOW TBLPROPERTIES {view} (warehouse)").first().value
        == snapshot.root
    )


def refresh_dependent_views(
    snapshot: "Snapshot", changed_tables: Collection[str]
) -> None:
    """Redefine the published views that depend on any of ``changed_tables``."""
    changed_tables = (
        {*changed_tables, JOINED_STAR}
        if set(changed_tables) & set(STAR_TABLES)
        else set(changed_tables)
    )
    stale_views = [
        view
        for view, template in snapshot.views.items()
        if set(Template(template).get_identifiers()) & changed_tables
    ]
    concurrently(
        snapshot.spark,
        lambda view: is_published(snapshot, view) and define_view(snapshot, view),
        stale_views,
    )
