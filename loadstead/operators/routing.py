"""Routing of rows to destination tables by category."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstead.operators.frames import collect_small, create_small_df, union_by_name

# Destination under which rows with no matching route are counted or stored.
UNROUTED = "_unrouted"


def map_values(
    value: Column, mapping: Mapping[str, str | int], data_type: str = "string"
) -> Column:
    """Look up the value in a small mapping embedded in the query plan. Return null if it is not found."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), f"map<string, {data_type}>"), value
    )


@dataclass(frozen=True)
class Routes:
    """Maps one column's values to tables. Matching is case- and whitespace-sensitive, and nulls are never routed."""

    column: str
    table_by_value: Mapping[str, str]

    def __post_init__(self):
        if (
            None in self.table_by_value
            or len({None, UNROUTED, *self.tables}) != len(self.tables) + 2
        ):
            raise ValueError("every route needs a value and a table of its own")

    @classmethod
    def from_rows(cls, df: DataFrame, column: str) -> "Routes":
        """Build routes from a DataFrame with two columns: value and table name."""
        pairs = collect_small(df, "routes", at_most=1000)
        if len(dict(pairs)) != len(pairs):
            raise ValueError("a value has more than one route")
        return cls(column, dict(sorted(pairs, key=str)))

    @property
    def tables(self) -> list[str]:
        """The routed table names. A route's number is its index in this list."""
        return list(self.table_by_value.values())

    @property
    def destinations(self) -> list[str]:
        """The routed table names, followed by the table for unrouted rows."""
        return [*self.tables, UNROUTED]

    def only(self, table: str) -> "Routes":
        """Return a copy containing only the route to `table`."""
        return Routes(
            self.column,
            {
                value: name
                for value, name in self.table_by_value.items()
                if name == table
            },
        )

    def is_routed(self) -> Column:
        """Return a condition that matches rows with a route. Supports predicate pushdown."""
        return F.col(self.column).isNotNull() & F.col(self.column).isin(
            list(self.table_by_value)
        )

    def destination(self) -> Column:
        """Return the row's destination table, aliased as `table_name`."""
        return F.coalesce(
            map_values(F.col(self.column), self.table_by_value), F.lit(UNROUTED)
        ).alias("table_name")

    def number(self) -> Column:
        """Return the index of the row's table in `destinations`, which is cheaper to shuffle and safe in a path."""
        index_by_value = {
            value: index for index, value in enumerate(self.table_by_value)
        }
        return F.coalesce(
            map_values(F.col(self.column), index_by_value, "int"),
            F.lit(len(index_by_value)),
        )


def union_tables(
    read_table: Callable[[str], DataFrame], tables: Sequence[str]
) -> DataFrame:
    """Union the given tables, adding `table_name` as the first column."""
    return union_by_name(
        read_table(table).select(F.lit(table).alias("table_name"), "*")
        for table in tables
    )


def summarise_tables(
    df: DataFrame, tables: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate `row_count` and `measures` by `table_name`. Empty tables get a count of 0 and null measures."""
    table_stats = df.groupBy("table_name").agg(
        F.count("*").alias("row_count"), *measures
    )
    table_names = create_small_df(
        df.sparkSession, [[table] for table in tables], "table_name string"
    )
    return table_names.join(table_stats, "table_name", "left").fillna(0, "row_count")
