"""DuckDB SQL stating what the column profile of the raw tables returns."""

from stockroom.jobs.loads import RAW_SCHEMAS
from stockroom.tables import RAW_TABLES


def _column_sql(table: str, name: str, kind: str) -> str:
    blanks = f"count(*) FILTER (WHERE regexp_full_match({name}, '\\s*'))" if kind == "string" else "0"
    return (
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
        f"count(*) - count({name}) AS nulls, {blanks} AS blanks, count(DISTINCT {name}) AS distinct_values "
        f"FROM {table}"
    )


CATALOG_COLUMN_PROFILE = "\nUNION ALL\n".join(
    _column_sql(table, *column.split()) for table in RAW_TABLES for column in RAW_SCHEMAS[table].split(", ")
)
