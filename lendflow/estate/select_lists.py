"""Regex-based extraction of the table columns referenced in simple SQL select lists.

Queries in job files are vendor SQL with embedded program code, so they are pattern-matched rather
than parsed. This is only reliable for a single SELECT over named tables. Other queries, and columns
that could belong to several tables, return null (unknown) rather than a guess.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendflow.estate.access import normalize_table_name

_STRING_LITERAL_PATTERN = r"'[^']*+'"
_PARENTHESES_PATTERN = r"\((?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+\)"
_SELECT_ITEM_PATTERN = rf"(?:[^,()]++|{_PARENTHESES_PATTERN})++"
_ITEM_ALIAS_PATTERN = r"(?<=[\w)'])\s+(?:AS\s+)?\w+\s*\z"

_SELECT_LIST_PATTERN = r'(?s)\A[\s"]*SELECT\s+(?:DISTINCT\s+)?([^"]*?)\s+FROM\s+\w'
# Matches subqueries, set operations, FROM inside a function, comments and quoted identifiers.
_UNSUPPORTED_SQL_PATTERN = r"(?s)\bSELECT\b.*\bSELECT\b|\bFROM\b.*\bFROM\b|--|/\*|[`\[]"
_SINGLE_TABLE_PATTERN = (
    r"\bFROM\s+\w++(?:\.\w++)*+(?:\s+(?:AS\s+)?\w++)??"
    r'(?:\s+(?:WHERE|GROUP|HAVING|ORDER|LIMIT|FETCH|FOR)\b|[\s;"]*\z)'
)
_TABLE_AND_ALIAS_PATTERN = (
    r"\b(?:FROM|JOIN)\s+(\w++(?:\.\w++)*+)(?!\s*\()(?=(?:\s+(?:AS\s+)?(\w+))?)"
)

_KEYWORD_PATTERN = (
    "CASE|WHEN|THEN|ELSE|END|AND|OR|NOT|IS|IN|LIKE|BETWEEN|NULL|TRUE|FALSE|AS|DISTINCT|"
    r"ROWNUM|SYSDATE|SYSTIMESTAMP|CURRENT_(?:DATE|TIME|TIMESTAMP|USER)"
)
# An optionally qualified identifier that is not a keyword, cast type, parameter or function.
_COLUMN_PATTERN = rf"(?<![\w.:@$])(?<!\bAS )(?!(?:{_KEYWORD_PATTERN})\b)[A-Z_]\w*+(?:\.\w++)*+(?!\s*\()"
# Words that can be either SQL keywords or column names, depending on context.
_AMBIGUOUS_KEYWORD_PATTERN = (
    r"(?<![\w.])(?<!\bAS )(?:(?:ALL|AT|BOTH|COLLATE|DATE|DAY|ESCAPE|HOUR|INTERVAL|MINUTE|MONTH|"
    r"QUARTER|SECOND|TIME|TIMESTAMP|WEEK|YEAR)\b(?!\s*\()|"
    r"(?:CONVERT|DATEADD|DATEDIFF|DATEPART|FILTER|ORDER|OVER|TOP)\b)"
)


def normalize_query(query: Column) -> Column:
    """Uppercase a query and empty its string literals; return null for unsupported SQL."""
    normalized = F.regexp_replace(F.upper(query), _STRING_LITERAL_PATTERN, "''")
    return F.when(
        normalized.rlike(_SELECT_LIST_PATTERN)
        & ~normalized.rlike(_UNSUPPORTED_SQL_PATTERN),
        normalized,
    )


def extract_select_items(query: Column) -> Column:
    """Split a normalized query's select list into items; return null if nested too deeply."""
    select_list = F.regexp_extract(query, _SELECT_LIST_PATTERN, 1)
    items = F.regexp_extract_all(select_list, F.lit(_SELECT_ITEM_PATTERN), 0)
    return F.when(F.array_join(items, ",") == select_list, items)


def extract_column_references(item: Column) -> Column:
    """Return a select item's column references with their qualifiers, or null if ambiguous."""
    unaliased = F.regexp_replace(item, _ITEM_ALIAS_PATTERN, " ")
    return F.when(
        ~unaliased.rlike(_AMBIGUOUS_KEYWORD_PATTERN),
        F.regexp_extract_all(unaliased, F.lit(_COLUMN_PATTERN), 0),
    )


def resolve_column_table(column: Column, query: Column) -> Column:
    """Resolve a column's table from its qualifier, or use the query's only table if unqualified."""
    tables, aliases = (
        F.regexp_extract_all(query, F.lit(_TABLE_AND_ALIAS_PATTERN), group)
        for group in (1, 2)
    )
    qualifier = F.split_part(column, F.lit("."), F.lit(-2))

    def is_source_table(table: Column, index: Column) -> Column:
        matches_qualifier = (F.get(aliases, index) == qualifier) | (
            normalize_table_name(table) == qualifier
        )
        return F.when(qualifier == "", query.rlike(_SINGLE_TABLE_PATTERN)).otherwise(
            matches_qualifier
        )

    return normalize_table_name(F.get(F.filter(tables, is_source_table), 0))
