"""Column expressions that map source codes and flags to display labels.

Source systems pad fixed-width strings, so matching ignores trailing spaces. Matching is case-sensitive.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    lit,
    map_from_arrays,
    rtrim,
    substring,
    try_element_at,
    when,
)


def _map_values(column: str, mapping: Mapping[str, str]) -> Column:
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup_map.cast("map<string,string>"), rtrim(column))


def recode_or_keep(column: str, mapping: Mapping[str, str]) -> Column:
    """Recode values using `mapping`, leaving unmapped values and nulls unchanged."""
    return coalesce(_map_values(column, mapping), column)


def recode_or_default(column: str, mapping: Mapping[str, str], default: str) -> Column:
    """Recode values using `mapping`, replacing unmapped values and nulls with `default`."""
    return coalesce(_map_values(column, mapping), lit(default))


def code_label(column: str, labels: Sequence[str], default: str) -> Column:
    """Return the label for a 1-based numeric code, or `default` if the code is null or out of range."""
    code = col(column)
    return when(
        code.between(1, len(labels)), get(lit(list(labels)), code - 1)
    ).otherwise(default)


def flag_label(column: str, true_label: str, false_label: str) -> Column:
    """Map a boolean column to labels, treating null as false."""
    return when(col(column), true_label).otherwise(false_label)


def default_if_blank(column: str, default: str) -> Column:
    """Replace null, empty or space-only strings with `default`."""
    return when(rtrim(column) != "", col(column)).otherwise(default)


def full_name(first_name: str, last_name: str) -> Column:
    """Concatenate first and last name with a space, returning null if either is null."""
    return concat(first_name, lit(" "), last_name)


def truncate_text(column: str, length: int) -> Column:
    """Truncate a string to `length` characters to fit a narrower column."""
    return substring(column, 1, length)
