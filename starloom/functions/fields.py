"""Column expressions for parsing feed lines: field splitting, missing values and numbers.

Spark's CSV reader supports only one null marker, parses `1,5` and `1d` as numbers, and skips field
count checks once columns are pruned. Quarantining requires exact validation of every raw line, so
lines are read as text and parsed with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that source systems use for missing values, in addition to the empty field.
MISSING_VALUE_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_ANY_FIELD = rf"(?:{_OPEN_FIELD})?+[^;]*+"
_NUMBER_PATTERNS = {
    "bigint": r"^ *+[+-]?[0-9]++ *+\z",
    "double": r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z",
}


def is_blank(line: str) -> Column:
    """Return whether the line is empty or contains only spaces."""
    return F.expr(f"rtrim({line}) = ''")


def split_fields(line: str) -> Column:
    """Split on unquoted semicolons, keeping quotes. An unclosed quote runs to the end of line."""
    return F.expr(f"""IF(contains({line}, '"'),
               regexp_extract_all(';' || {line}, r';({_ANY_FIELD})', 1),
               split({line}, ';'))""")


def unquote(field: str) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    return F.expr(f"""IF(startswith({field}, '"'),
               regexp_replace(substr({field}, 2), '"("?)', '$1'),
               {field})""")


def null_if_missing(column: str) -> Column:
    """Replace empty strings and missing-value markers with null."""
    markers = ", ".join(f"'{marker}'" for marker in ("", *MISSING_VALUE_MARKERS))
    is_short = f"octet_length({column}) <= {max(map(len, MISSING_VALUE_MARKERS))}"
    return F.expr(f"IF({is_short} AND {column} IN ({markers}), NULL, {column})")


def parse_number(column: str, number_type: str) -> Column:
    """Strictly parse a string as a finite `bigint` or `double`, returning null if invalid."""
    cast_sql = f"try_cast({column} AS {number_type})"
    is_valid = f"{column} RLIKE r'{_NUMBER_PATTERNS[number_type]}'"
    if number_type == "double":
        is_valid += f" AND abs({cast_sql}) < double('Infinity')"
    return F.expr(f"CASE WHEN {is_valid} THEN {cast_sql} END")


def ends_in_quotes(line: str, starts_in_quotes: bool) -> Column:
    """Return whether a quoted field is still open at the end of the line."""
    line_sql = f"""'"' || {line}""" if starts_in_quotes else line
    return F.expr(rf"""IF(contains({line}, '"'),
                ({line_sql}) RLIKE r'^(?:{_ANY_FIELD};)*+{_OPEN_FIELD}\z',
                {starts_in_quotes})""")
