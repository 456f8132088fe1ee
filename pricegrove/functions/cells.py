"""Column expressions for parsing a CSV line into cells.

Spark's CSV reader silently repairs malformed quoting and expects all files to share one header. Neither
behavior suits the delivered files, so their lines are validated and split here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values treated as null: the default NA markers in pandas.
MISSING_MARKERS = (
    "",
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

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?+'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_UNCLOSED_QUOTE_LINE = rf'\A(?:{_FIELD},)*+"(?:[^"]++|"")*+\z'


def split_cells(line: Column) -> Column:
    """Split a line into an array of unquoted cells, or return null if its quoting is malformed."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    fast_path = F.when(~line.contains('"'), F.split(line, ","))
    return fast_path.when(line.rlike(_WELL_FORMED_LINE), F.transform(fields, _unquote))


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted cell."""
    return line.rlike(_UNCLOSED_QUOTE_LINE)


def cell_value(cell: Column) -> Column:
    """Return the cell's text, or null if it is a missing-value marker."""
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def _unquote(field: Column) -> Column:
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)
