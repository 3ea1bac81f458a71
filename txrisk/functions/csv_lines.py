"""Parsing of individual CSV lines whose schema varies from row to row.

`from_csv` requires one schema for all rows and silently repairs malformed quoting, so it can
neither apply each upload's own header nor identify malformed lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_BODY_PATTERN = r'(?:[^"]++|"")*+'
_NEXT_CELL_PATTERN = rf'\G("{_QUOTED_BODY_PATTERN}"[^,]*+|(?!")[^,]*+),'


def split_cells(line: Column) -> Column:
    """Split a line into cells, preserving quotes and stopping at the first unclosed quote."""
    matched_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_NEXT_CELL_PATTERN), 1
    )
    return F.when(line.contains('"'), matched_cells).otherwise(F.split(line, ","))


def has_unclosed_quote(line: Column, cells: Column) -> Column:
    """Return whether `split_cells` stopped at an unclosed quote before the end of the line."""
    return F.array_join(cells, ",") != line


def malformed_reason(line: Column, cells: Column, width: Column) -> Column:
    """Return why the line is malformed for a header with `width` columns, or null if it is valid."""
    is_unclosed = line.contains('"') & has_unclosed_quote(line, cells)
    return F.when(is_unclosed, "unclosed quote").when(
        F.size(cells) > width, "more cells than the header"
    )


def unquote(cell: Column) -> Column:
    """Remove a cell's enclosing quotes and unescape doubled quotes."""
    body = F.regexp_extract(cell, f'^"({_QUOTED_BODY_PATTERN})"', 1)
    after_quote = F.substring(cell, F.length(body) + 3, F.length(cell))
    content = F.concat(F.replace(body, F.lit('""'), F.lit('"')), after_quote)
    return F.when(cell.startswith('"'), content).otherwise(cell)
