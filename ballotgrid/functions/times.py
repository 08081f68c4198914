"""Parse and format publication timestamps. Results are published in local time with no time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, regexp_extract, substring

from ballotgrid.functions.columns import ColumnOrName, to_column

_TIMESTAMP_PATTERN = r"^(?U:\s)*((?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d)"


def parse_time(text: ColumnOrName) -> Column:
    """Parse a leading `YYYY-MM-DD HH:MM:SS` timestamp (or its ISO form), returning null if it is invalid."""
    return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def stamp_text(timestamp: ColumnOrName) -> Column:
    """Format as `YYYY-MM-DD HH:MM:SS`. Unlike `date_format`, this does not depend on the session time zone."""
    return substring(to_column(timestamp).cast("string"), 1, 19)


def date_text(timestamp: ColumnOrName) -> Column:
    """Format as `dd/MM/yyyy`."""
    return date_format(to_column(timestamp).cast("date"), "dd/MM/yyyy")


def time_text(timestamp: ColumnOrName) -> Column:
    """Format as `HH:mm`, truncating the seconds."""
    return substring(stamp_text(timestamp), 12, 5)
