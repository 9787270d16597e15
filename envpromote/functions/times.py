"""Format and truncate `timestamp_ntz` values.

`date_format` and `date_trunc` use the session time zone, which shifts local times that fall in a
daylight saving gap. These expressions are independent of the time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    day,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    month,
    rpad,
    split_part,
    substring,
    substring_index,
    translate,
    year,
)

_SECONDS_WIDTH = len("yyyy-MM-dd HH:mm:ss")


def file_stamp(time: Column) -> Column:
    """Format a timestamp as yyyyMMdd_HHmmss for use in backup and snapshot names."""
    return translate(substring(time.cast("string"), 1, _SECONDS_WIDTH), " -:", "_")


def microsecond_text(time: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    text, separator = time.cast("string"), lit(".")
    fraction = rpad(split_part(text, separator, lit(2)), 6, "0")
    return concat(substring_index(text, ".", 1), separator, fraction)


def minute_start(time: Column) -> Column:
    """Truncate a timestamp to the minute."""
    return make_timestamp_ntz(
        year(time), month(time), day(time), hour(time), minute(time), lit(0)
    )
