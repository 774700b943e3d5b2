"""Extract date and hour components from timestamps stored as ``yyMMddHH`` integers."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, substring, when


def _is_complete(timecode: Column) -> Column:
    return timecode.between(10_000_000, 99_999_999)


def hour_of_day(timecode: Column) -> Column:
    """Return characters 7 and 8 of the timecode as an integer, or null if it has fewer than seven characters."""
    # Use arithmetic for eight-digit timecodes, which avoids a string cast for nearly every row.
    return when(_is_complete(timecode), timecode % 100).otherwise(
        substring(timecode.cast("string"), 7, 2).try_cast("int")
    )


def day_code(timecode: Column) -> Column:
    """Return the ``yyMMdd`` part of an eight-digit timecode, or null for any other value."""
    return when(_is_complete(timecode), floor(timecode / 100).cast("int"))
