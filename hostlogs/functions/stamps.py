"""Event times from year-less syslog stamps such as ``Mar  5 03:20:01``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_YEAR = 2026

# English month abbreviations in calendar order; a stamp's month must be one of them.
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"

# Leading stamp: month name, spaces, 1-2 digit day, one space, HH:MM:SS, then a
# space or the end of the line.
STAMP_PATTERN = (
    r"^(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) +[0-9]{1,2} "
    r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?: |$)"
)


def event_time(line: Column | str, year: int = DEFAULT_YEAR) -> Column:
    """UTC timestamp of a line's leading stamp in the given year, or null.

    Null when the line does not start with a stamp (ISO stamps, junk, blank
    lines) or when the date or time cannot exist (Feb 30, hour 24, second 60).
    The stamp regex runs once; its pieces are then cut out by position.
    """
    line = F.col(line) if isinstance(line, str) else line
    stamp = F.regexp_extract(line, STAMP_PATTERN, 0)
    month = (F.instr(F.lit(MONTHS), stamp.substr(1, 3)) + 2) / 3
    rest = F.split(F.ltrim(F.substr(stamp, F.lit(4))), " ", -1)
    day = F.get(rest, 0).cast("int")
    hms = F.split(F.get(rest, 1), ":", -1)
    hour = F.get(hms, 0).cast("int")
    minute = F.get(hms, 1).cast("int")
    second = F.get(hms, 2).cast("int")
    valid = (stamp != F.lit("")) & (hour < 24) & (minute < 60) & (second < 60)
    ts = F.try_make_timestamp(
        F.lit(year), month.cast("int"), day, hour, minute, second.cast("decimal(8,6)"), F.lit("UTC")
    )
    return F.when(valid, ts)
