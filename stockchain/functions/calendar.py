"""Calendar columns of a wall-clock time, added in one projection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def calendar_columns(df: DataFrame, ts: str = "ts", days_back: int = 1) -> DataFrame:
    """Add calendar columns derived from the zone-less time column ``ts``.

    ``event_date`` (date of ``ts``), ``date_text`` (``yyyy-MM-dd``),
    ``date_key`` (integer ``yyyyMMdd``), ``time_text``
    (``yyyy/MM/dd HH:mm:ss``, 24-hour clock), ``epoch_millis`` (milliseconds
    since the epoch, reading ``ts`` as UTC), ``day_start`` (``ts`` at
    midnight), ``hour``, ``minute``, ``second`` and ``date_back``
    (``event_date`` minus ``days_back`` days).  A null ``ts`` gives nulls
    throughout.  The session time zone plays no part.
    """
    t: Column = F.col(ts).cast("timestamp_ntz")
    event_date = F.to_date(t)
    return df.withColumns({
        "event_date": event_date,
        "date_text": F.date_format(t, "yyyy-MM-dd"),
        "date_key": F.date_format(t, "yyyyMMdd").cast("int"),
        "time_text": F.translate(F.substring(t.cast("string"), 1, 19), "-", "/"),
        "epoch_millis": (F.datediff(event_date, F.lit("1970-01-01")).cast("long") * 86_400_000
                         + F.hour(t) * 3_600_000 + F.minute(t) * 60_000
                         + F.floor(F.extract(F.lit("SECOND"), t) * 1000)),
        "day_start": event_date.cast("timestamp_ntz"),
        "hour": F.hour(t),
        "minute": F.minute(t),
        "second": F.second(t),
        "date_back": F.date_sub(event_date, days_back),
    })
