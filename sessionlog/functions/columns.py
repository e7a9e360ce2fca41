"""Column expressions over raw log lines.

Every function returns a ``Column`` built from Spark's own expressions, so a
whole line table is parsed in one code-generated stage with no Python in the
row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionlog.functions.patterns import (
    CARD,
    DOC_TAIL_PATTERN,
    EVENT_PATTERN,
    FIELD_LINE_PATTERN,
    FIELD_TEXT_PATTERN,
    INLINE_TEXT_PATTERN,
    QUICK,
    QUICK_TEXT_PATTERN,
    STAMP_PATTERN,
    ZERO_FIELD_PREFIX,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_zero_field(log: str | Column = "log") -> Column:
    """True for lines of the discarded card field ``$0`` (also ``$01 ...``)."""
    return _col(log).startswith(ZERO_FIELD_PREFIX)


def event_type(log: str | Column = "log") -> Column:
    """Leading keyword of the line, or '' when the line starts with none."""
    return F.regexp_extract(_col(log), EVENT_PATTERN, 1)


def stamp_text(log: str | Column = "log") -> Column:
    """First dd.MM.yyyy_HH:mm:ss text anywhere in the line, or ''."""
    return F.regexp_extract(_col(log), STAMP_PATTERN, 1)


def stamp_time(stamp: str | Column) -> Column:
    """Parse stamp text to a zone-free timestamp; NULL if empty or not a real time.

    The fixed layout is cut into its parts and rebuilt with
    ``try_make_timestamp_ntz``, which rejects 31 February or hour 24 and never
    shifts a wall-clock time through a session time zone. Second 60 is rejected
    explicitly because ``make_timestamp`` would roll it into the next minute.
    """
    s = _col(stamp)

    def part(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).try_cast("int")

    seconds = part(18, 2)
    ts = F.try_make_timestamp_ntz(part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), seconds)
    return F.when((F.length(s) == 19) & (seconds < 60), ts)


def document_ids(log: str | Column = "log") -> Column:
    """Text from the first id to the end of the line, split on single spaces.

    Empty pieces are kept and nothing is trimmed; a line without an id gives
    ``[""]``.
    """
    return F.split(F.regexp_extract(_col(log), DOC_TAIL_PATTERN, 1), " ")


def search_type(event: str | Column = "event_type") -> Column:
    """Label of a search header line, NULL on every other line."""
    e = _col(event)
    return F.when(e == "QS", F.lit(QUICK)).when(e == "CARD_SEARCH_START", F.lit(CARD))


def is_field_line(log: str | Column = "log") -> Column:
    """True for card form field lines (``$n text``)."""
    return _col(log).rlike(FIELD_LINE_PATTERN)


def search_query(log: str | Column = "log", event: str | Column = "event_type") -> Column:
    """Query text a line contributes to its search.

    Quick search: first non-empty ``{...}``; card search header: text after an
    inline ``$n``; card field line: text after its ``$n``. Each gives '' when
    the text is missing and NULL on all other lines. '' is kept distinct from
    NULL because an empty search resets the carried query.
    """
    line, e = _col(log), _col(event)
    return (
        F.when(e == "QS", F.regexp_extract(line, QUICK_TEXT_PATTERN, 1))
        .when(e == "CARD_SEARCH_START", F.regexp_extract(line, INLINE_TEXT_PATTERN, 1))
        .when(line.rlike(FIELD_LINE_PATTERN), F.regexp_extract(line, FIELD_TEXT_PATTERN, 1))
    )


def blank_to_null(c: str | Column) -> Column:
    """NULL for '' or U+0020-only text; other values stay untrimmed."""
    v = _col(c)
    return F.when(F.trim(v, F.lit(" ")) != "", v)


def is_blank(c: str | Column) -> Column:
    """True when text is '' or only U+0020 spaces (NULL stays NULL)."""
    return F.trim(_col(c), F.lit(" ")) == ""


def nonempty_ids(ids: str | Column = "document_ids") -> Column:
    """The non-empty elements of an id list, in order."""
    return F.filter(_col(ids), lambda x: x != "")


def wall_seconds(time: str | Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-free time, as written."""
    t = _col(time)
    return F.unix_date(F.to_date(t)).cast("long") * 86_400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
