"""Line grammar of the search-service logs.

These values define how a raw log line is read. They must stay exactly as
written here, because every report counts rows through them.
"""

# Leading keywords of the line shapes, matched case-sensitively as a prefix
# (so "QSX ..." reads as QS).
EVENT_PATTERN = r"^(QS|CARD_SEARCH_START|CARD_SEARCH_END|DOC_OPEN|SESSION_START|SESSION_END)"

# Time stamps are written dd.MM.yyyy_HH:mm:ss with no zone; the first one in a
# line is the line's time.
STAMP_PATTERN = r"(\d{2}\.\d{2}\.\d{4}_\d{2}:\d{2}:\d{2})"

# Document ids: everything from the first word-bounded id such as LAW_123 to the
# end of the line, later split on single spaces.
DOC_TAIL_PATTERN = r"(\b[A-Z]+_\d+\b.*)"

# Query text: quick searches carry it in braces, card searches after a $n field
# marker, and card field lines after their own $n marker.
QUICK_TEXT_PATTERN = r"\{([^}]+)\}"
INLINE_TEXT_PATTERN = r"\$\d+\s+(.+)"
FIELD_LINE_PATTERN = r"^\$\d+"
FIELD_TEXT_PATTERN = r"^\$\d+\s+(.+)"

# Field $0 is discarded: its lines are dropped before anything else.
ZERO_FIELD_PREFIX = "$0"

# Stored labels of the two search kinds.
QUICK = "быстрый поиск"
CARD = "поиск по карточке"

# The document the first report counts in card searches.
REPORT_DOCUMENT = "ACC_45616"
