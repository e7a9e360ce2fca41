"""Small hand-made session logs with known results (all content is made up)."""

from __future__ import annotations

GOLDEN_FILES = {
    1: [
        "SESSION_START 01.03.2021_09:00:00",
        "QS 01.03.2021_09:01:00 {налог}",
        "101 LAW_1 ACC_45616",
        "DOC_OPEN 01.03.2021_09:02:00 101 LAW_1",
        "CARD_SEARCH_START 01.03.2021_09:03:00",
        "$7 draft",
        "$134 lease",
        "CARD_SEARCH_END",
        "102 ACC_45616 LAW_2 ACC_45616",
        "DOC_OPEN 01.03.2021_09:04:00 102 ACC_45616",
        "QS 01.03.2021_09:05:00 {vat}",
        "103 LAW_3 ACC_45616",
        "DOC_OPEN 01.03.2021_09:06:00 103 LAW_3",
        "DOC_OPEN 01.03.2021_09:07:00 103 LAW_3",
        "SESSION_END 01.03.2021_09:08:00",
    ],
    2: [
        "SESSION_START 02.03.2021_10:00:00",
        "DOC_OPEN 02.03.2021_10:01:00 200 LAW_9",
        "CARD_SEARCH_START 02.03.2021_10:02:00",
        "$0 ACC_45616",
        "CARD_SEARCH_END",
        "201 ACC_45616",
        "QS 02.03.2021_10:03:00 {rent}",
        "202 LAW_2",
        "DOC_OPEN 202 LAW_2",
        "SESSION_END 02.03.2021_10:05:00",
    ],
    10: [
        "SESSION_START 03.03.2021_11:00:00",
        "CARD_SEARCH_START 03.03.2021_11:01:00",
        "$134 audit",
        "CARD_SEARCH_END",
        "301 ACC_45616 ACC_45616",
        "SESSION_END 03.03.2021_11:02:00",
    ],
}


def golden_lines(spark):
    rows = [(f, i, line) for f, lines in GOLDEN_FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_no long, line_no long, log string")
