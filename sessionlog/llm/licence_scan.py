"""Licence notices in texts, by a positional index of the rare words of known notices.

How rare a word is, is counted over all texts. Each notice is known by its rarest words and where they stand in it; a word
that more than one text in a hundred has is left out, unless the notice has none that is rarer.
A text's rare words are looked up there; if enough of them stand at the same distance from each other as in a notice,
the text is a candidate, and it gets the notice's label if it also has the notice's key phrase. Phrases that
name a licence by themselves are found wherever their words stand together.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlog.llm.links import broadcast_if_small
from sessionlog.plans.storage import write_table

#: Phrases that stand for a label by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, words of a notice, and its key phrase. A licence has a row for each of its usual sentences and names, as texts
#: often quote only one. Version numbers stand in key phrases rather than in short notices: as words they are common.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", "general public license version 3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("agpl-3.0", "gnu affero general public license", "gnu affero general public license"),
    ("apache-2.0", "you may obtain a copy of the license at http www apache org licenses license 2 0", "www apache org licenses license 2 0"),
    ("artistic-2.0", "the artistic license", "artistic license 2 0"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission", "endorse or promote products derived from this software"),
    ("bsl-1.0", "boost software license", "boost software license version 1 0"),
    ("cc0-1.0", "cc0", "cc0"),
    ("cc0-1.0", "has waived all copyright and related or neighboring rights to this work", "waived all copyright and related or neighboring rights"),
    ("cc-by", "creative commons attribution", "creative commons attribution 3 0"),
    ("cc-by", "creative commons attribution", "creative commons attribution 4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial", "creative commons attribution noncommercial 3 0"),
    ("cc-by-nc", "creative commons attribution noncommercial", "creative commons attribution noncommercial 4 0"),
    ("cc-by-sa", "creative commons attribution sharealike", "creative commons attribution sharealike 3 0"),
    ("cc-by-sa", "creative commons attribution sharealike", "creative commons attribution sharealike 4 0"),
    ("cc-by-nc-sa", "creative commons attribution noncommercial sharealike", "creative commons attribution noncommercial sharealike 3 0"),
    ("cc-by-nc-sa", "creative commons attribution noncommercial sharealike", "creative commons attribution noncommercial sharealike 4 0"),
    ("cc-by-nd", "creative commons attribution noderivs", "creative commons attribution noderivs 3 0"),
    ("cc-by-nd", "creative commons attribution noderivatives", "creative commons attribution noderivatives 4 0"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivs", "creative commons attribution noncommercial noderivs 3 0"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives", "creative commons attribution noncommercial noderivatives 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc-by-nc-sa", "licensed under cc by nc sa 4 0", "cc by nc sa"),
    ("cc-by-nc-nd", "licensed under cc by nc nd 4 0", "cc by nc nd"),
    ("epl-1.0", "eclipse public license", "eclipse public license v1 0"),
    ("epl-2.0", "eclipse public license", "eclipse public license 2 0"),
    ("epl-2.0", "eclipse public license", "eclipse public license v2 0"),
    ("epl-2.0", "eclipse public license", "eclipse public license v 2 0"),
    ("gpl-2.0", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3.0", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license", "gnu general public license as published by the free software foundation either version 3"),
    ("gpl-2.0", "this work is licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", "fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("isc", "isc license", "isc license"),
    ("lgpl-2.1", "gnu lesser general public license", "gnu lesser general public license version 2 1"),
    ("lgpl-2.1", "gnu lesser general public license as published by the free software foundation either version 2 1 of the license", "gnu lesser general public license as published by the free software foundation either version 2 1"),
    ("lgpl-3.0", "gnu lesser general public license", "gnu lesser general public license version 3"),
    ("lgpl-3.0", "gnu lesser general public license as published by the free software foundation either version 3 of the license", "gnu lesser general public license as published by the free software foundation either version 3"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "shall be included in all copies or substantial portions of the software"),
    ("mpl-2.0", "if a copy of the mpl was not distributed with this file you can obtain one at", "copy of the mpl was not distributed with this file"),
    ("ofl-1.1", "sil open font license", "sil open font license version 1 1"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary", "free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", "do what the fuck you want to public license", "do what the fuck you want to public license"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "authors be held liable for any damages arising from the use of this software"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software", "altered source versions must be plainly marked as such"),
)

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _starts(words: Column, phrase: str) -> Column:
    """Where the words of a phrase stand together."""
    parts = phrase.split()
    here = lambda i: reduce(and_, [F.get(words, i + k) == part for k, part in enumerate(parts)])
    return F.when(F.array_contains(words, parts[0]), F.filter(F.sequence(F.lit(0), F.size(words)), here)).otherwise(F.array().cast("array<int>"))


def find_licences(docs: DataFrame, rare_words: int = 4, least_share: float = 0.75, common: float = 0.01) -> DataFrame:
    """Licence phrases and notices in each row's `text` (null: empty).

    Returns doc_id, n_words, n_base (places of `PHRASES`), first_word and last_word (the first and last such place,
    else null), base_labels, labels (with those of `NOTICES`; both sorted, null-free and comma-joined) and score: 1 with a
    phrase, else the share of a labelled notice's rare words found in place, else 0. Other columns are ignored.
    """
    spark = docs.sparkSession
    known = sorted({word for _, notice, _ in NOTICES for word in notice.split()})
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD), F.lit(0)).alias("words"))
    places = F.array(*(F.struct(_starts(F.col("words"), phrase).alias("at"), F.lit(label).alias("label")) for phrase, label in PHRASES.items()))
    facts = words.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), F.array_intersect("words", F.array(*map(F.lit, known))).alias("known"), places.alias("places"))
    facts = write_table(facts, "licence-words")

    counts = {row.word: row.n for row in facts.select(F.explode("known").alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()}
    index, most = [], common * facts.count()
    for notice, (_, text, _) in enumerate(NOTICES):
        parts = text.split()
        rarest = sorted(set(parts), key=lambda w: (counts.get(w, 0), w))[:rare_words]
        rarest = [word for word in rarest if counts.get(word, 0) <= most] or rarest[:1]
        index += [(notice, word, at, len(rarest)) for at, word in enumerate(parts) if word in rarest]
    postings = F.broadcast(spark.createDataFrame(index, "notice int, word string, place int, size int"))
    rare = F.array(*(F.lit(word) for word in sorted({word for _, word, _, _ in index})))

    looked_up = words.where(F.arrays_overlap("words", rare))
    hits = looked_up.select("text_key", F.posexplode("words").alias("at", "word")).join(postings, "word")
    aligned = hits.groupBy("text_key", "notice", "size", (F.col("at") - F.col("place")).alias("shift")).agg(F.count_distinct("word").alias("n"))
    candidates = aligned.where(F.col("n") >= least_share * F.col("size")).groupBy("text_key", "notice").agg(F.max(F.col("n") / F.col("size")).alias("share"))
    candidates = candidates.groupBy("text_key").agg(F.collect_list(F.struct("notice", "share")).alias("notices"))
    # Sent to the texts if few, so that the words of all texts looked up need no shuffle.
    candidates = broadcast_if_small(write_table(candidates, "licence-candidates"))
    line = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    proven = reduce(or_, [(F.col("notice.notice") == i) & F.contains(line, F.lit(f" {key} ")) for i, (_, _, key) in enumerate(NOTICES)])
    verified = looked_up.join(candidates, "text_key").select("text_key", "words", F.explode("notices").alias("notice")).where(proven)
    names = F.array(*(F.lit(label) for label, _, _ in NOTICES))
    named = verified.groupBy("text_key").agg(F.collect_set(F.get(names, F.col("notice.notice"))).alias("more"), F.max("notice.share").alias("share"))

    found = F.filter("places", lambda p: F.size(p["at"]) > 0)
    starts = F.flatten(F.transform(found, lambda p: p["at"]))
    base = F.transform(found, lambda p: p["label"])
    return facts.join(named, "text_key", "left").select(
        "doc_id",
        "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
