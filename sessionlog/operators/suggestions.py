"""What to offer users while they type and search: completions, corrections and the words that lead to a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlog.plans.storage import write_table

SPACES = r"[\x09-\x0D\x20\xA0]+"
WORD = r"[\p{L}\p{N}]+"


def normal_text(text: str) -> Column:
    """A text in lower case with single spaces and none around it."""
    return F.trim(F.regexp_replace(F.lower(text), SPACES, " "), F.lit(" "))


def query_completions(searches: DataFrame, longest: int = 20, most: int = 10) -> DataFrame:
    """For each beginning of up to `longest` characters, the `most` texts searched in most sessions.

    ``searches`` has ``file_no`` and ``search_query``. Case and extra spaces do not matter, a session counts once for each
    text, and ties go to the smaller text. Every task keeps only its own best texts of a beginning before the shuffle, so
    a letter with which a third of all texts begin costs no more than any other.
    """
    texts = searches.select("file_no", normal_text("search_query").alias("completion")).where("completion != ''")
    counts = texts.groupBy("completion").agg(F.count_distinct("file_no").alias("sessions"))
    lengths = F.sequence(F.lit(1), F.least(F.length("completion"), F.lit(longest)))
    begun = counts.select(F.explode(lengths).alias("_n"), "completion", "sessions").select(
        F.substring("completion", F.lit(1), F.col("_n")).alias("prefix"), "completion", "sessions"
    )
    best_first = Window.partitionBy("prefix").orderBy(F.desc("sessions"), "completion")
    ranked = begun.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
    return ranked.select("prefix", F.col("rank").cast("long").alias("rank"), "completion", "sessions")


def _edit_keys(text: Column) -> Column:
    """Keys that two different texts share exactly if one edit turns one into the other and leaves their digits alone.

    One key stands for a gap at one place, with nothing or any one character but a digit in it: texts that share it differ
    by what fills the gap. Another stands for two neighbouring characters in either order.
    """

    def part(start: Column | int, length: Column | int) -> Column:
        return F.substring(text, F.lit(start), F.lit(length))

    def key(kind: str, place: Column, left: Column, right: Column) -> Column:
        return F.unhex(F.md5(F.concat(F.lit(kind), place.cast("string"), F.lit(":"), left, right)))

    size = F.length(text)
    is_digit = lambda character: character.between("0", "9")

    def filled(i: Column) -> Column:
        return F.when(~is_digit(part(i, 1)), key("gap", i, part(1, i - 1), part(i + 1, size)))

    def swapped(i: Column) -> Column:
        a, b, rest = part(i, 1), part(i + 1, 1), part(i + 2, size)
        possible = (i < size) & (a != b) & ~(is_digit(a) & is_digit(b))
        return F.when(possible, key("swap", i, part(1, i - 1), F.concat(F.least(a, b), F.greatest(a, b), rest)))

    places = F.sequence(F.lit(1), size)
    empty = F.transform(F.sequence(F.lit(1), size + 1), lambda i: key("gap", i, text, F.lit("")))
    return F.array_compact(F.concat(empty, F.transform(places, filled), F.transform(places, swapped)))


def _half_keys(text: Column) -> Column:
    """A few keys of which two texts one edit apart share at least one: an edit leaves the first or the last half as it was.

    Halves are those of the shorter text, so each text has keys for a partner of its own length or more, and for a shorter one.
    """
    digits = F.regexp_replace(text, "[^0-9]", "")

    def key(shorter: Column, side: str) -> Column:
        half = F.greatest(F.floor((shorter - 1) / 2), F.lit(0)).cast("int")
        kept = F.substring(text, F.lit(1), half) if side == "first" else F.substring(text, F.length(text) - half + 1, half)
        return F.unhex(F.md5(F.concat_ws(":", shorter.cast("string"), F.lit(side), digits, kept)))

    return F.array(*(key(F.length(text) - less, side) for less in (0, 1) for side in ("first", "last")))


def _with_possible_neighbour(found: DataFrame) -> DataFrame:
    """The texts that share a half with one of another count; most long texts do not, and their many edits need no keys."""
    halves = found.select("id", "found", F.explode(_half_keys(F.col("text"))).alias("half"))
    shared = halves.groupBy("half").agg(F.min("found").alias("least"), F.max("found").alias("most")).where("least < most")
    return found.join(halves.join(shared, on="half", how="left_semi"), on="id", how="left_semi")


def query_corrections(outcomes: DataFrame) -> DataFrame:
    """For each text, the text one edit away whose searches found documents most often, if more often than its own.

    An edit inserts, deletes or replaces a character or swaps two neighbours; digits must stay as they are, so years and
    numbers are never corrected. ``outcomes`` has ``search_text`` and ``shown``; ties go to the smaller text. No pairs are
    built: texts one edit apart share a key, and each key hands its best text to all that have it. Texts are numbered in
    their order, so only numbers are shuffled with the keys. Those of one key differ in one character, which bounds their number.
    """
    texts = outcomes.select(normal_text("search_text").alias("text"), "shown").where("text != ''")
    found = texts.groupBy("text").agg(F.count(F.when(F.col("shown") > 0, 1)).alias("found"))
    found = write_table(found.orderBy("text").select(F.monotonically_increasing_id().alias("id"), "text", "found"), "query_texts")

    keys = _with_possible_neighbour(found).select("id", "found", F.explode(_edit_keys(F.col("text"))).alias("key"))
    standing = F.struct("found", (-F.col("id")).alias("before"))
    offers = keys.select("id", "found", F.max(standing).over(Window.partitionBy("key")).alias("best"))
    best = offers.where("best.found > found").groupBy("id").agg(F.max("best").alias("best"))
    suggested = found.select((-F.col("id")).alias("before"), F.col("text").alias("suggestion"))
    chosen = best.select("id", "best.before", F.col("best.found").alias("suggestion_found")).join(suggested, on="before")
    return found.join(chosen, on="id").select(F.col("text").alias("search_query"), "found", "suggestion", "suggestion_found")


def document_search_terms(opens: DataFrame) -> DataFrame:
    """The words of the texts after which users open each document, weighted by how few documents share them.

    ``opens`` has ``search_query, document_id, opens``. A word is a run of letters and digits in lower case; its weight is
    its opens times ln(documents / documents with the word), 0 for a word that every document has.
    """
    opens = write_table(opens.select("search_query", "document_id", "opens"), "opens_by_query")
    words = F.array_distinct(F.regexp_extract_all(F.lower("search_query"), F.lit(WORD), F.lit(0)))
    terms = opens.select("document_id", F.explode(words).alias("word"), "opens")
    terms = write_table(terms.groupBy("document_id", "word").agg(F.sum("opens").alias("opens")), "document_words")
    documents = opens.agg(F.count_distinct("document_id")).scalar()
    spread = terms.groupBy("word").agg(F.count(F.lit(1)).alias("_with_word"))
    weight = F.col("opens") * F.ln(documents / F.col("_with_word"))
    return terms.join(spread, on="word").select("document_id", "word", "opens", weight.alias("weight"))
