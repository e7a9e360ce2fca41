"""Learned and statistical views of search behaviour.

* :func:`impressions` - every document a result list showed, with its
  position, search context and whether the span opened it.
* :func:`open_likelihood` - logistic regression (Spark ML) of an open given
  query, search type, position and document.
* :func:`position_based_relevance` - the position-based click model fitted by
  expectation-maximisation: P(open) = examine(position) * relevance(query, doc).
* :func:`query_intents` - query texts grouped by spelling and by what users open.
* :func:`robot_scores` - robust outlier scores of session activity.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlog.functions import columns as C
from sessionlog.operators.searches import is_result_line
from sessionlog.plans.storage import write_table

log = logging.getLogger(__name__)

# --- impressions ---------------------------------------------------------------


def impressions(spans: DataFrame) -> DataFrame:
    """Shown documents with their 1-based position and an ``opened`` label.

    ``spans`` are parsed lines with ``search_line_no`` (see
    :func:`~sessionlog.operators.searches.assign_spans`). A shown document
    counts as opened when an open line of the same span lists it. The query is
    the span's latest text: a card search has it on the field lines after its
    header. Searches without any text are left out, as they share no query.
    All of it is found within the session, so lines that are dealt out by session are not shuffled again.
    """
    search = Window.partitionBy("file_no", "search_line_no")
    of_document = Window.partitionBy("file_no", "search_line_no", "document_id")
    has_text = F.col("search_query").isNotNull()
    is_open = F.col("event_type") == "DOC_OPEN"
    is_shown = (F.col("line_no") != F.col("search_line_no")) & is_result_line()
    searched = spans.where(F.col("search_line_no").isNotNull()).select(
        "file_no", "search_line_no", "line_no", is_open.alias("_open"), is_shown.alias("_shown"), C.nonempty_ids().alias("_ids"),
        F.max(F.when(has_text, F.col("search_type"))).over(search).alias("search_type"),
        F.max_by("search_query", F.when(~C.is_blank("search_query"), F.col("line_no"))).over(search).alias("search_query"),
    )
    documents = searched.where(F.col("search_query").isNotNull() & (F.col("_open") | F.col("_shown"))).select(
        "file_no", "search_line_no", "line_no", "search_type", "search_query", "_open", F.posexplode("_ids").alias("_pos", "document_id")
    )
    opened = F.max(F.col("_open").cast("double")).over(of_document)
    return documents.withColumn("opened", opened).where(~F.col("_open")).select(
        "file_no", "search_line_no", "line_no", (F.col("_pos") + 1).cast("long").alias("position"),
        "document_id", "search_type", "search_query", "opened",
    )


# --- open likelihood -------------------------------------------------------------


def holdout_flag(key: str | Column, share: float = 0.2) -> Column:
    """Deterministic train/holdout assignment by hashing a key (a session)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(k).bitwiseAND(F.lit(0xFFFF).cast("long")) < F.lit(int(share * 0x10000))


def open_likelihood(imps: DataFrame, num_features: int = 1 << 18, max_iter: int = 30, reg: float = 1e-3):
    """Fit P(opened) on sessions outside the holdout and score every impression.

    Features: hashed search type, query text, document id and position (as a
    category), plus 1/position. Returns ``(scored, model)`` where ``scored``
    adds ``holdout`` and ``probability`` (of an open) to each impression.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher
    from pyspark.ml.functions import vector_to_array

    data = imps.select(
        "*",
        holdout_flag("file_no").alias("holdout"),
        F.col("position").cast("string").alias("_pos_cat"),
        (F.lit(1.0) / F.col("position")).alias("_inv_pos"),
        F.coalesce("search_type", F.lit("")).alias("_type"),
        F.coalesce("search_query", F.lit("")).alias("_query"),
    )
    hasher = FeatureHasher(
        inputCols=["_type", "_query", "document_id", "_pos_cat", "_inv_pos"],
        outputCol="_features",
        numFeatures=num_features,
    )
    lr = LogisticRegression(featuresCol="_features", labelCol="opened", maxIter=max_iter, regParam=reg)
    model = Pipeline(stages=[hasher, lr]).fit(data.where(~F.col("holdout")))
    scored = model.transform(data).select(
        *imps.columns, "holdout", vector_to_array("probability")[1].alias("probability")
    )
    return scored, model


# --- position-based click model -------------------------------------------------------


_SURE = 1e-12


class _ClickCounts:
    """Counts of some (query, document) rows by position, with one expectation-maximisation step for all at once."""

    def __init__(self, places: pa.ListArray, positions: np.ndarray):
        entries = places.flatten()
        self.rows = len(places)
        self.row = np.repeat(np.arange(self.rows), pc.list_value_length(places).to_numpy(zero_copy_only=False))
        self.position = np.searchsorted(positions, entries.field("position").to_numpy())
        self.n, self.k = (entries.field(name).to_numpy().astype(float) for name in ("n", "k"))
        self.total = np.bincount(self.row, weights=self.n, minlength=self.rows)

    def step(self, theta: np.ndarray, gamma: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected examinations and log-likelihood of each entry, and every row's next relevance."""
        t, g = theta[self.position], gamma[self.row]
        # An entry that is surely opened has no misses; the bounds only keep 0 / 0 and log(0) out.
        miss, missed = np.maximum(1 - t * g, _SURE), self.n - self.k
        examined = self.k + missed * t * (1 - g) / miss
        relevant = self.k + missed * (1 - t) * g / miss
        fit = self.k * np.log(np.maximum(t * g, _SURE)) + missed * np.log(miss)
        return examined, fit, np.bincount(self.row, weights=relevant, minlength=self.rows) / self.total


def position_based_relevance(
    imps: DataFrame, iterations: int = 100, prior: float = 0.5, tolerance: float = 1e-5
) -> DataFrame:
    """Relevance of each (query, document) corrected for position bias.

    Fits P(open | query, doc, position) = examine(position) * relevance(query,
    doc) by expectation-maximisation. Impressions are first aggregated to one row per
    (query, document) that holds its counts by position. A row's relevance depends on nothing
    but its counts and the positions' chances so far, so no round writes or shuffles rows: a task replays
    the rounds for its rows, and only sums per position are aggregated. It ends when a round improves the log-likelihood of an
    impression by less than ``tolerance``, and warns if ``iterations`` rounds do
    not get there. Returns ``search_query, document_id, impressions, opens,
    relevance``.
    """
    by_position = imps.groupBy("search_query", "document_id", "position").agg(
        F.count(F.lit(1)).alias("n"), F.sum("opened").cast("long").alias("k")
    )
    counts = write_table(
        by_position.groupBy("search_query", "document_id").agg(F.collect_list(F.struct("position", "n", "k")).alias("places")),
        "click_counts",
    )
    # As many as the longest result list has places.
    positions = np.array(sorted(r[0] for r in counts.select(F.explode("places.position")).distinct().collect()))
    thetas = [np.full(len(positions), prior)]

    def relevance(block: _ClickCounts, rounds: list[np.ndarray]) -> np.ndarray:
        gamma = np.full(block.rows, prior)
        for theta in rounds:
            gamma = block.step(theta, gamma)[2]
        return gamma

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, len(positions)))
        for batch in batches:
            block = _ClickCounts(batch.column(0), positions)
            examined, fit, _ = block.step(thetas[-1], relevance(block, thetas[:-1]))
            for total, weights in zip(sums, (examined, block.n, fit), strict=True):
                total += np.bincount(block.position, weights=weights, minlength=len(positions))
        columns = [pa.array(np.arange(len(positions))), *map(pa.array, sums)]
        yield pa.RecordBatch.from_arrays(columns, ["place", "examined", "n", "fit"])

    before = None
    for _ in range(iterations if len(positions) else 0):
        sums = counts.select("places").mapInArrow(expect, "place long, examined double, n double, fit double")
        sums = sums.groupBy("place").agg(*(F.sum(c).alias(c) for c in ("examined", "n", "fit"))).toPandas().sort_values("place")
        fit = sums["fit"].sum() / sums["n"].sum()
        thetas.append((sums["examined"] / sums["n"]).to_numpy())
        if before is not None and fit - before < tolerance:
            break
        before = fit
    else:
        log.warning("the click model still improved after %d rounds", iterations)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _ClickCounts(batch.column(2), positions)
            opens = np.bincount(block.row, weights=block.k, minlength=block.rows)
            columns = [batch.column(0), batch.column(1), pa.array(block.total.astype(int)), pa.array(opens.astype(int)), pa.array(relevance(block, thetas[:-1]))]
            yield pa.RecordBatch.from_arrays(columns, ["search_query", "document_id", "impressions", "opens", "relevance"])

    return counts.select("search_query", "document_id", "places").mapInArrow(
        describe, "search_query string, document_id string, impressions long, opens long, relevance double"
    )


# --- query intents -----------------------------------------------------------------

# Cyrillic to Latin transliteration of the Russian alphabet (lower case), so that
# a query typed in either script gets the same key.
CYRILLIC_SINGLE = "абвгдезийклмнопрстуфыэ"
LATIN_SINGLE = "abvgdeziiklmnoprstufye"
CYRILLIC_MULTI = {"ж": "zh", "х": "kh", "ц": "ts", "ч": "ch", "ш": "sh", "щ": "shch", "ю": "yu", "я": "ya"}
CYRILLIC_DROPPED = "ъь"


def intent_key(query: str | Column) -> Column:
    """Spelling-insensitive key: case, 'ё', script, punctuation and word order removed."""
    q = F.lower(F.col(query) if isinstance(query, str) else query)
    q = F.translate(q, "ё", "е")
    for cyr, lat in CYRILLIC_MULTI.items():
        q = F.regexp_replace(q, cyr, lat)
    q = F.translate(q, CYRILLIC_SINGLE + CYRILLIC_DROPPED, LATIN_SINGLE)
    q = F.regexp_replace(q, r"[^\p{L}\p{N}]+", " ")
    words = F.array_distinct(F.filter(F.split(F.trim(q), " "), lambda w: w != ""))
    return F.array_join(F.array_sort(words), " ")


def word_stems(intent: str | Column, letters: int = 5) -> Column:
    """The beginnings of an intent key's words, which different forms of a word share."""
    words = F.split(F.col(intent) if isinstance(intent, str) else intent, " ")
    return F.array_join(F.array_sort(F.array_distinct(F.transform(words, lambda w: F.substring(w, 1, letters)))), " ")


def opens_by_text(spans: DataFrame) -> DataFrame:
    """How often each document was opened in searches for a text: ``search_query, document_id, opens``.

    Every text of a search counts, so each field of a card search does.
    """
    owned = spans.where(F.col("search_line_no").isNotNull())
    texts = owned.where(~C.is_blank("search_query")).select("file_no", "search_line_no", "search_query").distinct()
    opened = owned.where(F.col("event_type") == "DOC_OPEN").select(
        "file_no", "search_line_no", F.explode(F.array_distinct(C.nonempty_ids())).alias("document_id")
    )
    both = texts.join(opened, on=["file_no", "search_line_no"])
    return both.groupBy("search_query", "document_id").agg(F.count(F.lit(1)).alias("opens"))


def query_intents(searches: DataFrame, opens: DataFrame) -> DataFrame:
    """Group searched query texts by what users mean.

    Texts that differ only in spelling (see :func:`intent_key`) have one intent. So have texts made of forms of the
    same words if users open the same document most after them: spelling alone would also unite words that merely
    begin alike.

    ``searches`` has one row per text searched for, as ``search_query``: a quick
    search has one, a card search one for each field. ``opens`` is that of :func:`opens_by_text`. Returns one row per
    distinct non-blank text: ``search_query, intent, intent_label, searches``
    where ``intent_label`` is the intent's most searched text.
    """
    texts = write_table(
        searches.where(~C.is_blank("search_query"))
        .groupBy("search_query")
        .agg(F.count(F.lit(1)).alias("searches"))
        .withColumn("key", intent_key("search_query")),
        "searched_texts",
    )
    by_key = opens.groupBy(intent_key("search_query").alias("key"), "document_id").agg(F.sum("opens").alias("opens"))
    aims = by_key.groupBy("key").agg(F.max_by("document_id", F.struct("opens", "document_id")).alias("aim"))
    keys = texts.groupBy("key").agg(F.sum("searches").alias("searches")).join(aims, on="key", how="left")
    # A key without opens is an intent of its own.
    keys = write_table(keys.select("key", "searches", word_stems("key").alias("stems"), F.coalesce("aim", F.concat(F.lit("="), "key")).alias("aim")), "query_keys")
    intents = keys.groupBy("stems", "aim").agg(F.max_by("key", F.struct("searches", "key")).alias("intent"))
    named = texts.join(keys.join(intents, on=["stems", "aim"]).select("key", "intent"), on="key")
    labels = named.groupBy("intent").agg(
        F.max_by("search_query", F.struct("searches", F.col("search_query"))).alias("intent_label")
    )
    return named.join(labels, on="intent").select("search_query", "intent", "intent_label", "searches")


# --- robot sessions -------------------------------------------------------------------


def robot_scores(sessions: DataFrame, threshold: float = 3.5, most_times: int = 100) -> DataFrame:
    """Flag sessions whose activity is an extreme outlier.

    ``sessions`` has ``file_no, lines, searches, distinct_queries,
    active_seconds``. The score is the larger robust z-score (median and
    median absolute deviation, from approximate percentiles) of log searches
    and log searches per active hour. Sessions above ``threshold`` are
    flagged, and always those with over ``most_times`` times the median session's searches.
    """
    feats = sessions.select(
        "*",
        F.log1p("searches").alias("_a"),
        F.log1p(F.col("searches") * 3600.0 / F.greatest(F.col("active_seconds"), F.lit(60))).alias("_b"),
    )
    usual = sessions.agg(F.percentile("searches", 0.5)).first()[0] or 0.0
    med = feats.agg(F.percentile_approx("_a", 0.5, 10_000).alias("ma"), F.percentile_approx("_b", 0.5, 10_000).alias("mb"))
    med_row = med.first()
    ma, mb = (med_row["ma"] or 0.0), (med_row["mb"] or 0.0)
    dev = feats.agg(
        F.percentile_approx(F.abs(F.col("_a") - ma), 0.5, 10_000).alias("da"),
        F.percentile_approx(F.abs(F.col("_b") - mb), 0.5, 10_000).alias("db"),
    ).first()
    da, db = max(dev["da"] or 0.0, 1e-6), max(dev["db"] or 0.0, 1e-6)
    score = F.greatest(
        F.lit(0.6745) * (F.col("_a") - ma) / F.lit(da),
        F.lit(0.6745) * (F.col("_b") - mb) / F.lit(db),
    )
    return feats.select(
        *sessions.columns,
        (F.col("searches") * 3600.0 / F.greatest(F.col("active_seconds"), F.lit(60))).alias("searches_per_hour"),
        score.alias("score"),
        ((score > threshold) | (F.col("searches") > most_times * usual)).alias("is_robot"),
    )
