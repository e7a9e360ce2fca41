"""Shared stages of the log jobs, from a lines table to cleaned facts.

A :class:`LogPipeline` starts from deduplicated lines (``file_no, line_no,
log``), parses them once into a written table and builds each fact scope at
most once, so a job that needs several reports over the same facts computes
them from one written fact table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame

from sessionlog.operators import facts as FB
from sessionlog.operators import quality as Q
from sessionlog.operators import searches as S
from sessionlog.operators.fill import DEFAULT_FAN_BITS, fits_one_window, key_ranges, leaf_block, split_scopes
from sessionlog.operators.parse import parse_lines
from sessionlog.plans.storage import write_table


class LogPipeline:
    """Lazily built stages over one lines table.

    With ``materialize`` (the default) parsed lines (narrow: no raw text),
    fact tables and search spans are written once and read back, so the
    deduplicating shuffle of the raw text runs once however many jobs read the
    parsed lines. Small repeated rebuilds (the sessions of one arrival batch)
    pass ``materialize=False`` so a rebuild stays one job.

    What is carried within a session is computed in the pass that deduplicates
    the lines. That pass holds each short session in one task, so the raw text
    is the only thing shuffled. Sessions too long for one task have a pipeline of
    their own among the ``parts``, so that they cost the others nothing.

    Key ranges for the forward fill are ``ranges`` when given (any ranges
    that contain the keys are valid), else measured on ``stats_source`` when
    given - for example the raw feed before deduplication, whose key ranges
    contain those of the lines and whose row count bounds theirs - so the
    measurement reads two columns instead of shuffling the lines.
    """

    def __init__(
        self,
        lines: DataFrame,
        materialize: bool = True,
        stats_source: DataFrame | None = None,
        ranges: list[tuple[int, int]] | None = None,
        parts: list[LogPipeline] | None = None,
    ):
        self.lines = lines
        self.materialize = materialize
        self.stats_source = stats_source
        self.fixed_ranges = ranges
        self.parts = parts or []

    @classmethod
    def of_rows(
        cls,
        rows: DataFrame,
        ranges: list[tuple[int, int]] | None,
        to_lines: Callable[[DataFrame, Column | None], DataFrame],
        materialize: bool = True,
        fan_bits: int = DEFAULT_FAN_BITS,
    ) -> LogPipeline:
        """Pipeline over rows with these key ranges, with parts for short and long sessions if there are long ones.

        ``to_lines`` makes lines of rows; of long sessions, it need only keep those together that share a block.
        """
        if ranges is None or fits_one_window(ranges, fan_bits):
            return cls(to_lines(rows, None), materialize, stats_source=rows, ranges=ranges)
        sessions, (low, _) = ranges
        block = leaf_block("line_no", low, fan_bits)
        short, long = split_scopes(rows, "file_no", "line_no", low, fan_bits)
        parts = [
            cls(to_lines(short, None), materialize, ranges=[sessions, (low, low + 2**fan_bits - 1)]),
            cls(to_lines(long, block), materialize, ranges=ranges),
        ]
        return cls(to_lines(rows, block), materialize, ranges=ranges, parts=parts)

    def _joined(self, of_part: Callable[[LogPipeline], DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, map(of_part, self.parts))

    def _write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        return write_table(df, name, partition_by) if self.materialize else df

    @cached_property
    def parsed_once(self) -> DataFrame:
        """Parsed lines (``$0`` lines dropped) plus ``starts_dollar``, for a single reader: a plan, not written."""
        return parse_lines(self.lines, shape=True)

    @cached_property
    def parsed(self) -> DataFrame:
        """The parsed lines, written once."""
        return self._write(self.parsed_once, "parsed_lines")

    @cached_property
    def _ranges(self) -> list[tuple[int, int]] | None:
        if self.fixed_ranges is not None:
            return self.fixed_ranges
        source = self.stats_source if self.stats_source is not None else self.lines
        return key_ranges(source, ["file_no", "line_no"])

    @property
    def line_ranges(self) -> list[tuple[int, int]] | None:
        """Range of ``line_no`` over all lines, for fills within a session."""
        return self._ranges[1:] if self._ranges else None

    @cached_property
    def spans_once(self) -> DataFrame:
        """Parsed lines with the search that owns them, for a single reader: a plan, not written."""
        if self.parts:
            return self._joined(lambda part: part.spans_once)
        return S.assign_spans(self.parsed_once, self.line_ranges)

    @cached_property
    def spans(self) -> DataFrame:
        """The lines with their searches, written once."""
        return self._write(self.spans_once, "search_spans")

    @cached_property
    def outcomes(self) -> DataFrame:
        """One row per search with shown documents, opens and first open time."""
        if self.parts:
            return self._joined(lambda part: part.outcomes)
        return S.search_outcomes(self.spans_once)

    @cached_property
    def facts_by_date(self) -> DataFrame:
        """Date-scope facts, written partitioned by opening_date."""
        return self._write(self.facts_by_date_once, "facts_by_date", ["opening_date"])

    @cached_property
    def facts_by_date_once(self) -> DataFrame:
        """Date-scope facts as a plan over filled lines."""
        return FB.facts_by_date(self.parsed, self._ranges)

    @cached_property
    def facts_global(self) -> DataFrame:
        """Global-scope facts, written partitioned by opening_date."""
        return self._write(self.facts_global_once, "facts_global", ["opening_date"])

    @cached_property
    def facts_global_once(self) -> DataFrame:
        """Global-scope facts as a plan over filled lines."""
        return FB.facts_global(self.parsed_once, self._ranges)

    @cached_property
    def facts_by_session(self) -> DataFrame:
        """Session-scope facts, written partitioned by opening_date."""
        return self._write(self.facts_by_session_once, "facts_by_session", ["opening_date"])

    @cached_property
    def facts_by_session_once(self) -> DataFrame:
        """Session-scope facts as a plan over filled lines."""
        if self.parts:
            return self._joined(lambda part: part.facts_by_session_once)
        return FB.facts_by_session(self.parsed_once, self.line_ranges)

    @cached_property
    def clean_by_date(self) -> DataFrame:
        return Q.remove_anomalies(self.facts_by_date)

    @cached_property
    def clean_global(self) -> DataFrame:
        return Q.remove_anomalies(self._write(self.facts_global_once, "facts_global"))

    @cached_property
    def clean_by_session(self) -> DataFrame:
        """Session-scope facts of active sessions."""
        if self.parts:
            return self._joined(lambda part: part.clean_by_session)
        if fits_one_window(self._ranges):
            return Q.known_context(FB.facts_by_session(Q.lines_of_active_sessions(self.parsed_once), self.line_ranges))
        facts = self._write(FB.facts_by_session(self.parsed, self.line_ranges), "facts_by_session")
        return Q.remove_inactive_sessions(facts, self.parsed)
