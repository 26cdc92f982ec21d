"""Plain, frozen descriptions of feeds, fixed-width layouts, sources and sinks.

A feed is a stream of daily file drops.  Its :class:`FeedSpec` says how the
files are laid out (format, delimiter, charset, header), how they are typed
(decimal and date columns, one date pattern) and where they live (path
templates with an ``{action_date}`` placeholder).  Specs are small fixed
configuration; they are read once from a table and then passed around as Python
values.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass, field
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

DELIMITED_FORMATS = ("csv", "tsv", "txt")
FIXED_FORMAT = "fixed"
FORMATS = DELIMITED_FORMATS + (FIXED_FORMAT,)

#: Delimiter implied by each delimited format (``.txt`` feeds are comma-separated).
FORMAT_DELIMITERS = {"csv": ",", "txt": ",", "tsv": "\t"}

#: Business dates are calendar dates of the feed owner's zone; "today" is
#: taken there when no date is given.
BUSINESS_ZONE = "Asia/Tokyo"

_DATE_RE = re.compile(r"^[0-9]{8}$")


class SpecError(ValueError):
    """A feed, layout or job description that cannot be run as given."""


def is_business_date(text: str | None) -> bool:
    """True for an exact ``yyyyMMdd`` string naming a real calendar date."""
    if text is None or not _DATE_RE.match(text):
        return False
    try:
        _dt.datetime.strptime(text, "%Y%m%d")
    except ValueError:
        return False
    return True


def business_date(value: str | _dt.date | None = None) -> str:
    """Normalise a business date to ``yyyyMMdd``; default today in the business zone.

    A given date is a calendar date and is never shifted between zones.
    """
    if value is None:
        return _dt.datetime.now(ZoneInfo(BUSINESS_ZONE)).strftime("%Y%m%d")
    if isinstance(value, _dt.date):
        return value.strftime("%Y%m%d")
    if not is_business_date(value):
        raise SpecError(f"not a yyyyMMdd business date: {value!r}")
    return value


def business_dates(first: str, last: str) -> list[str]:
    """Every business date from ``first`` to ``last`` inclusive."""
    start = _dt.datetime.strptime(business_date(first), "%Y%m%d").date()
    end = _dt.datetime.strptime(business_date(last), "%Y%m%d").date()
    days = (end - start).days
    return [(start + _dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(days + 1)]


@dataclass(frozen=True)
class LayoutField:
    """One field of a fixed-width record: a name and a width in bytes."""

    name: str
    width: int
    field_no: int = 0
    kind: str = "string"


@dataclass(frozen=True)
class Layout:
    """Ordered fields of a fixed-width record, cut by byte."""

    fields: tuple[LayoutField, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def problems(self, expected_columns: tuple[str, ...] | None = None) -> list[tuple[int | None, str | None, str]]:
        """Every problem of the layout as ``(field_no, field_name, problem)``.

        ``bad_width`` for a width below one byte, ``duplicate_name`` for each
        field whose name is repeated, and one ``columns_mismatch`` when the
        names in order differ from the feed's configured columns.
        """
        out: list[tuple[int | None, str | None, str]] = []
        counts: dict[str, int] = {}
        for f in self.fields:
            counts[f.name] = counts.get(f.name, 0) + 1
        for f in self.fields:
            if f.width < 1:
                out.append((f.field_no, f.name, "bad_width"))
        for f in self.fields:
            if counts[f.name] > 1:
                out.append((f.field_no, f.name, "duplicate_name"))
        if expected_columns is not None and tuple(self.names) != tuple(expected_columns):
            out.append((None, None, "columns_mismatch"))
        return out

    def validate(self, expected_columns: tuple[str, ...] | None = None) -> None:
        found = self.problems(expected_columns)
        if found:
            raise SpecError(f"invalid fixed-width layout: {found}")

    def starts(self) -> list[int]:
        """1-based byte offset of each field: 1 plus the widths before it."""
        pos, out = 1, []
        for f in self.fields:
            out.append(pos)
            pos += f.width
        return out


@dataclass(frozen=True)
class CleanseRules:
    """How text columns become typed ones.

    Every listed or text column is trimmed of U+0020 and loses one final dot,
    except the columns in ``keep_dot`` which are only trimmed.  Columns in
    ``decimal_columns`` become ``decimal(15,2)``; columns in ``date_columns``
    become dates under ``date_pattern``.  Unparsable values become NULL.
    """

    decimal_columns: tuple[str, ...] = ()
    date_columns: tuple[str, ...] = ()
    date_pattern: str = "yyyy-MM-dd"
    keep_dot: tuple[str, ...] = ()
    decimal_type: str = "decimal(15,2)"

    def check(self, columns: list[str]) -> None:
        """Reject names that are unknown or listed as both decimal and date."""
        both = set(self.decimal_columns) & set(self.date_columns)
        if both:
            raise SpecError(f"columns listed as both decimal and date: {sorted(both)}")
        unknown = (set(self.decimal_columns) | set(self.date_columns) | set(self.keep_dot)) - set(columns)
        if unknown:
            raise SpecError(f"typed columns not in the table: {sorted(unknown)}")


@dataclass(frozen=True)
class FeedSpec:
    """What a feed delivers and how one business day of it is ingested."""

    feed_code: str
    format: str
    columns: tuple[str, ...]
    delimiter: str | None = ","
    charset: str = "utf-8"
    has_header: bool = True
    decimal_columns: tuple[str, ...] = ()
    date_columns: tuple[str, ...] = ()
    date_pattern: str = "yyyy-MM-dd"
    required: bool = False
    empty_schema: str = ""
    input_path: str = "inbound/{feed_code}/{action_date}"
    output_path: str = "curated/{feed_code}/{action_date}"
    feed_id: int | None = None
    layout: Layout | None = None
    keep_dot: tuple[str, ...] = ()
    #: Quoted values may span lines (delimited feeds).  Off by default: a
    #: multi-line file cannot be split, so one file is read by one task.
    multi_line: bool = False
    #: Keep each fixed-width record's raw bytes in a ``record`` column.
    keep_record: bool = False

    def __post_init__(self):
        if self.format not in FORMATS:
            raise SpecError(f"unknown feed format {self.format!r}; expected one of {FORMATS}")
        if self.format != FIXED_FORMAT and not self.delimiter:
            raise SpecError(f"delimited feed {self.feed_code!r} has no delimiter")

    @property
    def is_fixed(self) -> bool:
        return self.format == FIXED_FORMAT

    @property
    def rules(self) -> CleanseRules:
        return CleanseRules(
            decimal_columns=self.decimal_columns,
            date_columns=self.date_columns,
            date_pattern=self.date_pattern,
            keep_dot=self.keep_dot,
        )

    def input_dir(self, root: str, action_date: str) -> str:
        rel = self.input_path.format(action_date=action_date, feed_code=self.feed_code)
        return f"{root.rstrip('/')}/{rel}"

    def output_dir(self, root: str, action_date: str) -> str:
        rel = self.output_path.format(action_date=action_date, feed_code=self.feed_code)
        return f"{root.rstrip('/')}/{rel}"

    def input_rel(self, action_date: str) -> str:
        return self.input_path.format(action_date=action_date, feed_code=self.feed_code)

    def layout_problems(self) -> list[tuple[int | None, str | None, str]]:
        if not self.is_fixed:
            return []
        if self.layout is None:
            return [(None, None, "columns_mismatch")]
        return self.layout.problems(self.columns)

    def with_keep_dot(self, *names: str) -> "FeedSpec":
        values = dict(self.__dict__)
        values["keep_dot"] = tuple(names)
        return FeedSpec(**values)


def feed_specs_from_tables(specs: DataFrame, layout_fields: DataFrame | None = None) -> dict[str, FeedSpec]:
    """Build every :class:`FeedSpec` from a feed table and a layout table.

    Both tables are fixed configuration of a handful of rows, so they are
    brought to the driver once.  Layout rows repeated in ``(feed_id,
    field_no)`` are copies and count once.
    """
    layouts: dict[int, list[LayoutField]] = {}
    if layout_fields is not None:
        rows = layout_fields.select("feed_id", "field_no", "field_name", "byte_width", "field_type").distinct().collect()
        for r in sorted(rows, key=lambda r: (r.feed_id, r.field_no)):
            layouts.setdefault(r.feed_id, []).append(
                LayoutField(name=r.field_name, width=int(r.byte_width), field_no=int(r.field_no), kind=r.field_type)
            )
    out: dict[str, FeedSpec] = {}
    for r in specs.collect():
        fixed = r.format == FIXED_FORMAT
        out[r.feed_code] = FeedSpec(
            feed_code=r.feed_code,
            format=r.format,
            columns=tuple(r.columns),
            delimiter=None if fixed else (r.delimiter or FORMAT_DELIMITERS.get(r.format)),
            charset=r.charset,
            has_header=bool(r.has_header),
            decimal_columns=tuple(r.decimal_columns or ()),
            date_columns=tuple(r.date_columns or ()),
            date_pattern=r.date_pattern,
            required=bool(r.required),
            empty_schema=r.empty_schema,
            input_path=r.input_path,
            output_path=r.output_path,
            feed_id=int(r.feed_id),
            layout=Layout(tuple(layouts.get(r.feed_id, ()))) if fixed else None,
        )
    return out


@dataclass(frozen=True)
class Source:
    """A named input of a configured job.

    ``path`` may hold ``{action_date}`` and other placeholders.  ``format`` is
    one of ``csv``, ``tsv``, ``txt``, ``fixed``, ``parquet``; ``schema`` is a DDL
    string.  An absent optional source reads as an empty table of ``schema``;
    an absent required one is an error naming the path.
    """

    name: str
    path: str
    format: str = "csv"
    options: dict = field(default_factory=dict)
    schema: str | None = None
    required: bool = True
    view: bool = True
    cache: bool = False


@dataclass(frozen=True)
class Sink:
    """A named output of a configured job: a folder, or one named CSV file."""

    name: str
    path: str
    format: str = "parquet"
    compression: str | None = None
    max_records_per_file: int | None = None
    file_name: str | None = None
    options: dict[str, str] = field(default_factory=dict)
