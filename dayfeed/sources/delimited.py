"""Delimited text feeds: CSV, TSV and ``.txt`` (comma-separated with a header).

Reading is Spark's CSV reader with the feed conventions:

* ``"`` quotes and ``""`` escapes; spaces after a closing quote are dropped,
  all other spaces kept (no whitespace trimming on read);
* empty fields, quoted or not, are NULL; blank lines are skipped, but a line
  of tabs in a tab-separated file is a record of empty fields;
* short rows are padded with NULL and long rows cut to the header's width;
* a UTF-8 byte-order mark before the header is ignored;
* ``.gz`` files are decompressed, chosen by file name.

``multiLine`` stays off by default, as records of these feeds never contain a
line break; that keeps every file splittable, so one large file is read by many
tasks.

Headers are read separately and cheaply (:func:`file_headers`): one Spark job
reads only the first line of every file, in parallel, so a day whose files
disagree on their header can be rejected before anything is written, and
columns can be matched by header name rather than by position.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from dayfeed.functions.charset import check_line_safe
from dayfeed.functions.cleanse import q
from dayfeed.session import legacy_charsets, listing_many, local_path
from dayfeed.specs import FORMAT_DELIMITERS

BOM = "\ufeff"
QUOTE = '"'

#: The charset in which every byte is one character.
BYTES = "iso-8859-1"

#: Characters that alone make a line blank to Spark's CSV reader.
BLANKS = "".join(map(chr, range(0x21)))


def csv_options(delimiter: str = ",", header: bool = True, multi_line: bool = False) -> dict[str, str]:
    """Reader options of the feed conventions."""
    return {
        "header": str(header).lower(),
        "sep": delimiter,
        "quote": QUOTE,
        "escape": QUOTE,
        "multiLine": str(multi_line).lower(),
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
    }


def text_schema(names: list[str] | tuple[str, ...]) -> StructType:
    """An all-text schema with the given column names."""
    return StructType([StructField(n, StringType(), True) for n in names])


def read_delimited(
    spark: SparkSession,
    paths: str | list[str],
    delimiter: str = ",",
    *,
    schema: StructType | str | None = None,
    header: bool = True,
    multi_line: bool = False,
    charset: str = "utf-8",
    check_header: bool = True,
    with_file: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read delimited files as one table.

    Without ``schema`` every column is text, named by the first file's header.
    With ``schema`` (a ``StructType`` or DDL) columns are typed by it.  Every
    file's header must carry the table's names in order; a file that does not
    fails the read, unless ``check_header`` is off, which merges files by
    position.  Several paths are one table, duplicates kept.  ``with_file``
    adds ``_file``, the URI of the file each row came from.

    Spark's CSV reader knows few charsets.  Files in another ``charset`` are
    read as ISO-8859-1, which keeps every byte, and their text is decoded after
    the split into columns; no delimiter or quote is part of a double-byte
    character.
    """
    opts = csv_options(delimiter, header, multi_line)
    as_bytes = charset.lower() not in ("utf-8", "utf8")
    if as_bytes:
        check_line_safe(spark, charset)
        opts["encoding"] = BYTES
    opts["enforceSchema"] = "false" if check_header else "true"
    opts.update(options or {})
    reader = spark.read.options(**opts)
    if schema is not None:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if as_bytes:
            fields = [StructField(f.name.encode(charset).decode(BYTES), f.dataType, f.nullable) for f in schema.fields]
            schema = StructType(fields)
        reader = reader.schema(schema)
    paths = paths if isinstance(paths, list) else [paths]
    with listing_many(spark):
        df = reader.csv(paths)
    source = [F.col("_metadata.file_path").alias("_file")] if with_file else []
    rows = df.select("*", *source)
    if not opts["sep"].strip() and opts["multiLine"] != "true":
        rows = rows.unionAll(_rows_of_empty_fields(spark, paths, df.schema, opts).select("fields.*", *source))
    return _decoded(spark, rows, df.schema, charset) if as_bytes else rows


def read_lines(spark: SparkSession, files: list[str], delimiter: str, charset: str = "utf-8") -> DataFrame:
    """The data lines of delimited files as they are, ``line``, without each file's header and blank lines; adds ``_file``.

    The CSV reader skips the headers; told of a delimiter that no text holds and of
    no quotes, it leaves lines whole.
    """
    whole = {"quote": "", "escape": ""}
    lines = read_delimited(spark, files, "\ufdd1", schema="line string", charset=charset, check_header=False, with_file=True, options=whole)
    if delimiter.strip():
        return lines
    return lines.unionAll(_lines_of_empty_fields(spark, files, delimiter).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file")))


def _decoded(spark: SparkSession, rows: DataFrame, schema: StructType, charset: str) -> DataFrame:
    """``rows`` with the names and text of the columns of ``schema`` decoded from single bytes."""
    columns = []
    for f in schema.fields:
        text = isinstance(f.dataType, StringType)
        value = F.decode(F.encode(q(f.name), BYTES), charset) if text else q(f.name)
        columns.append(value.alias(f.name.encode(BYTES).decode(charset, errors="replace")))
    with legacy_charsets(spark, lenient=True):
        return rows.select(*columns, *[c for c in rows.columns if c not in schema.names])


def _lines_of_empty_fields(spark: SparkSession, paths: list[str], delimiter: str) -> DataFrame:
    """Lines, as ``value``, that consist of delimiters and spaces only.

    The CSV reader takes such lines of a tab-separated file for blank ones and
    skips them.  They are few, but finding them reads the files a second time.
    """
    with listing_many(spark):
        lines = spark.read.text(paths)
    return lines.where(F.col("value").rlike(r"^[\x00-\x20]+$") & F.col("value").contains(delimiter))


def _rows_of_empty_fields(spark: SparkSession, paths: list[str], schema: StructType, opts: dict[str, str]) -> DataFrame:
    """Records that consist of delimiters and spaces only, as ``fields``."""
    lines = _lines_of_empty_fields(spark, paths, opts["sep"])
    parsed = {name: value for name, value in opts.items() if name not in ("header", "enforceSchema", "encoding")}
    return lines.withColumn("fields", F.from_csv("value", schema.toDDL(), parsed))


def split_header(line: str, delimiter: str) -> list[str]:
    """Header names of one line under the CSV quote rules.

    A leading byte-order mark is removed, quotes are removed with ``""``
    meaning one quote, and spaces between a closing quote and the delimiter are
    dropped.  Unquoted names are kept exactly.
    """
    if line.startswith(BOM):
        line = line[1:]
    names: list[str] = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == QUOTE:
            i += 1
            buf = []
            while i < n:
                ch = line[i]
                if ch == QUOTE:
                    if i + 1 < n and line[i + 1] == QUOTE:
                        buf.append(QUOTE)
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(ch)
                i += 1
            while i < n and line[i] != delimiter:
                if line[i] != " ":
                    buf.append(line[i])
                i += 1
            names.append("".join(buf))
        else:
            j = line.find(delimiter, i)
            j = n if j < 0 else j
            names.append(line[i:j])
            i = j
        if i >= n:
            return names
        i += 1
        if i == n:
            names.append("")
            return names


def _open_raw(path: str):
    local = local_path(path)
    if local is not None:
        return open(local, "rb")
    import pyarrow.fs as pafs

    uri = path.replace("s3a://", "s3://", 1).replace("s3n://", "s3://", 1)
    fs, inner = pafs.FileSystem.from_uri(uri)
    return fs.open_input_stream(inner)


def _lines_of(path: str, charset: str = "utf-8") -> Iterator[str]:
    """The lines of a file without terminators or byte-order mark, read (and decompressed) only as far as they are asked for."""
    with _open_raw(path) as raw:
        stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
        reader = stream if hasattr(stream, "readline") else io.BufferedReader(stream)
        while line := reader.readline():
            yield line.decode(charset, errors="replace").rstrip("\n").removesuffix("\r").removeprefix(BOM)


def first_line(path: str, charset: str = "utf-8") -> str | None:
    """The first non-blank line of a file, without terminator; None if it has none."""
    return next((x for x in _lines_of(path, charset) if x.strip(BLANKS)), None)


def has_data_row(path: str, delimiter: str | None, header: bool) -> bool:
    """Whether a file has a row besides its header; reads no further than that row.

    Without ``delimiter`` the file has fixed-width records, of which only empty ones
    are no rows.  A line of delimiters is a row of empty fields.
    """
    lines = _lines_of(path, BYTES)
    if delimiter is None:
        return any(lines)
    if header and next((x for x in lines if x.strip(BLANKS)), None) is None:
        return False
    return any(x.strip(BLANKS) or not delimiter.strip() and delimiter in x for x in lines)


def by_file(
    files: DataFrame, name: str, kind: DataType, read: Callable[..., object], *arguments: str, most: int | None = None
) -> DataFrame:
    """Add column ``name``: what ``read`` finds at the start of each file.

    ``read`` gets the row's ``path`` and the columns ``arguments``.  Tasks open many files each,
    so one job covers all, and the result stays distributed.  There are at most ``most`` tasks:
    pass the number of files where it is known, so that a few files do not start idle tasks.
    """
    schema = StructType(files.schema.fields).add(name, kind)
    slices = files.sparkSession.sparkContext.defaultParallelism * 4
    if most is not None:
        slices = max(1, min(slices, most))

    def read_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values = [read(*x) for x in zip(rows["path"], *(rows[a] for a in arguments), strict=True)]
            yield rows.assign(**{name: pd.Series(values, index=rows.index, dtype=object)})

    return files.repartition(slices).mapInPandas(read_all, schema)


def _header_of(path: str, delimiter: str, charset: str) -> list[str] | None:
    line = first_line(path, charset)
    return None if line is None else split_header(line, delimiter)


def with_headers(files: DataFrame, most: int | None = None) -> DataFrame:
    """Add ``header`` to the columns ``path``, ``delimiter`` and ``charset``: the names in each file's first line, null if it has none."""
    return by_file(files, "header", ArrayType(StringType()), _header_of, "delimiter", "charset", most=most)


def file_headers(
    spark: SparkSession,
    files: list[str],
    delimiter_by_file: dict[str, str] | str,
    charset_by_file: dict[str, str] | str = "utf-8",
) -> dict[str, tuple[str, ...] | None]:
    """Header names of every file of some feed-days about to be read, by one parallel job.

    A file with no line at all maps to None.  For reports on all files of a landing zone
    use :func:`with_headers`, which keeps them distributed.
    """
    if not files:
        return {}
    if isinstance(delimiter_by_file, str):
        delimiter_by_file = {f: delimiter_by_file for f in files}
    if isinstance(charset_by_file, str):
        charset_by_file = {f: charset_by_file for f in files}
    rows = [(f, delimiter_by_file[f], charset_by_file[f]) for f in files]
    found = with_headers(spark.createDataFrame(rows, "path string, delimiter string, charset string"), most=len(rows))
    return {r.path: (tuple(r.header) if r.header is not None else None) for r in found.collect()}
