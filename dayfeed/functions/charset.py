"""Charsets and fixed-width records: decode, encode, cut by byte.

Fixed-width files are cut by **byte** position, not by character, because a
double-byte character in Shift-JIS or windows-31j takes two bytes of the
layout.  So a record is kept as ``binary``; each field is a byte substring
decoded on its own.  A field past the end of a record is ``''``; a partial
one keeps its bytes; bytes after the last field are ignored.

Decoding is lenient by default: a malformed sequence (a character cut by a
field boundary, a truncated record) becomes U+FFFD.  In these charsets no valid
byte sequence decodes to U+FFFD, so its presence marks a malformed field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfeed.functions.cleanse import q
from dayfeed.session import legacy_charsets
from dayfeed.specs import Layout

REPLACEMENT = "�"


def check_line_safe(spark: SparkSession, charset: str) -> None:
    """Refuse charsets whose lines do not end in the single byte 0x0A, such as UTF-16 and EBCDIC."""
    feed = spark.sparkContext._jvm.java.nio.charset.Charset.forName(charset).encode("\n")
    if feed.remaining() != 1 or feed.get(0) != 0x0A:
        raise ValueError(f"charset {charset!r} cannot be split into lines by byte")


def is_malformed(text: Column) -> Column:
    """True where decoded text holds U+FFFD, the mark of malformed bytes."""
    return F.instr(text, REPLACEMENT) > 0


def decode_columns(
    spark: SparkSession, df: DataFrame, exprs: dict[str, Column], charset: str, lenient: bool = True, keep: list[str] | None = None
) -> DataFrame:
    """Select ``keep`` columns plus each ``name: bytes`` expression decoded in ``charset``.

    The select is analysed under the legacy charset settings, which the decode
    expressions capture, so the session is left as it was.
    """
    keep = keep or []
    with legacy_charsets(spark, lenient=lenient):
        return df.select(*[q(c) for c in keep], *[F.decode(e, charset).alias(n) for n, e in exprs.items()])


def transcode(spark: SparkSession, df: DataFrame, bytes_col: str, charset: str, keep: list[str] | None = None) -> DataFrame:
    """Decode a byte column to ``text`` and tell whether encoding it back gives the same bytes."""
    with legacy_charsets(spark, lenient=True):
        decoded = df.select(*[q(c) for c in (keep or [])], q(bytes_col).alias("_bytes"), F.decode(q(bytes_col), charset).alias("text"))
        return decoded.select(
            *[q(c) for c in (keep or [])],
            "text",
            (F.encode(F.col("text"), charset) == F.col("_bytes")).alias("roundtrip"),
        )


def field_slices(layout: Layout, bytes_col: str = "value") -> dict[str, Column]:
    """Byte substring of every layout field, keyed by field name."""
    return {f.name: F.substring(q(bytes_col), start, f.width) for f, start in zip(layout.fields, layout.starts())}


def split_fixed_width(
    spark: SparkSession,
    df: DataFrame,
    layout: Layout,
    charset: str,
    bytes_col: str = "value",
    keep: list[str] | None = None,
    keep_bytes: bool = False,
) -> DataFrame:
    """Cut each byte record into the layout's named fields and decode each field.

    The byte column is dropped unless ``keep_bytes``.  Nothing is trimmed.
    """
    layout.validate()
    keep = list(keep or [])
    if keep_bytes:
        keep.append(bytes_col)
    return decode_columns(spark, df, field_slices(layout, bytes_col), charset, lenient=True, keep=keep)


def encode_fixed_width(values: dict[str, Column], widths: dict[str, int], charset: str, pad: bytes = b" ") -> Column:
    """Build a fixed-width byte record: each value encoded and right-padded to its width.

    A NULL value becomes a field of padding, as fixed-width records have no NULL.
    """
    parts = [F.rpad(F.encode(F.coalesce(v, F.lit("")), charset), widths[name], F.lit(bytearray(pad))) for name, v in values.items()]
    return F.concat(*parts)
