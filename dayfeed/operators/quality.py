"""Data-quality checks of feeds: layouts, headers, parse failures, row counts, bytes.

Each check is a Spark aggregation over the data it inspects; what comes back
to the driver is at most one small row per file or per problem found.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dayfeed.functions.charset import field_slices, is_malformed
from dayfeed.functions.cleanse import cleansed_text, parse_date, parse_decimal, q
from dayfeed.operators.runs import valid_business_date
from dayfeed.plans.ingest import DayPlan, gathered_by_day, raw_rows, text_and_typed, with_action_date
from dayfeed.session import legacy_charsets, listing_many
from dayfeed.sources.delimited import with_headers
from dayfeed.sources.files import list_data_files, list_folders
from dayfeed.specs import FeedSpec, Layout


def layout_problems(feed_specs: DataFrame, layout_fields: DataFrame) -> DataFrame:
    """Every problem of every fixed-width layout, as ``(feed_code, field_no, field_name, problem)``.

    ``bad_width`` for a width below one byte, ``duplicate_name`` for each field
    whose name repeats within its layout, and one ``columns_mismatch`` per feed
    whose names in ``field_no`` order differ from its configured columns.
    Repeated layout rows are copies and count once.
    """
    fixed = feed_specs.where(F.col("format") == "fixed").select("feed_id", "feed_code", "columns")
    fields = layout_fields.dropDuplicates(["feed_id", "field_no"]).join(fixed.select("feed_id", "feed_code"), "feed_id")
    bad_width = fields.where(F.col("byte_width") < 1).select(
        "feed_code", "field_no", "field_name", F.lit("bad_width").alias("problem")
    )
    same_name = Window.partitionBy("feed_id", "field_name")
    duplicate = (
        fields.withColumn("n", F.count(F.lit(1)).over(same_name))
        .where(F.col("n") > 1)
        .select("feed_code", "field_no", "field_name", F.lit("duplicate_name").alias("problem"))
    )
    names = fields.groupBy("feed_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("field_no", "field_name"))), lambda s: s["field_name"]).alias("names")
    )
    mismatch = (
        fixed.join(names, "feed_id", "left")
        .where(F.col("names").isNull() | (F.col("names") != F.col("columns")))
        .select(
            "feed_code",
            F.lit(None).cast("int").alias("field_no"),
            F.lit(None).cast("string").alias("field_name"),
            F.lit("columns_mismatch").alias("problem"),
        )
    )
    return bad_width.unionByName(duplicate).unionByName(mismatch)


def delivery_headers(spark: SparkSession, specs: list[FeedSpec], landing_root: str) -> DataFrame:
    """Parsed header of every file of every delimited feed, every folder included.

    Columns ``feed_code``, ``folder`` (the dated folder name, look-alikes
    included), ``file_name`` and ``header``.  Headers are read by one parallel
    job that opens only each file's first line, and stay distributed.
    """
    folders = []
    for spec in specs:
        if spec.is_fixed or not spec.has_header:
            continue
        parent = spec.input_dir(landing_root, "{action_date}")[: -len("/{action_date}")]
        folders += [(spec, folder, f"{parent}/{folder}") for folder in list_folders(spark, parent)]
    # Folder listings are independent metadata calls; issue them concurrently.
    with ThreadPoolExecutor(max_workers=16) as pool:
        listed = list(pool.map(lambda item: (item, list_data_files(spark, item[2])), folders))
    rows = [
        (spec.feed_code, folder, f.rsplit("/", 1)[-1], f, spec.delimiter, spec.charset) for (spec, folder, _), files in listed for f in files
    ]
    schema = "feed_code string, folder string, file_name string, path string, delimiter string, charset string"
    return with_headers(spark.createDataFrame(rows, schema)).drop("path", "delimiter", "charset")


def header_mismatches(spark: SparkSession, specs: list[FeedSpec], landing_root: str, deliveries: DataFrame) -> DataFrame:
    """Deliveries of delimited feeds whose header names, in order, differ from the configuration."""
    expected = spark.createDataFrame(
        [(s.feed_code, list(s.columns)) for s in specs if not s.is_fixed], "feed_code string, columns array<string>"
    )
    found = delivery_headers(spark, specs, landing_root).join(expected, "feed_code")
    differing = found.where(F.col("header").isNull() | (F.col("header") != F.col("columns")))
    return differing.join(deliveries.select("delivery_id", "file_name", "action_date"), "file_name").select(
        "delivery_id", "feed_code", "action_date", "header"
    )


def _same_form(path):
    # Spark reports local files as file:///x, Hadoop listings as file:/x.
    return F.regexp_replace(path, "^file:/+", "file:/")


def _read_from(path):
    """The file a row was read from, as listings name it: Spark's file metadata is percent-encoded."""
    return _same_form(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))))


def _build_all(build, items) -> list[DataFrame]:
    """Build one DataFrame per item concurrently; building a scan lists its files."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        return [df for df in pool.map(build, list(items)) if df is not None]


def _by_header(plans: list[DayPlan]) -> dict[tuple[str, tuple | None], list[DayPlan]]:
    groups: dict[tuple[str, tuple | None], list[DayPlan]] = {}
    for p in plans:
        if p.ready:
            groups.setdefault((p.spec.feed_code, p.header), []).append(p)
    return groups


def parse_failures(spark: SparkSession, plans: list[DayPlan]) -> DataFrame:
    """Per written feed-day and typed column: values present but unparsable.

    A failure is a row whose cleansed text is neither NULL nor ``''`` while its
    typed value is NULL.  Days sharing a feed and header are read by one scan;
    counting is a partial (map-side) aggregation, so a hot day costs no more
    than its share of rows.
    """
    def failures_of(item):
        (code, header), group = item
        spec = group[0].spec
        typed = list(spec.decimal_columns) + list(spec.date_columns)
        if not typed:
            return None
        files = [f for p in group for f in p.files]
        pairs = with_action_date(text_and_typed(spec, raw_rows(spark, spec, files, header)))
        failed = [F.count_if((q(c + "__text") != "") & q(c).isNull()).alias("failures") for c in typed]
        named = [F.struct(F.lit(c).alias("column_name"), n.alias("failures")) for c, n in zip(typed, failed, strict=True)]
        counted = pairs.groupBy("action_date").agg(F.array(*named).alias("counts"))
        return counted.select(F.lit(code).alias("feed_code"), "action_date", F.inline("counts")).where("failures > 0")

    parts = _build_all(failures_of, _by_header(plans).items())
    if not parts:
        return spark.createDataFrame([], "feed_code string, action_date string, column_name string, failures bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Date patterns that a new feed's columns are tried under, by result column.
DATE_PATTERNS = {"dash_dates": "yyyy-MM-dd", "slash_dates": "yyyy/MM/dd", "compact_dates": "yyyyMMdd"}


def value_types(spark: SparkSession, plans: list[DayPlan]) -> DataFrame:
    """Per feed and column: how many values are filled, and how many of them parse as decimals or dates.

    Helps to choose the typed columns of a new feed, so configured types play no
    part.  A value may count in several columns.  Every header's files are read by one scan
    and reduced to one row before anything is reshaped.
    """
    def profile_of(item):
        (code, header), group = item
        spec = group[0].spec
        raw = gathered_by_day(raw_rows(spark, spec, [f for p in group for f in p.files], header), group)
        texts = raw.select(*[cleansed_text(q(c)).alias(c) for c in spec.columns])
        counts = []
        for c in spec.columns:
            parsed = {"filled": F.nullif(q(c), F.lit("")), "decimals": parse_decimal(q(c))}
            parsed |= {name: parse_date(q(c), pattern) for name, pattern in DATE_PATTERNS.items()}
            counts.append(F.struct(F.lit(c).alias("column_name"), *[F.count(value).alias(name) for name, value in parsed.items()]))
        return texts.agg(F.array(*counts).alias("counts")).select(F.lit(code).alias("feed_code"), F.inline("counts"))

    names = ["filled", "decimals", *DATE_PATTERNS]
    out = spark.createDataFrame([], "feed_code string, column_name string, " + ", ".join(f"{n} bigint" for n in names))
    for part in _build_all(profile_of, _by_header(plans).items()):
        out = out.unionByName(part)
    return out.groupBy("feed_code", "column_name").agg(*[F.sum(n).alias(n) for n in names])


def row_reconciliation(spark: SparkSession, plans: list[DayPlan], deliveries: DataFrame) -> DataFrame:
    """Per file of accepted delimited feed-days: data lines against rows ingested from it.

    ``data_lines`` counts the file's non-empty lines besides the header, read
    as plain text; ``ingested_rows`` counts the rows the ingestion reader
    produces from the file.  They are equal unless parsing merged or split
    lines.
    """
    def counts_of(item):
        (code, header), group = item
        spec = group[0].spec
        if spec.is_fixed:
            return None
        files = [f for p in group for f in p.files]
        with listing_many(spark):
            texts = spark.read.text(files)
        lines = (
            texts.select(_read_from(F.col("_metadata.file_path")).alias("_file"), (F.col("value") != "").alias("filled"))
            .groupBy("_file")
            .agg(F.greatest(F.sum(F.col("filled").cast("long")) - F.lit(1), F.lit(0)).alias("data_lines"))
        )
        rows = raw_rows(spark, spec, files, header).groupBy(_read_from(F.col("_file")).alias("_file")).agg(
            F.count(F.lit(1)).alias("ingested_rows")
        )
        # Start from the file list, so a file without any line still gets its row.
        listed = spark.createDataFrame([(f,) for f in files], "_file string").select(_same_form(F.col("_file")).alias("_file"))
        return (
            listed.join(lines, "_file", "left")
            .join(rows, "_file", "left")
            .select("_file", F.coalesce("data_lines", F.lit(0)).alias("data_lines"), F.coalesce("ingested_rows", F.lit(0)).alias("ingested_rows"))
        )

    parts = _build_all(counts_of, _by_header(plans).items())
    if not parts:
        return spark.createDataFrame([], "delivery_id bigint, data_lines bigint, ingested_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    named = out.withColumn("file_name", F.regexp_extract("_file", r"([^/]+)$", 1))
    named = named.withColumn("action_date", F.regexp_extract("_file", r"([^/]+)/[^/]+$", 1))
    return named.join(deliveries.select("delivery_id", "action_date", "file_name"), ["action_date", "file_name"]).select(
        "delivery_id", F.col("data_lines").cast("bigint"), F.col("ingested_rows").cast("bigint")
    )


def duplicate_keys(rows: DataFrame, key: str, by: str = "action_date") -> DataFrame:
    """Per ``by`` value and non-NULL ``key``: the row count, where above one.

    A partial aggregation runs before the shuffle, so even a key held by a
    large share of rows is reduced per task first.
    """
    return (
        rows.where(q(key).isNotNull())
        .groupBy(q(by).alias(by), q(key).alias(key))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def malformed_fields(spark: SparkSession, records: DataFrame, layout: Layout, charset: str, bytes_col: str = "record", keep: list[str] | None = None) -> DataFrame:
    """One row per field of a non-empty record whose decoded text holds U+FFFD.

    Fields wholly past the end of a record decode to ``''`` and are never listed.
    """
    keep = keep or []
    with legacy_charsets(spark, lenient=True):
        decoded = records.where(F.length(q(bytes_col)) > 0).select(
            *[q(k) for k in keep],
            F.explode(
                F.array(*[F.struct(F.lit(n).alias("field_name"), F.decode(s, charset).alias("text")) for n, s in field_slices(layout, bytes_col).items()])
            ).alias("f"),
        )
    return decoded.where(is_malformed(F.col("f.text"))).select(*[q(k) for k in keep], F.col("f.field_name").alias("field_name"))


def header_drift(spark: SparkSession, specs: list[FeedSpec], landing_root: str) -> DataFrame:
    """Per delimited feed, every distinct header seen, with its first and last business date.

    ``files`` counts the files carrying the header and ``configured`` tells
    whether it equals the feed's configured columns.  Look-alike folders are
    counted as files but give no business date.
    """
    expected = spark.createDataFrame(
        [(s.feed_code, list(s.columns)) for s in specs if not s.is_fixed], "feed_code string, columns array<string>"
    )
    headers = delivery_headers(spark, specs, landing_root)
    day = F.when(valid_business_date(F.col("folder")), F.col("folder"))
    return (
        headers.groupBy("feed_code", "header")
        .agg(
            F.min(day).alias("first_action_date"),
            F.max(day).alias("last_action_date"),
            F.count(F.lit(1)).alias("files"),
        )
        .join(expected, "feed_code")
        .select(
            "feed_code",
            "header",
            "first_action_date",
            "last_action_date",
            "files",
            F.coalesce(F.col("header") == F.col("columns"), F.lit(False)).alias("configured"),
        )
    )


def feed_day_lineage(spark: SparkSession, plans: list[DayPlan]) -> DataFrame:
    """Per input file of every ingestible feed-day: its size and the rows it gives.

    Sizes are those that the plans noted when they listed the files; rows come
    from the ingestion reader grouped by source file, so a curated feed-day can
    be traced back to exactly the files and bytes behind it.
    """

    def lineage_of(item):
        (code, header), group = item
        spec = group[0].spec
        files = [f for p in group for f in p.files]
        listed = [(file, state.size) for p in group for file, state in zip(p.files, p.states, strict=True)]
        sizes = spark.createDataFrame(listed, "_file string, file_bytes bigint").withColumn("_file", _same_form(F.col("_file")))
        rows = raw_rows(spark, spec, files, header).groupBy(_read_from(F.col("_file")).alias("_file")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        return sizes.join(rows, "_file", "left").select(
            F.lit(code).alias("feed_code"),
            F.regexp_extract("_file", r"/([^/]+)/[^/]+$", 1).alias("action_date"),
            F.regexp_extract("_file", r"([^/]+)$", 1).alias("file_name"),
            F.col("file_bytes").cast("bigint").alias("file_bytes"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )

    parts = _build_all(lineage_of, _by_header(plans).items())
    if not parts:
        return spark.createDataFrame([], "feed_code string, action_date string, file_name string, file_bytes bigint, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
