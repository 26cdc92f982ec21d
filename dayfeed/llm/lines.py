"""Drop lines whose template recurs across documents, found with a fixed-depth template tree.

Words with a digit are variable fields always, so lines that differ only there have
one template.  For the other lines the tree parses by the number of words, then by the leading
words; those that reach one leaf may share a template.  There, each word of a line is
as common as the lines of the leaf that have it at its place.  The most common words
of a line, a set share of it, are constant, and so are words as common as these;
rarer ones are variable fields too.  This compares the words of one line, so it
holds for leaves of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayfeed.llm.shared import saved

FIELD = "<*>"
#: A word with a digit; it starts where a word starts, so each word is read once.
_VARIABLE = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"


def _lines(docs: DataFrame, depth: int) -> DataFrame:
    """Every line that has a word: its place in the text, ``line`` with variable fields left out, and the hashes of that and of its leaf."""
    split = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    words = split.withColumn("line", F.btrim("line", F.lit(" \t\v\f\r"))).where("line <> ''")
    masked = words.withColumn("line", F.regexp_replace("line", _VARIABLE, FIELD))
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    return masked.withColumns({"template": F.xxhash64("line"), "leaf": F.xxhash64(spaces, F.substring_index("line", " ", depth))})


def variable_templates(lines: DataFrame, single: DataFrame, texts: int, constant: float) -> DataFrame:
    """Lines of one text each (``single``) that share a template with variable words in at least ``texts`` texts.

    Returns the line's own ``template`` and the ``first`` document of the shared one.
    """
    leaves = saved(single.groupBy("leaf").count().where(F.col("count") >= texts).select("leaf"), "leaves")
    # Leaves grow with the documents, so they meet the lines in a merge join at every size.
    shared = lines.join(leaves.hint("merge"), "leaf", "left_semi").select("template", "leaf", "line").distinct()
    some = saved(shared.join(single.select("template", "first", "text_key"), "template"), "leaf-lines")
    plain = F.filter(F.transform(F.split("line", " +"), lambda x, i: F.struct(i.alias("place"), x.alias("word"))), lambda x: x["word"] != FIELD)
    words = some.select("leaf", "template", F.explode(plain).alias("field")).select("leaf", "template", "field.*")
    common = words.groupBy("leaf", "place", "word").agg(F.count("*").alias("all")).where(F.col("all") >= texts)
    # The count that the least common constant word of a line has.
    least = F.get(F.sort_array("fields.all", asc=False), F.ceil(F.size("fields") * F.lit(constant)).cast("int") - 1)
    kept = F.transform(F.filter("fields", lambda x: x["all"] >= F.col("least")), lambda x: F.struct(x["place"], x["word"]))
    wide = (
        words.join(common, ["leaf", "place", "word"], "left")
        .groupBy("leaf", "template")
        .agg(F.array_sort(F.collect_list(F.struct("place", "word", "all"))).alias("fields"))
        .withColumn("least", least)
        .where("least is not null")
        .select("template", F.xxhash64("leaf", kept).alias("wide"))
    )
    members = saved(some.join(wide, "template").select("template", "wide", "first", "text_key"), "variable-templates")
    # One text may hold several lines of a template.
    in_texts = members.groupBy("wide", "text_key").agg(F.min("first").alias("first"))
    recurring = in_texts.groupBy("wide").agg(F.count("*").alias("texts"), F.min("first").alias("first")).where(F.col("texts") >= texts)
    return members.drop("first").join(recurring, "wide").select("template", "first")


def drop_recurring_lines(docs: DataFrame, texts: int = 2, variable_texts: int = 5, depth: int = 5, constant: float = 0.8) -> DataFrame:
    """Remove lines whose template recurs in different texts, but for the first document with it.

    Lines that are equal, or differ only in words with a digit, recur in ``texts``
    different texts; templates with other variable words in ``variable_texts``, as
    statements of one form may each say something of their own.

    Returns ``doc_id``, ``text`` without those lines, ``n_lines`` and ``n_dropped``.
    The document of the smallest ``doc_id`` keeps its lines, so nothing vanishes
    from the whole.  Copies of one text count once: their lines stay.  ``depth`` is
    the number of leading words in the tree, ``constant`` the least share of a
    line's words without a digit that are not variable.  Blank lines stay; a null text stays null and has
    no lines.  Every row is returned, and repeated rows get equal results.
    """
    lines = saved(_lines(docs, depth), "lines")
    in_texts = lines.groupBy("template", "text_key").agg(F.min("doc_id").alias("first"), F.first("leaf").alias("leaf"))
    counted = in_texts.groupBy("template").agg(
        F.count("*").alias("texts"), F.min("first").alias("first"), F.first("leaf").alias("leaf"), F.first("text_key").alias("text_key")
    )
    templates = saved(counted, "templates")
    variable = variable_templates(lines, templates.where(F.col("texts") < texts), variable_texts, constant)
    recurring = saved(templates.where(F.col("texts") >= texts).select("template", "first").unionAll(variable), "recurring")
    dropped = (
        lines.select("doc_id", "text_key", "at", "template")
        .join(recurring.hint("merge"), "template")
        .where(~F.col("doc_id").eqNullSafe(F.col("first")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        .agg(F.collect_set("at").alias("dropped"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    joined = docs.select("doc_id", "text").join(saved(dropped, "dropped-lines").hint("merge"), same, "left")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("dropped", i))
    return joined.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1, F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
    )
