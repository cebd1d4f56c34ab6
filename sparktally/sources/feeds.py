"""Crawled feed pages: strict JSON arrays of posts, in two formats.

A page is good when its payload is a strictly valid JSON array (no trailing commas, single
quotes, NaN or trailing text).  Element ``pos`` (0-based) of a good page is a post when it is an
object with a string ``text`` and a readable score: a JSON number, or a string holding one,
truncated toward zero to an int.  Everything else is quarantined with a reason.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Jackson options that turn Spark's lenient JSON reader into a strict one.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
}
ARRAY_START = r"^[ \t\n\r]*\["
# A JSON number, for scores written as strings.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
NUMERIC_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
# Score field of each page format.
SCORE_FIELDS = {"data": "retweets", "api": "retweet_count"}


class FeedParse(NamedTuple):
    posts: DataFrame
    bad_pages: DataFrame
    bad_posts: DataFrame


def _elements(payload: Column) -> Column:
    return F.from_json(payload, "array<string>", STRICT_JSON)


def _are_objects(payload: Column) -> Column:
    """For each element whether it is an object, which the text of a string may only look like."""
    values = F.from_json(payload, "array<variant>", STRICT_JSON)
    return F.transform(values, lambda v: F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)))


def is_one_json_value(payload: Column) -> Column:
    """Whether ``payload`` is exactly one strict JSON value; false for null.

    The reader stops after the first value, so the payload is read as the only element of an array
    and as the only field of an object: nothing but a single value fits both.
    """
    alone = F.size(_elements(F.concat(F.lit("["), payload, F.lit("]")))) == 1
    field = F.from_json(F.concat(F.lit('{"v":'), payload, F.lit("}")), "map<string,string>", STRICT_JSON)
    return F.coalesce(alone & (F.size(field) == 1), F.lit(False))


def page_is_good(payload: Column | str = "payload") -> Column:
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(p.rlike(ARRAY_START) & is_one_json_value(p), F.lit(False))


def page_problem(payload: Column | str = "payload") -> Column:
    """Why a page is bad: a null payload, JSON that is not an array, or not strict JSON."""
    p = F.col(payload) if isinstance(payload, str) else payload
    return (
        F.when(p.isNull(), F.lit("null payload"))
        .when(is_one_json_value(p), F.lit("not an array"))
        .otherwise(F.lit("not strict JSON"))
    )


def quarantine_report(pages: DataFrame) -> DataFrame:
    """Per site and problem (``missing``, ``not_json`` or ``not_array``) the number of bad pages
    and the id of one of them."""
    problem = (
        F.when(F.col("payload").isNull(), F.lit("missing"))
        .when(~is_one_json_value(F.col("payload")), F.lit("not_json"))
        .when(~F.col("payload").rlike(ARRAY_START), F.lit("not_array"))
    )
    return (
        pages.select("site", "page_id", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
        .groupBy("site", "problem")
        .agg(F.count("*").alias("n_pages"), F.min("page_id").alias("example_page_id"))
    )


def feed_elements(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(elements, bad pages): one row per array element of every good page, as raw JSON text
    for objects and arrays, with ``is_object``; bad pages with a reason."""
    ok = page_is_good("payload")
    bad = pages.where(~ok).select(
        "page_id", "site", "format", page_problem("payload").alias("reason")
    )
    elements = pages.where(ok).select(
        "page_id", "site", "format", "fetched_at",
        F.posexplode(F.arrays_zip(_elements(F.col("payload")).alias("text"), _are_objects(F.col("payload")).alias("is_object"))),
    )
    return elements.select(
        "page_id", "site", "format", "fetched_at", F.col("pos").cast("int").alias("pos"),
        F.col("col.text").alias("element"), F.col("col.is_object").alias("is_object"),
    ), bad


def _score(value: Column) -> tuple[Column, Column]:
    """(score, readable) of a variant score value."""
    kind = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    numeric = kind.isin(*NUMERIC_VARIANTS) | kind.startswith("DECIMAL")
    textual = (kind == "STRING") & F.coalesce(as_text.rlike(JSON_NUMBER), F.lit(False))
    number = F.when(numeric | textual, F.try_variant_get(value, "$", "double"))
    score = number.try_cast("int")
    return score, F.coalesce(score.isNotNull(), F.lit(False))


def _checked_elements(elements: DataFrame, score_field: str | None) -> DataFrame:
    """Every element with its text, score and the outcome of each check (``__obj``,
    ``__text``, ``__score``); the raw element is kept only where a check fails."""
    v = F.try_parse_json(F.col("element"))
    text_v = F.variant_get(v, "$.text", "variant")
    has_text = F.coalesce(F.schema_of_variant(text_v) == "STRING", F.lit(False))
    if score_field is None:
        score_v = F.when(
            F.col("format") == "data", F.variant_get(v, "$.retweets", "variant")
        ).when(F.col("format") == "api", F.variant_get(v, "$.retweet_count", "variant"))
    else:
        score_v = F.variant_get(v, f"$.{score_field}", "variant")
    score, readable = _score(score_v)
    checked = elements.select(
        "page_id", "site", "format", "fetched_at", "pos", "element",
        F.col("is_object").alias("__obj"), has_text.alias("__text"), readable.alias("__score"),
        F.try_variant_get(v, "$.text", "string").alias("text"),
        score.alias("score"),
    )
    return checked.withColumn("element", F.when(~_passes(), F.col("element")))


def _passes() -> Column:
    return F.col("__obj") & F.col("__text") & F.col("__score")


def _split(checked: DataFrame, bad_pages: DataFrame) -> FeedParse:
    posts = checked.where(_passes()).select(
        "page_id", "pos", F.col("site").alias("author"), "text", "score", "site", "fetched_at",
    )
    bad_posts = checked.where(~_passes()).select(
        "page_id", "pos", "site", "element",
        F.when(~F.col("__obj"), F.lit("not an object"))
        .when(~F.col("__text"), F.lit("text missing or not a string"))
        .otherwise(F.lit("score missing or unreadable"))
        .alias("reason"),
    )
    return FeedParse(posts, bad_pages, bad_posts)


def feed_posts(pages: DataFrame, score_field: str | None = None) -> FeedParse:
    """Posts of feed pages, labelled with the page's site as ``author``.

    ``score_field`` names the score field of every page; by default each page's ``format``
    chooses it (``retweets`` for ``data``, ``retweet_count`` for ``api``).  The JSON ``user``
    field is ignored.  The three results are lazy and each parses the pages again; a job that
    uses more than one of them should call :func:`stage_feed_posts`.
    """
    elements, bad_pages = feed_elements(pages)
    return _split(_checked_elements(elements, score_field), bad_pages)


def stage_feed_posts(pages: DataFrame, staging: str, score_field: str | None = None) -> FeedParse:
    """As :func:`feed_posts`, but the checked elements and the bad pages are written once under
    ``staging`` and all three results read them back: the JSON of each page is parsed in one
    pass, and a lost executor recomputes from the written copy rather than from the pages."""
    elements, bad_pages = feed_elements(pages)
    _checked_elements(elements, score_field).write.parquet(f"{staging}/elements")
    bad_pages.write.parquet(f"{staging}/bad_pages")
    spark = pages.sparkSession
    return _split(
        spark.read.parquet(f"{staging}/elements"), spark.read.parquet(f"{staging}/bad_pages")
    )


def crawled_texts(pages: DataFrame) -> DataFrame:
    """``site`` and ``text`` of each object with a text on a good page, whatever its score."""
    elements, _ = feed_elements(pages)
    text = F.variant_get(F.try_parse_json(F.col("element")), "$.text", "variant")
    return (
        elements.where("is_object")
        .select("site", text.alias("text"))
        .where(F.schema_of_variant("text") == "STRING")
        .select("site", F.try_variant_get("text", "$", "string").alias("text"))
    )


def _with_quoted_numbers(payload: Column) -> Column:
    """Strict JSON with each number as a string of its digits, which the reader would rewrite.

    Strict JSON holds no control characters, so they can stand for escaped backslashes and quotes;
    then every second part between quotes lies outside a string.
    """
    masked = F.replace(F.replace(payload, F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    parts = F.transform(
        F.split(masked, '"'),
        lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, "-?[0-9][0-9.eE+-]*", '"$0"')).otherwise(part),
    )
    return F.replace(F.replace(F.array_join(parts, '"'), F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def json_objects_to_maps(pages: DataFrame) -> DataFrame:
    """Each object element of every good page as a map of its top-level fields.

    String values are decoded; numbers are kept as written (``1.10``, ``1e3``); booleans, nested
    objects and arrays keep their JSON text; JSON null maps to null.
    """
    payload = F.col("payload")
    elements = pages.where(page_is_good(payload)).select(
        "page_id",
        F.posexplode(
            F.arrays_zip(
                _elements(payload).alias("element"),
                _elements(_with_quoted_numbers(payload)).alias("quoted"),
                _are_objects(payload).alias("is_object"),
            )
        ),
    )
    fields = [F.from_json(F.col(f"col.{c}"), "map<string,string>", STRICT_JSON) for c in ("element", "quoted")]
    # The two differ in numbers and in what is nested, of which only numbers start like one.
    as_written = F.map_zip_with(*fields, lambda _, value, quoted: F.when(quoted.rlike("^-?[0-9]"), quoted).otherwise(value))
    return (
        elements.where("col.is_object")
        .select("page_id", F.col("pos").cast("int").alias("pos"), as_written.alias("fields"))
        .where(F.col("fields").isNotNull())
    )
