"""The sentiment lexicon: raw concept entries into typed, validated rows.

Each entry carries five scores in [-1, 1] written as decimal text, a list of
mood-tag elements and a polarity.  Mood tags are paired: the elements are
joined without separator and read as successive pairs of ``#tag`` matches, so
one tag yields none and three yield the first two.  An entry with a score that
is not a decimal number or with a polarity other than exactly ``positive`` or
``negative`` is invalid and quarantined with its first failing field.

Entries come as a table or as the RDF/XML file that the lexicon is published in:
one ``rdf:Description`` per entry, its fields as elements, a ``moodtag`` for
every tag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCORE_FIELDS = ("pleasantness", "attention", "sensitivity", "aptitude", "intensity")
# Order in which fields are checked; the first failure names the reject.
CHECK_ORDER = ("pleasantness", "attention", "sensitivity", "aptitude", "polarity", "intensity")
POLARITIES = ("positive", "negative")

# A decimal number with optional sign, optionally surrounded by ASCII white space.
_DECIMAL = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*\z"
# Two consecutive '#tag' matches; each match yields both tags.
_TAG_PAIR = r"(#[^#]+)(#[^#]+)"


def parse_score(raw):
    """The score as float, or NULL when it is not a decimal number."""
    number = F.regexp_extract(raw, _DECIMAL, 1)
    return F.when(raw.rlike(_DECIMAL), number.try_cast("float"))


def paired_mood_tags(moodtags, paired: bool = True):
    """Mood tags of an entry; ``paired=False`` keeps every ``#tag`` match."""
    joined = F.array_join(F.coalesce(moodtags, F.array().cast("array<string>")), "")
    if not paired:
        return F.regexp_extract_all(joined, F.lit("(#[^#]+)"), 1)
    first = F.regexp_extract_all(joined, F.lit(_TAG_PAIR), 1)
    second = F.regexp_extract_all(joined, F.lit(_TAG_PAIR), 2)
    return F.flatten(F.zip_with(first, second, lambda a, b: F.array(a, b)))


def _field_ok(name: str):
    if name == "polarity":
        return F.coalesce(F.col("polarity").isin(*POLARITIES), F.lit(False))
    return parse_score(F.col(name)).isNotNull()


def _first_failure():
    expr = None
    for name in reversed(CHECK_ORDER):
        expr = F.when(~_field_ok(name), F.lit(name)).otherwise(expr if expr is not None else F.lit(None))
    return expr


def read_lexicon_xml(spark: SparkSession, path: str) -> DataFrame:
    """Raw entries of an RDF/XML lexicon: ``about``, the fields as text, ``moodtags``, and ``broken``.

    Large files are read in parts.  White space in elements is kept, a missing
    element is null, and ``broken`` holds the text of an entry that is not
    well-formed XML.
    """
    fields = ["text", *SCORE_FIELDS, "polarity"]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("_rdf:about", *fields, "broken")]
                          + [T.StructField("moodtag", T.ArrayType(T.StringType()))])
    entries = (spark.read.format("xml").schema(schema)
               .options(rowTag="rdf:Description", attributePrefix="_", ignoreSurroundingSpaces=False, columnNameOfCorruptRecord="broken")
               .load(path))
    return entries.select(F.col("`_rdf:about`").alias("about"), *fields, F.col("moodtag").alias("moodtags"), "broken")


def parse_lexicon(raw: DataFrame, paired: bool = True, keep: tuple[str, ...] = ("entry_id",)) -> DataFrame:
    """Valid entries with float scores, paired mood tags and the polarity string."""
    valid = raw.where(_first_failure().isNull())
    return valid.select(
        *keep, "text",
        *[parse_score(F.col(f)).alias(f) for f in ("pleasantness", "attention", "sensitivity", "aptitude")],
        paired_mood_tags(F.col("moodtags"), paired).alias("mood_tags"),
        "polarity",
        parse_score(F.col("intensity")).alias("intensity"),
    )


def lexicon_rejects(raw: DataFrame, key: str = "entry_id") -> DataFrame:
    """Invalid entries with the first failing field and its raw value."""
    failed = raw.withColumn("field", _first_failure()).where(F.col("field").isNotNull())
    value = F.coalesce(*[F.when(F.col("field") == f, F.col(f)) for f in CHECK_ORDER])
    return failed.select(key, "text", "field", value.alias("value"))
