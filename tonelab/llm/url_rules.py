"""Allowing or blocking URLs by host and path rules.

A rule such as ``example.net/en/`` fits its host and all subdomains, for paths
that start with its path.  URLs are expanded into the expressions a rule could
have: a suffix of the host's labels with a prefix of the path's folders.  Rules
and expressions meet in an equi-join on a short hash prefix, the full digest
confirms each meeting, and the longest rule that fits decides.

URLs are expanded only to the shapes that rules have (number of host labels and
of path folders), so a URL of any length gives at most one expression per shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelab.llm.tables import stored

#: Bits of a digest by which expressions and rules are joined.
PREFIX_BITS = 32

RULE_SCHEMA = "host string, path string, verdict string"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.coalesce(F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + 3)), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*+", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def _digest(host: Column, folders: Column) -> Column:
    # A host holds no slash, so the text is read in one way only.
    return F.unhex(F.sha2(F.concat(host, F.lit("/"), folders), 256))


def _prefix(digest: Column) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, PREFIX_BITS // 8)), 16, 10).cast("long")


def _keyed_rules(rules: DataFrame) -> DataFrame:
    """Rules with their shape and the digest of host and folders; what follows the last slash is compared later."""
    known = rules.where("host is not null and path is not null and verdict is not null").select(
        F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
    folders = F.regexp_extract("path", "(?s)^.*/", 0)
    labels = F.size(F.split("host", r"\.", -1))
    depth = F.size(F.split(folders, "/", -1)) - 1
    digest = _digest(F.col("host"), folders)
    return known.select(F.concat("host", "path").alias("rule"), F.col("path").alias("rule_path"), "verdict",
                        F.char_length("host").alias("host_length"), labels.alias("labels"), depth.alias("depth"),
                        digest.alias("digest"), _prefix(digest).alias("prefix"))


def _expressions(sites: DataFrame, shapes: list[tuple[int, int]]) -> DataFrame:
    """One row per site and shape it has: the digest of that many host labels and path folders."""
    parts = sites.select("host", "path", F.split("host", r"\.", -1).alias("_labels"), F.split("path", "/", -1).alias("_folders"))
    shape = F.explode(F.array(*[F.struct(F.lit(a).alias("labels"), F.lit(b).alias("depth")) for a, b in shapes]))
    fits = (F.size("_labels") >= F.col("_shape.labels")) & (F.size("_folders") > F.col("_shape.depth"))
    suffix = F.array_join(F.slice("_labels", -F.col("_shape.labels"), F.col("_shape.labels")), ".")
    folders = F.array_join(F.transform(F.slice("_folders", 1, F.col("_shape.depth")), lambda f: F.concat(f, F.lit("/"))), "")
    found = parts.select("*", shape.alias("_shape")).where(fits).select("host", "path", _digest(suffix, folders).alias("digest"))
    return found.withColumn("prefix", _prefix(F.col("digest")))


def deciding_rules(sites: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)`` for every distinct ``(host, path)`` that some rule fits.

    The longest rule wins, then the one with the longer host, then ``block``
    over other verdicts, then the first by text.
    """
    keyed = stored(_keyed_rules(rules), "url-rules")
    shapes = sorted((r.labels, r.depth) for r in keyed.select("labels", "depth").distinct().collect())
    if not shapes:
        return sites.select("host", "path", F.lit("").alias("rule"), F.lit("").alias("verdict")).limit(0)
    found = _expressions(sites.select("host", "path").distinct(), shapes).alias("e")
    met = (found.join(keyed.alias("r"), F.col("e.prefix") == F.col("r.prefix"))
           .where((F.col("e.digest") == F.col("r.digest")) & F.startswith("path", "rule_path")))
    order = F.struct(-F.char_length("rule"), -F.col("host_length"), F.col("verdict") != "block", F.col("rule"), F.col("verdict"))
    return (met.groupBy("host", "path").agg(F.min_by(F.struct("rule", "verdict"), order).alias("_best"))
            .select("host", "path", "_best.rule", "_best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", default: str = "allow") -> DataFrame:
    """``(key, host, path, rule, verdict)`` for every page, by ``rules (host, path, verdict)``.

    ``rule`` is the deciding rule's host and path, null where none fits; such
    pages get the ``default`` verdict.  A null URL has an empty host and path.
    Repeated pages come back repeated, other columns play no part, rules with a
    null are left out, and an empty table gives no rows.
    """
    host, path = split_url(F.col("url"))
    sites = stored(pages.select(F.col(f"`{key}`"), host.alias("host"), path.alias("path")), "url-sites")
    return (sites.join(deciding_rules(sites, rules), ["host", "path"], "left")
            .select(F.col(f"`{key}`"), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
