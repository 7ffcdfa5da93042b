"""Finding personal data and secrets: patterns propose, checksums confirm, context words adjust the score.

Everything is an expression over the text column.  A pattern's matches and the
gaps between them give the code-point position of every match, and the end of
the gap before a match is where context words are looked for.  The patterns
start only where a run of their characters starts and never give back what
they took, so a text of any length is read in linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonelab.llm.tables import free_name

#: Code points before a match in which context words count.
CONTEXT_CHARS = 40
#: A span is kept from this score on.
MIN_SCORE = 0.5
#: Positions are accumulated in blocks of so many matches, which keeps texts with very many matches cheap.
_BLOCK = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return F.char_length(_digits(match)).between(12, 19) & F.call_function("luhn_check", _digits(match))


def _is_ip(match: Column) -> Column:
    def fits(part: Column) -> Column:
        value = F.regexp_replace(part, "^0+", "")
        return (F.char_length(value) <= 3) & (F.lpad(value, 3, "0") <= "255")

    return F.forall(F.split(match, r"\."), fits)


def _is_phone(match: Column) -> Column:
    return F.char_length(_digits(match)).between(9, 15)


def _is_iban(match: Column) -> Column:
    """Mod-97 check: country and check digits moved to the end, letters read as 10 to 35, remainder 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code <= 57, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    chars = F.regexp_extract_all(moved, F.lit("."), F.lit(0))
    return F.char_length(plain).between(15, 34) & (F.aggregate(chars, F.lit(0), add) == 1)


def _is_random(match: Column) -> Column:
    """Letters and digits mixed, and many different characters: a key rather than a word or a number."""
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(match, ""))) >= 10)


def _always(match: Column) -> Column:
    return match.isNotNull()


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``score`` is what a confirmed match has by itself; a context word shortly
    before it adds ``context_score``.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column] = field(default=_always)
    score: float = 0.6
    context: str = ""
    context_score: float = 0.3


#: Kinds in the order in which spans with the same start are listed.
KINDS: tuple[Kind, ...] = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", score=0.7,
         context=r"e-?mail|contact|write to|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip, 0.5, r"\bip\b|address|server|host|adresse"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.6, r"card|visa|payment|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, 0.6, r"phone|tel|call|mobile|fax|m[oó]vil"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         _is_iban, 0.7, r"iban|account|konto|cuenta|compte"),
    Kind("local_phone", r"(?<![0-9+.-])\(?[0-9]{3,4}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{3,4}(?![0-9])", score=0.3,
         context=r"phone|tel\b|call|mobile|fax|telefon|tel[eé]fono"),
    Kind("social_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", score=0.3,
         context=r"\bssn\b|social security|tax id"),
    Kind("secret", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", _is_random, 0.3,
         r"token|secret|passw|api.?key|access.?key|private.?key|credential|\bauth"),
)
#: Kinds whose confirmed matches are kept whatever stands around them.
CERTAIN = ("email", "ip", "card", "phone")


def _running_totals(lengths: Column) -> Column:
    """Running totals of an array of ints."""

    def inside(block: Column, start: Column) -> Column:
        added = F.aggregate(block, F.array(start), lambda done, x: F.array_append(done, F.element_at(done, -1) + x))
        return F.slice(added, 2, _BLOCK)

    def append(done: Column, nth: Column) -> Column:
        last = F.when(F.size(done) > 0, F.element_at(F.element_at(done, -1), -1)).otherwise(F.lit(0))
        return F.array_append(done, inside(F.slice(lengths, nth * _BLOCK + 1, _BLOCK), last))

    blocks = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK).cast("int"))
    return F.flatten(F.aggregate(blocks, F.array().cast("array<array<int>>"), append))


def _spans(kind: Kind, rank: int, matches: Column, gaps: Column, ends: Column) -> Column:
    """Confirmed spans of one kind with their scores."""

    def span(nth: Column) -> Column:
        match, end = F.get(matches, nth), F.get(ends, nth)
        score = F.lit(kind.score)
        if kind.context:
            near = F.lower(F.right(F.get(gaps, nth), F.lit(CONTEXT_CHARS)))
            score = score + F.when(near.rlike(kind.context), F.lit(kind.context_score)).otherwise(F.lit(0.0))
        return F.struct((end - F.char_length(match)).alias("start"), F.lit(rank).alias("rank"),
                        F.lit(kind.name).alias("kind"), end.alias("end"), score.alias("score"))

    order = F.sequence(F.lit(0), F.size(matches) - 1)
    good = F.filter(order, lambda nth: kind.confirm(F.get(matches, nth)))
    found = F.filter(F.transform(good, span), lambda s: s["score"] >= MIN_SCORE)
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(
        "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"))


def find_personal_data(docs: DataFrame, text: str = "text", kinds: Sequence[Kind] = KINDS) -> DataFrame:
    """Add ``pii``: an array of ``(start, rank, kind, end, score)`` spans, sorted by start, then kind.

    If the rows have a column of that name, the new one is called ``pii_``.

    Positions count code points from 0, the end is exclusive.  Matches of one
    kind are the leftmost non-overlapping ones; a match that fails its check is
    dropped and not retried.  Less certain kinds give way where they overlap a
    certain one.  Null and empty texts have no spans.
    """
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    columns = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")]
    names = [f"_pii_{k.name}" for k in kinds]
    matched = docs.select(*columns, *[F.regexp_extract_all(content, F.lit(k.pattern), F.lit(0)).alias(n)
                                      for k, n in zip(kinds, names, strict=True)])
    content = F.coalesce(F.col("_row").getField(text), F.lit(""))
    parted = matched.select("*", *[F.when(F.size(n) > 0, F.split(content, k.pattern, -1)).alias(f"{n}_gaps")
                                   for k, n in zip(kinds, names, strict=True)])
    lengths = [F.zip_with(F.slice(f"{n}_gaps", 1, F.size(n)), F.col(n), lambda g, m: F.char_length(g) + F.char_length(m))
               for n in names]
    measured = parted.select("*", *[F.when(F.size(n) > 0, at).alias(f"{n}_lengths")
                                    for n, at in zip(names, lengths, strict=True)])
    ended = measured.select("*", *[F.when(F.size(n) > 0, _running_totals(F.col(f"{n}_lengths"))).alias(f"{n}_ends")
                                   for n in names])
    spans = {k.name: _spans(k, i, F.col(n), F.col(f"{n}_gaps"), F.col(f"{n}_ends"))
             for i, (k, n) in enumerate(zip(kinds, names, strict=True))}
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,score:double>>")
    sure = ended.select("_row", F.concat(none, *[s for k, s in spans.items() if k in CERTAIN]).alias("_sure"),
                        F.concat(none, *[s for k, s in spans.items() if k not in CERTAIN]).alias("_more"))
    more = F.filter("_more", lambda m: ~F.exists(
        "_sure", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"])))
    return sure.select("_row.*", F.array_sort(F.concat("_sure", more)).alias(free_name(docs, "pii")))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans are merged under the first.

    The text is put together from the pieces between the spans.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        parts = F.concat(done["parts"], F.array(gap, F.concat(F.lit("<"), s["kind"], F.lit(">"))))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= done["at"], parts).otherwise(done["parts"]).alias("parts"))

    return F.aggregate(spans, start, add, lambda done: F.concat(F.array_join(done["parts"], ""),
                                                                F.substr(text, done["at"] + 1)))
