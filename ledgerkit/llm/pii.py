"""Personal data in texts: patterns propose spans, checksums confirm them, context words weigh in.

Built from SQL functions alone, so the work stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A span counts as personal data from this score on.
THRESHOLD = 0.5
#: Context words are looked for in so many characters before a span.
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` finds candidates, leftmost first and without overlaps; ``confirm``
    rejects those that break the kind's rules. A confirmed span scores ``score``, plus
    ``context_score`` if a context word stands shortly before it. ``required`` is a
    character that every match holds, to pass over most texts quickly.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float = 1.0
    context: str = ""
    context_score: float = 0.0
    required: str = ""


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _octets(span: Column) -> Column:
    return span.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")


def _card(span: Column) -> Column:
    digits = _digits(span)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _phone(span: Column) -> Column:
    return F.length(_digits(span)).between(9, 15)


def _iban(span: Column) -> Column:
    """The bank account's country and check digits, moved to the end, leave 1 modulo 97."""
    plain = F.replace(span, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def add(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    rest = F.aggregate(F.split(turned, "(?<=.)(?=.)"), F.lit(0), add)
    return F.length(plain).between(15, 34) & (rest == 1)


def _always(span: Column) -> Column:
    return F.lit(True)


# Quantifiers are possessive and starts are pinned behind the last match or a foreign
# character, so that long runs cost linear time and no stack; the matches stay the same.
_LOCAL = "A-Za-z0-9._%+-"

#: Found by form and checksum alone.
BASE_KINDS = (
    Kind("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _always, required="@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _octets, required="."),
    Kind("card", r"[0-9](?:[ -]?[0-9]){12,}+", _card),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _phone, required="+"),
)

#: Found with the help of a further checksum or of the words before them.
CONTEXT_KINDS = (
    Kind(
        "iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}+(?![A-Za-z0-9])", _iban,
        score=0.6, context="(?i)iban|account|bank", context_score=0.3,
    ),
    Kind("access_key", r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])", _always, score=0.9),
    Kind(
        "credential", r"(?<![A-Za-z0-9])[A-Za-z0-9_/-]{16,}+(?![A-Za-z0-9])", lambda s: s.rlike("[0-9]") & s.rlike("[A-Za-z]"),
        score=0.1, context=r"""(?i)(?:password|passwd|secret|token|api_?key) ?[=:] ?["']?$""", context_score=0.8,
    ),
)
KINDS = BASE_KINDS + CONTEXT_KINDS


def _confirmed(text: Column, hits: Column, gaps: Column, kind: Kind) -> Column:
    """Spans ``(kind, start, end, score)`` of the matches ``hits`` that hold; in code points, end exclusive.

    ``gaps`` are the texts between the matches, from which their places follow.
    """
    none = F.array().cast("array<struct<start:int,end:int>>")

    def place(state: Column, i: Column) -> Column:
        begin = state["at"] + F.length(F.get(gaps, i))
        end = begin + F.length(F.get(hits, i))
        return F.struct(end.alias("at"), F.array_append(state["spans"], F.struct(begin.alias("start"), end.alias("end"))).alias("spans"))

    spans = F.aggregate(
        F.sequence(F.lit(0), F.size(gaps) - 2), F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda s: s["spans"]
    )

    def scored(span: Column, hit: Column) -> Column:
        before = F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT_CHARS)))
        score = F.lit(kind.score)
        if kind.context:
            score = score + F.when(before.rlike(kind.context), kind.context_score).otherwise(0.0)
        score = F.when(kind.confirm(hit), score).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), score.alias("score"))

    return F.filter(F.zip_with(spans, hits, scored), lambda s: s["score"] >= THRESHOLD)


def personal_spans(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, into: str = "spans") -> DataFrame:
    """``docs`` with an array column ``into`` of ``(kind, start, end, score)``, by the order of ``kinds``, then start.

    A null text counts as empty and has no spans. All rows and other columns stay as
    they are; a column already named ``into`` is replaced.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    hits, gaps = [[f"_{part}_{i}" for i in range(len(kinds))] for part in ("hits", "gaps")]

    def matches(kind: Kind) -> Column:
        found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        return F.when(F.contains(text, F.lit(kind.required)), found) if kind.required else found

    # Three steps, so that each pattern runs once for the matches and, where there are any, once for the gaps.
    found = docs.withColumns({hit: matches(kind) for hit, kind in zip(hits, kinds)})
    found = found.withColumns(
        {gap: F.when(F.size(hit) > 0, F.split(text, kind.pattern, -1)) for gap, hit, kind in zip(gaps, hits, kinds)}
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    spans = [
        F.when(F.size(gap) > 1, _confirmed(text, F.col(hit), F.col(gap), kind)).otherwise(none)
        for gap, hit, kind in zip(gaps, hits, kinds)
    ]
    return found.withColumn(into, F.concat(*spans)).drop(*hits, *gaps)


def spans_text(spans: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """``kind:start:end`` of the spans of these kinds, comma-joined."""
    names = {k.name for k in kinds}
    return F.array_join(
        F.transform(
            F.filter(spans, lambda s: s["kind"].isin(*names)),
            lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def masked(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """``docs`` with every personal span of ``text`` replaced by its kind in brackets, such as ``[email]``.

    Where spans overlap, one mask of the first kind covers them all. Texts without
    personal data, null included, stay as they are, as do all other columns.
    """
    found = personal_spans(docs, kinds, "_personal")
    ordered = F.array_sort(F.transform("_personal", lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def join(kept: Column, span: Column) -> Column:
        last = F.element_at(kept, -1)
        widened = F.struct(last["start"], F.greatest(last["end"], span["end"]).alias("end"), last["kind"])
        return F.when((F.size(kept) > 0) & (F.try_element_at(kept, F.lit(-1))["end"] > span["start"]),
                      F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(widened))).otherwise(F.array_append(kept, span))

    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    merged = found.withColumn("_personal", F.when(F.size("_personal") > 0, F.aggregate(ordered, none, join)).otherwise(none))
    spans, text = F.col("_personal"), merged["text"]

    def piece(span: Column, i: Column) -> Column:
        past = F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["end"])
        return F.concat(F.substring(text, past + 1, span["start"] - past), F.lit("["), span["kind"], F.lit("]"))

    rest = F.substring(text, F.element_at(spans, -1)["end"] + 1, F.length(text))
    clean = F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(spans, piece), ""), rest)).otherwise(text)
    return merged.withColumn("text", clean).drop("_personal")
