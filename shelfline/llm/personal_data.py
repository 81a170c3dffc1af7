"""Personal data in texts: patterns propose, checksums confirm, context decides.

Every kind has a pattern. E-mail and IP addresses, payment cards and phone numbers in
international form are reported whenever their own check holds. Bank accounts, short
card numbers and national phone numbers look like other numbers, so they start with a
low score, which a checksum and words such as "call" or "visa" close by raise; they are
reported from ``MIN_SCORE`` on, unless they overlap one of the first kinds.

All work is done by Spark's own functions: a pattern's matches are set apart by a
marker character, and the lengths between markers give the positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.sources.tables import read_table

_MARK = "\x01"
#: Stands for a mark in a text; no pattern has it.
_NO_MATCH = "\x02"
_CONTEXT = 40
MIN_SCORE = 0.7

#: The value of each part of an IP address is at most 255, whatever zeros lead it.
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Characters of a bank account number by country, with country code and check digits.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBANS = "|".join(
    f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items()
)


@dataclass(frozen=True)
class Kind:
    """``needs`` is a character class that every match has; ``check`` confirms a match.

    ``score`` is the score of a confirmed match, to which words of ``context`` add 0.4.
    """

    name: str
    needs: str
    pattern: str
    check: str
    score: float = 1.0
    context: str = ""


# A run of characters is tried from its start only (or from the end of the last match),
# and never given back in parts: the matches are the same, in time linear in the text.
BASE_KINDS = (
    Kind(
        "email", "@",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    Kind(
        "ip", r"[0-9]\.[0-9]",
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        rf"value rlike r'^{_BYTE}(?:\.{_BYTE}){{3}}$'",
    ),
    Kind(
        "card", "[0-9][ -]?[0-9]",
        "[0-9](?:[ -]?+[0-9])++",
        "length(translate(value, ' -', '')) between 16 and 19 and luhn_check(translate(value, ' -', ''))",
    ),
    Kind("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", "length(translate(value, '+ ().-', '')) between 8 and 15"),
)
MORE_KINDS = (
    Kind(
        "iban", "[A-Z][A-Z][0-9][0-9]",
        f"(?<![A-Za-z0-9])(?:{_IBANS})(?![A-Za-z0-9])",
        # First four characters last, letters as 10 to 35: the number leaves 1 when divided by 97.
        "aggregate(split(concat(substring(translate(value, ' ', ''), 5), left(value, 4)), ''), 0L,"
        " (n, c) -> if(c between 'A' and 'Z', (n * 100 + ascii(c) - 55) % 97,"
        " if(c = '', n, (n * 10 + ascii(c) - 48) % 97))) = 1",
        0.8, "iban|account|bank|transfer",
    ),
    Kind(
        "short_card", "[0-9]{4}",
        "(?<![0-9A-Za-z-])[0-9]{4}[ -]?[0-9]{5,6}[ -]?[0-9]{4,5}(?![0-9A-Za-z-])",
        "length(translate(value, ' -', '')) between 13 and 15 and luhn_check(translate(value, ' -', ''))",
        0.5, "card|visa|credit|amex|payment",
    ),
    Kind(
        "national_phone", "[0-9]{3}[ .-][0-9]{4}",
        r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])",
        "true", 0.4, "phone|call|tel|fax|mobile|cell",
    ),
)

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def spans_of(text: str, kind: Kind) -> Column:
    """Confirmed matches of one kind, leftmost first and without overlaps.

    Positions count code points, with the end exclusive.
    """
    near = (
        f"if(lower(concat(right(parts[i - 1], {_CONTEXT}), ' ', left(parts[i + 1], {_CONTEXT})))"
        f" rlike r'\\b(?:{kind.context})', 0.4D, 0D)"
        if kind.context
        else "0D"
    )
    # Odd parts are matches. ``at`` is where the current part starts.
    steps = f"""
        aggregate(
          sequence(0, size(parts) - 1),
          struct(0 as at, cast(array() as {SPANS}) as found),
          (acc, i) -> struct(
            acc.at + length(parts[i]) as at,
            if(i % 2 = 1 and exists(array(parts[i]), value -> {kind.check}),
               concat(acc.found, cast(array(struct('{kind.name}', acc.at, acc.at + length(parts[i]),
                                                   {kind.score}D + {near})) as {SPANS})),
               acc.found) as found),
          acc -> acc.found)"""
    return F.expr(f"""
        case when {text} rlike r'{kind.needs}' and {text} rlike r'{kind.pattern}' then
          transform(
            array(split(regexp_replace(translate({text}, '{_MARK}', '{_NO_MATCH}'), r'{kind.pattern}', '{_MARK}$0{_MARK}'),
                        '{_MARK}')),
            parts -> {steps})[0]
        else cast(array() as {SPANS}) end""")


def _free_prefix(docs: DataFrame) -> str:
    """A beginning that no column's name has."""
    return "_" * (max(map(len, docs.columns)) + 1)


def with_personal_data(docs: DataFrame, text_col: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with ``base_spans`` and ``more_spans``: by kind as listed above, then by start.

    A null or empty text has none. Columns of these names are replaced, unless a ``prefix``
    makes the names new.
    """
    own = _free_prefix(docs)
    found = docs.withColumn(f"{own}text", F.coalesce(text_col, F.lit("")))
    found = found.withColumns({f"{own}{k.name}": spans_of(f"{own}text", k) for k in (*BASE_KINDS, *MORE_KINDS)})
    found = found.withColumn(f"{prefix}base_spans", F.concat(*(f"{own}{k.name}" for k in BASE_KINDS)))
    apart = f"""filter(concat({', '.join(f'{own}{k.name}' for k in MORE_KINDS)}), m -> m.score >= {MIN_SCORE}
        and not exists({prefix}base_spans, b -> b.start < m.end and m.start < b.end))"""
    found = found.withColumn(f"{prefix}more_spans", F.expr(apart))
    return found.drop(f"{own}text", *(f"{own}{k.name}" for k in (*BASE_KINDS, *MORE_KINDS)))


def span_list(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def personal_data_report(spans: DataFrame) -> DataFrame:
    """Counts, digest and places of what :func:`with_personal_data` found in each document."""
    counts = [F.expr(f"cast(size(filter(base_spans, s -> s.kind = '{k.name}')) as long)").alias(f"n_{k.name}") for k in BASE_KINDS]
    return spans.select(
        "doc_id", *counts,
        F.sha2(span_list("base_spans"), 256).alias("base_sha256"),
        span_list("concat(base_spans, more_spans)").alias("spans"),
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in the text of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return personal_data_report(with_personal_data(docs))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``<EMAIL>``.

    Overlapping spans are replaced together by the kind of the first.
    """
    own = _free_prefix(docs)
    base, more = f"{own}base_spans", f"{own}more_spans"
    masked = f"""aggregate(
        array_sort(concat({base}, {more}), (a, b) -> if(a.start != b.start, a.start - b.start, b.end - a.end)),
        struct('' as done, 0 as at),
        (acc, s) -> struct(
          if(s.start >= acc.at,
             concat(acc.done, substring({text_col}, acc.at + 1, s.start - acc.at), '<', upper(s.kind), '>'),
             acc.done) as done,
          greatest(acc.at, s.end) as at),
        acc -> concat(acc.done, substring({text_col}, acc.at + 1)))"""
    found = with_personal_data(docs, text_col, own)
    text = F.expr(f"if(size({base}) + size({more}) = 0, {text_col}, {masked})")
    return found.withColumn(text_col, text).select(*docs.columns)
