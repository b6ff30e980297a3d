"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Patterns are written so that no text makes them slow: runs are matched possessively,
and a match can only start where a run starts or where the last match ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import Kind, find_spans, joined

LOCAL = r"[A-Za-z0-9._%+-]"
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"  # a number up to 255

# Characters of an account number by country; in print they stand in groups of four.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _grouped_iban(length: int, countries: str) -> str:
    """Pattern with at most one space between groups. The exact length keeps the next word out of the match."""
    groups, rest = divmod(length - 4, 4)
    return rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")


IBAN = "|".join([r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}(?![A-Za-z0-9])", *(_grouped_iban(n, c) for n, c in IBAN_LENGTHS.items())])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(16, 19), F.call_function("luhn_check", digits))


def _iban(value: Column) -> Column:
    """Modulo 97: country and check digits go to the end, letters count from A = 10, and the rest is 1."""
    value = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(value, 5, 40), F.substring(value, 1, 4))
    numbers = F.transform(F.split(turned, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(numbers, F.lit(0), lambda rest, x: (rest * F.when(x > 9, 100).otherwise(10) + x) % 97) == 1


BASE_KINDS = (
    Kind("email", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", hint="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda v: v.rlike(rf"^{PART}(?:\.{PART}){{3}}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(8, 15), hint="+"),
)
MORE_KINDS = (Kind("iban", rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])", _iban),)

# Confidence in a confirmed span by itself, and words that add to it when they stand just before it.
CONFIDENCE = {"email": 0.9, "ip": 0.5, "card": 0.8, "phone": 0.6, "iban": 0.9}
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank"),
}
CONTEXT_BONUS = 0.1


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``, ``spans`` and ``scores``.

    ``spans`` lists ``kind:start:end`` of all kinds by kind, then by start;
    ``base_sha256`` is the digest of that list for the four counted kinds; ``scores``
    is the list with a confidence for each span. Null texts count as empty. Repeated
    rows and rows without an id get a result each. Other columns are ignored.
    """
    kinds = (*BASE_KINDS, *MORE_KINDS)
    spans = find_spans(docs, id_col, text_col, kinds)
    near, sure = F.lit(False), F.lit(0.0)
    for i, k in enumerate(kinds):
        near = F.when(F.col("kind") == i, F.lower("before").rlike(rf"\b(?:{'|'.join(CONTEXT_WORDS[k.name])})")).otherwise(near)
        sure = F.when(F.col("kind") == i, F.lit(CONFIDENCE[k.name])).otherwise(sure)
    score = F.round(sure + F.when(near, CONTEXT_BONUS).otherwise(0.0), 2).alias("score")
    span = F.when(F.col("kind").isNotNull(), F.struct("kind", "start", "end", score))
    counts = [F.count_if(F.coalesce(F.col("kind") == i, F.lit(False))).alias(f"n_{k.name}") for i, k in enumerate(BASE_KINDS)]
    rows = spans.groupBy("row").agg(F.first("id").alias("id"), *counts, F.array_sort(F.collect_list(span)).alias("all"))
    base = F.filter("all", lambda s: s["kind"] < len(BASE_KINDS))
    return rows.select(
        F.col("id").alias(id_col),
        *[f"n_{k.name}" for k in BASE_KINDS],
        F.sha2(joined(base, kinds), 256).alias("base_sha256"),
        joined(F.col("all"), kinds).alias("spans"),
        joined(F.col("all"), kinds, lambda s: s["score"].cast("string")).alias("scores"),
    )
