"""Find definite and candidate PII spans and extract their model features. All operations are row-local.

The patterns use bounded backtracking and no recursion, so they run in linear time and constant stack depth on any text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from orderloom.llm.expressions import let, prefix_scan

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "secret")

# Strict patterns whose validated matches always count as PII. An email match starts at the beginning of a run of
# local-part characters, or at the end of the previous match.
_BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Access key prefixes used by well-known services.
_KEY_PREFIX = r"(?:AKIA|ASIA|AIza|gh[opsu]_|sk-|sk_live_|xox[abp]-)"
# Loose patterns for candidate generation. They overlap, and most matches in ordinary text are false positives.
_CANDIDATE_PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
    "ip": r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
    "card": r"(?<![\w-])[0-9]{4}([ -]?)[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?!\w)",
    "phone": r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})[ ./-]?[0-9]{3}[ .-]?[0-9]{3,4}(?!\w)",
    "national_id": r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    "birth_date": r"(?<![\w./-])[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{2,4}(?![\w/-]|\.[0-9])",
    "secret": rf"(?<![\w+/-])(?={_KEY_PREFIX}|[\w+/-]*[0-9])[\w+/-]{{8,}}+",
}
# Context keywords that indicate each kind of PII, followed by those that indicate a non-PII value.
CUES = {
    "email": ("email", "mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "client"),
    "card": ("card", "visa", "mastercard", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "tax id", "national id", "passport"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "birth",
        "birthday",
        "dob",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "bearer",
        "passwort",
        "contraseña",
    ),
}
NON_PII_CUES = tuple(
    "order invoice sku isbn version commit checksum serial ticket total part".split()
)
# Every match of the patterns above contains one of these, so text without any is scanned only once.
_PREFILTER_REGEX = rf"[0-9@:(\[]|{_KEY_PREFIX}"
_CONTEXT_CHARACTERS = 40


def _count_characters(value: Column, char_class: str) -> Column:
    return length(regexp_replace(value, f"[^{char_class}]+", ""))


def luhn_remainder(value: Column) -> Column:
    """Return the Luhn sum of the digits of ``value``, modulo 10. It is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return weighted - (weighted > 9).cast("int") * 9

    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    return aggregate(
        transform(digits, weight_digit), lit(0), lambda acc, x: (acc + x) % 10
    )


_BASE_VALIDATORS = {
    "email": lambda value: lit(True),
    "ip": lambda value: value.rlike(
        r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$"
    ),
    "card": lambda value: _count_characters(value, "0-9").between(14, 19)
    & (luhn_remainder(value) == 0),
    "phone": lambda value: _count_characters(value, "0-9").between(10, 15),
}


def _ends_with_cue(context: Column, cues: tuple[str, ...]) -> Column:
    """Return 1 if ``context`` ends with one of the cues, optionally followed by linking words, and 0 otherwise."""
    linking_words = r"(?:[\W_]++(?:is|was|at|on|me|us|no|nr|number|am|le|el))*+"
    return (
        lower(context)
        .rlike(rf"(?<!\p{{L}})(?:{'|'.join(cues)}){linking_words}\W*+$")
        .cast("int")
    )


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, with offsets computed from cumulative match and gap lengths."""

    def build_spans(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            before = F.right(gaps[index], lit(_CONTEXT_CHARACTERS))
            return struct(
                lit(KINDS.index(kind)).alias("kind"),
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                before.alias("before"),
                F.left(gaps[index + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda left, right: left + right), build_span
        )

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(struct(values.alias("values"), gaps.alias("gaps")), build_spans)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def prefilter_text(text: Column) -> Column:
    """Return ``text``, or an empty string if it is null or cannot match any pattern."""
    return when(text.rlike(_PREFILTER_REGEX), text).otherwise("")


def find_base_spans(text: Column) -> Column:
    """Return the strict pattern matches that pass validation. Rejected matches are not rescanned."""

    def find_valid_matches(kind: str) -> Column:
        return F.filter(
            _matches(text, kind, _BASE_PATTERNS[kind]),
            lambda match: _BASE_VALIDATORS[kind](match["value"]),
        )

    return concat(*map(find_valid_matches, BASE_KINDS))


def find_candidate_spans(text: Column) -> Column:
    """Return all loose pattern matches with ``kind`` (an index into :data:`KINDS`), ``start``, ``end`` and context."""
    return concat(
        *(
            _matches(text, kind, pattern)
            for kind, pattern in _CANDIDATE_PATTERNS.items()
        )
    )


def features(candidate: Column) -> Column:
    """Return a feature vector of small integers describing a candidate's format and surrounding context."""
    kind, value, before, after = (
        candidate[name] for name in ("kind", "value", "before", "after")
    )
    cue_flags = (
        when(kind == KINDS.index(name), _ends_with_cue(before, cues))
        for name, cues in CUES.items()
    )
    indicators = (
        *(kind == index for index in range(len(KINDS))),
        luhn_remainder(value) == 0,
        value.rlike("^[0-9a-f]++$"),
        value.rlike(f"^{_KEY_PREFIX}"),
        value.startswith("0"),
        before.rlike("[$€£#]\\s?$"),
        after.rlike(
            r"^(?:,[0-9]| ?(?:[%€$£]|(?i:eur|usd|km|kg|bytes|people|units)\b))"
        ),
    )
    return array(
        coalesce(*cue_flags),
        _ends_with_cue(before, NON_PII_CUES),
        length(value),
        *(
            _count_characters(value, char_class)
            for char_class in ("0-9", "A-Z", "a-z", " ", "-", ".", ":", "/", "(+")
        ),
        *(indicator.cast("int") for indicator in indicators),
    )
