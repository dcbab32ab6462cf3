"""Synthetic training sentences for the PII model, for users without annotated data. All values are random."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    inline,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    repeat,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.expressions import typed_literal, indices
from orderloom.llm.pii_spans import CUES, NON_PII_CUES, luhn_remainder

# Character set for each template placeholder.
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
# Conditions under which a value is labelled as PII. The first three also encode the sentence context: a non-PII
# cue, no cue, and a cue for the value's kind.
_ALWAYS, _UNLESS_HARMLESS, _IF_ANNOUNCED, _NEVER = range(4)
_VALUE_TEMPLATES = (
    ("email", _ALWAYS, ["~~~~~ [at] ~~~~~~ [dot] ~~~", "~~~.~~~~~#(at)~~~~.~~"]),
    (
        "ip",
        _ALWAYS,
        ["%%%%:" * 7 + "%%%%", "2###:%%%::%%%%:%%", "fe80::%%%%:%%%%:%%%%:%%%%"],
    ),
    ("ip", _NEVER, ["##:##:##", "#:##:##"]),
    (
        "card",
        _ALWAYS,
        [
            "4" + "#" * 15,
            "5### #### #### ####",
            "4###-####-####-####",
            "37## ###### #####",
        ],
    ),
    ("card", _NEVER, ["#" * 16, "#### #### #### ####"]),
    (
        "phone",
        _ALWAYS,
        ["+# (###) ###-####", "+## ### ### ####", "(###) ###-####", "(0###) ######"],
    ),
    (
        "phone",
        _UNLESS_HARMLESS,
        ["###-###-####", "###.###.####", "0## ### ####", "0###/######"],
    ),
    ("phone", _IF_ANNOUNCED, ["#" * 10, "#" * 11, "### ### ###"]),
    (
        "phone",
        _NEVER,
        [
            "##.###.###",
            "$" + "#" * 9,
            "## ### ### EUR",
            "###.###.###,##",
            "#" * 10 + " bytes",
        ],
    ),
    ("national_id", _UNLESS_HARMLESS, ["###-##-####"]),
    ("national_id", _IF_ANNOUNCED, ["#" * 9, "### ## ####"]),
    ("national_id", _NEVER, ["#" * 13, "19##-20##", "978-#-###-#####-#"]),
    (
        "iban",
        _UNLESS_HARMLESS,
        ["^^## #### #### #### #### ##", "^^##^^^^" + "#" * 14, "^^" + "#" * 20],
    ),
    (
        "birth_date",
        _IF_ANNOUNCED,
        ["##.##.19##", "19##-0#-1#", "#/##/##", "##/##/20##"],
    ),
    ("secret", _ALWAYS, ["AKIA" + "&" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32]),
    (
        "secret",
        _IF_ANNOUNCED,
        [
            "%" * 12,
            "%" * 20,
            "%" * 32,
            "%" * 40,
            "*#" * 5,
            "*" * 24,
            "~~~~~~##",
            "^~~~~~~####",
        ],
    ),
    ("secret", _NEVER, ["~~~~/~~~~~/20##/~~~~", "~~~~~~-~~~~-##", "ASIA^^^^"]),
)
_CUE_SEPARATORS = (" ", " ", ": ", "=", ' = "', " is ", " number ")
_VALUE_TERMINATORS = (" ", " ", ". ", ", ", '" ', "\n")


def _draw(num_choices: Column | int, *salts: object) -> Column:
    return pmod(xxhash64("id", *map(lit, salts)), num_choices).cast("int")


def _random_choice(options: Column, salt: str) -> Column:
    return options[_draw(size(options), salt)]


def _fill_template(template: Column, salt: str) -> Column:
    def fill_placeholder(char: Column, index: Column) -> Column:
        alphabet = coalesce(
            typed_literal(_ALPHABETS, "map<string, string>")[char], char
        )
        return substring(alphabet, _draw(length(alphabet), salt, index) + 1, 1)

    return array_join(
        transform(regexp_extract_all(template, lit("."), 0), fill_placeholder), ""
    )


def _generate_filler_text(salt: str) -> Column:
    words = transform(
        indices(_draw(8, salt)),
        lambda index: repeat(lit("~"), _draw(7, salt, index) + 2),
    )
    return _fill_template(array_join(words, " "), f"{salt} letters")


def generate_annotated_examples(spark: SparkSession, count: int) -> DataFrame:
    """Return ``count`` rows with a ``text`` and its PII ``spans`` (``kind``, ``start``, ``end``).

    Each text embeds a templated value in random words, preceded by a cue for its kind, a non-PII cue or no cue.
    """
    templates = [
        {"kind": kind, "needs": condition, "shape": fmt}
        for kind, condition, formats in _VALUE_TEMPLATES
        for fmt in formats
    ]
    templates = typed_literal(
        templates, "array<struct<kind: string, needs: int, shape: string>>"
    )
    df = spark.range(count).select(
        "id", inline(array(_random_choice(templates, "shape")))
    )
    df = df.withColumn("setting", _draw(3, "setting"))

    kind = col("kind")
    context = col("setting")
    value = col("value")
    cues = when(context == _ALWAYS, lit(list(NON_PII_CUES)))
    cues = cues.when(
        context == _IF_ANNOUNCED,
        typed_literal(CUES, "map<string, array<string>>")[kind],
    )
    cue_text = coalesce(
        concat(
            _random_choice(cues, "cue"),
            _random_choice(lit(list(_CUE_SEPARATORS)), "link"),
        ),
        lit(""),
    )
    prefix = concat(_generate_filler_text("before"), lit(" "), cue_text)
    df = df.withColumns(
        {"value": _fill_template(col("shape"), "value"), "before": prefix}
    )

    payload = left(value, length(value) - 1)
    # Give negative card examples an invalid Luhn check digit.
    check_digit_offset = (col("needs") == _NEVER).cast("int")
    check_digit = (
        10 + check_digit_offset - luhn_remainder(concat(payload, lit("0")))
    ) % 10
    df = df.withColumn(
        "value",
        when(kind == "card", concat(payload, check_digit.cast("string"))).otherwise(
            value
        ),
    )
    span = struct(
        kind,
        length("before").alias("start"),
        (length("before") + length(value)).alias("end"),
    )
    return df.select(
        concat(
            "before",
            value,
            _random_choice(lit(list(_VALUE_TERMINATORS)), "ending"),
            _generate_filler_text("after"),
        ).alias("text"),
        array_compact(array(when(context >= col("needs"), span))).alias("spans"),
    )
