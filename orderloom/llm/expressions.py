"""Column helpers for operators that work on arrays within a row."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    from_json,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of type ``data_type``."""
    return from_json(lit(json.dumps(value)), data_type)


def indices(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``, which is empty if ``count`` is 0."""
    return F.slice(sequence(lit(0), count), 1, count)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of an array of non-negative integers.

    The offset doubles at each step (Hillis-Steele scan). Appending to an array would instead copy it once per element.
    """

    def apply_step(acc: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        shifted = F.slice(concat(array_repeat(lit(0), offset), acc), 1, size(acc))
        return zip_with(acc, shifted, combine)

    return let(
        numbers,
        lambda values: aggregate(
            indices(length(F.bin(size(values)))), values, apply_step
        ),
    )


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on ``seeds``, so it is stable across task retries."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)
