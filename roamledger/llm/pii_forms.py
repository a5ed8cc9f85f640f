"""Format-based PII detection using regular expressions and validators."""

from collections.abc import Callable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from roamledger.llm.columns import eval_once
from roamledger.llm.spans import find_matches, make_span


class PiiRecognizer(NamedTuple):
    """A regex for one kind of PII, and a validator that its matches must pass."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, i: Column) -> Column:
        weighted = digit.try_cast("int") * (1 + i % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), compute_luhn_term)
        return length(digits).between(13, 19) & (
            aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return eval_once(_extract_digits(value), has_valid_length_and_checksum)


# The lookbehinds and possessive quantifiers don't change what matches. Without them, a long run of letters
# or digits takes quadratic time or overflows the regex engine's stack.
EMAIL = PiiRecognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda value: lit(True),
)
IP = PiiRecognizer("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address)
CARD = PiiRecognizer("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number)
PHONE = PiiRecognizer(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    lambda value: length(_extract_digits(value)).between(9, 15),
)
RECOGNIZERS = (EMAIL, IP, CARD, PHONE)


def find_pii_spans(text: Column) -> Column:
    """Return the spans of all valid matches, ordered by recognizer and then start offset.

    Substrings of a match that fails validation are not retried.
    """

    def apply_recognizer(search_text: Column, recognizer: PiiRecognizer) -> Column:
        valid_matches = F.filter(
            find_matches(search_text, recognizer.pattern),
            lambda match: recognizer.is_valid(match["value"]),
        )
        return transform(valid_matches, lambda match: make_span(recognizer.kind, match))

    prefiltered_text = when(text.rlike("[0-9@]"), text).otherwise("")
    return eval_once(
        prefiltered_text,
        lambda search_text: concat(
            *(apply_recognizer(search_text, recognizer) for recognizer in RECOGNIZERS)
        ),
    )


def matches_pii_format(value: Column) -> Column:
    """Return whether the entire value is a valid match for any recognizer."""
    return reduce(
        or_,
        (
            value.rlike(rf"\A(?:{recognizer.pattern})\z") & recognizer.is_valid(value)
            for recognizer in RECOGNIZERS
        ),
    )
