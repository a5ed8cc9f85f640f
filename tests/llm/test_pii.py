"""Tests for PII detection and masking. All addresses, numbers and handles are synthetic."""

import hashlib
import re

from roamledger.llm import queries
from roamledger.llm.pii import (
    BootstrapSettings,
    bootstrap_identifiers,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.corpus import (
    read_fixture_rows,
    format_spans,
    generate_text,
    write_table,
    table,
)
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    "𠮷é a@b.c_d@e.f x@y a.b@c-d.e.f. @@ a@b@c.d",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.0255 1.2.3 " + "9" * 400 + ".1.1.1",
    "4111 1111-1111 1111, 4111111111111112, 4111111111111111 1, 4111  1111 1111 1111, 0000000000000",
    "+1 (555) 010-9999. +12345678 +1234567890123456 ++44 20 7946 0000",
    "1 " * 50_000,
    "a@b" + ".c" * 50_000,
    "é 10.0.0.1, " * 5000,
]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


PII_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 9 <= len(digits) <= 15,
    ),
}


def reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def learned_values(spark, texts, **options):
    rows = find_personal_data(table(spark, list(enumerate(texts))), **options).collect()
    return sorted(
        texts[row.doc_id][span.start : span.end] for row in rows for span in row.learned
    )


def test_builtin_patterns_match_regex_reference_and_ignore_prose(spark, tmp_path):
    rows = read_fixture_rows("documents", "doc_id", "text") + [
        (-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    result = queries.personal_data(
        spark, write_table(spark, tmp_path, "documents", rows)
    ).collect()
    texts = dict(rows)
    assert len(result) == len(rows)
    for row in result:
        spans = reference_spans(texts[row.doc_id])
        assert list(row[1:5]) == [
            sum(span[0] == pii_type for span in spans) for pii_type in PII_PATTERNS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(format_spans(spans).encode()).hexdigest()
        )
        assert row.spans == format_spans(spans)


def test_bootstrap_discovers_identifiers_iteratively(spark):
    handles = ["kit_77", "lou_18", "max_52", "ned_03"]
    texts = [f"𠮷 Reach me: user{i}@example.org" for i in range(12)]
    texts += [f"reach me {handle}." for handle in handles] + [
        f"My pager {handle}" for handle in handles
    ] * 3
    texts += ["my pager 555-0142", "It was 555-0142, I think."]
    # "the" also precedes seeds, but mostly precedes ordinary words. "host" precedes too few distinct seeds.
    texts += [f"{generate_text(i)} the 10.0.0.{i}" for i in range(9)] + [
        "the ISO-9001",
        "order 77120",
    ]
    texts += ["host 10.1.1.1"] * 20 + ["host web_01"]
    # A few version numbers look like IP addresses, but most don't.
    texts += [f"version 1.2.{i}" + ".0" * (i < 3) for i in range(30)]
    assert learned_values(spark, texts) == sorted(handles * 4 + ["555-0142"] * 2)
    assert learned_values(
        spark, texts, settings=BootstrapSettings(max_rounds=1)
    ) == sorted(handles * 4)


def test_custom_seeds_bootstrap_new_identifier_type(spark):
    codes = [f"PT-{i}000" for i in range(6)]
    seeds = table(
        spark, [(code,) for code in [*codes[:3], codes[0], None]], "value string"
    )
    assert (
        learned_values(spark, [f"{code} was admitted" for code in codes], seeds=seeds)
        == codes
    )


def test_custom_seeds_are_detected_regardless_of_format(spark):
    values = ["Zorv", "k9", "Ila van Quen", "@bo"]
    seeds = table(spark, [(value,) for value in [*values, "", " "]], "value string")
    texts = [
        "𠮷 Zorv's dog is k9.",
        "Ask Ila van Quen (@bo)",
        "Zorvian k99 Ila van",
        None,
    ]
    assert learned_values(spark, texts, seeds=seeds) == sorted(values)


def test_names_in_trusted_contexts_are_discovered_and_seed_new_patterns(spark):
    names = ["zorv", "Ila-Quen", "k9", "brulm"]
    texts = [f"reach me user{i}@example.org" for i in range(12)] + [
        f"reach me {name}." for name in names
    ]
    texts += [f"My pager {name}" for name in names] + ["my pager plim", "It was plim"]
    texts += ["reach me tomorrow", *["It rains tomorrow"] * 3]
    assert learned_values(spark, texts) == sorted(names * 2 + ["plim"] * 2)


def test_bootstrap_runs_until_convergence(spark):
    chain = [
        ("left", f"p{n}", f"v{n + step}", n + step == 0, 50, 100, 100)
        for n in range(7)
        for step in (0, 1)
    ]
    schema = "side string, phrase string, value string, is_seed boolean, fills long, occurrences long, all_fills long"
    accepted = bootstrap_identifiers(
        table(spark, chain, schema), BootstrapSettings(min_support=1)
    )
    assert_same_rows(accepted.select("value"), [(f"v{n}",) for n in range(8)])


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = [
        (1, "𠮷 a@b.org, 10.0.0.1 é", "𠮷 [EMAIL], [IP] é"),
        (1, "𠮷 a@b.org, 10.0.0.1 é", "𠮷 [EMAIL], [IP] é"),
        (None, "x@10.0.0.1.net+1 555 010 9999", "[EMAIL][PHONE]"),
        (3, "nothing here, version 2.0", "nothing here, version 2.0"),
        (4, None, None),
        (5, "", ""),
        (
            6,
            "a" * 300_000 + " @ 4111111111111111" * 3000,
            "a" * 300_000 + " @ [CARD]" * 3000,
        ),
    ]
    masked = mask_personal_data(table(spark, [case[:2] for case in cases]))
    assert_same_rows(masked, table(spark, [case[::2] for case in cases]))


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(table(spark, [])).collect() == []
