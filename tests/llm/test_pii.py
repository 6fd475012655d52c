"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import random
import re

from evenhand.llm import jobs, pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    get_physical_plan,
    load_rows,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def luhn(value):
    terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_matches(spark, texts):
    rows = collect_sorted(pii.find_spans(make_documents(spark, texts)))
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ]


def test_base_spans_match_reference_regexes(spark):
    parts = "a@b.c _ @ . - + 1.2.3.4 256 0000000000001 4111111111111111 +49 (30) 1234567 é 😀 order"
    rng, parts = random.Random(1), [*parts.split(), " ", " version ", "\n"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(1500)
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "spans kind matches score"
    )
    for row in pii.find_spans(docs).collect():
        base_spans = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in REFERENCE_RULES
        ]
        assert base_spans == reference_spans(row.text), row.text
        assert row.kind == row.score == "decoy"


def test_additional_pii_kinds_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "pay GB83 WEST 1234 5698 7654 32 today": [],
        "née, SSN: 219-09-9999": [("ssn", "219-09-9999")],
        "shelf 219-09-9999": [],
        "SSN 666-09-9999": [],
        "SSN" + " far" * 20 + " 219-09-9999": [],
        "123123123 is the routing number": [("routing_number", "123123123")],
        "123123124 is the routing number": [],
        "call (202) 555-0143": [("local_phone", "(202) 555-0143")],
        "at 2001:db8::7334 by 12:30:45": [("ipv6", "2001:db8::7334")],
        'token = "0123456789abcdef0123abcd"': [("secret", "0123456789abcdef0123abcd")],
        "commit 0123456789abcdef0123abcd": [],
    }
    assert collect_pii_matches(spark, cases) == list(cases.values())


def test_numbers_are_masked_next_to_other_digits_or_uppercase_text(spark):
    cases = {
        "4111 1111 1111 1111 12/26": "<EMBEDDED_CARD> 12/26",
        "4111111111111111 5500005555555559": "<EMBEDDED_CARD> <EMBEDDED_CARD>",
        "in 2020 3782-822463-10005": "in 2020 <EMBEDDED_CARD>",
        "+1 (202) 555-0143 192.0.2.144": "<EMBEDDED_PHONE> <IP>",
        "+1 202 555 0143. 192.0.2.144": "<EMBEDDED_PHONE>. <IP>",
        "+1 202 555 0143 (2020-01-01)": "<EMBEDDED_PHONE> (2020-01-01)",
        "BE68 5390 0754 7034 BIC ABCDBEBB": "<IBAN> BIC ABCDBEBB",
        "ES91 2100 0418 4502 0005 1332 EUR 100": "<IBAN> EUR 100",
    }
    clean = [
        "4111 1111 1111 1112 12/26",
        "2016 2017 2018 2019 2020",
        "+3.14159265 2.71828182 x",
    ]
    masked = [
        row.text
        for row in collect_sorted(pii.redact(make_documents(spark, [*cases, *clean])))
    ]
    assert masked == [*cases.values(), *clean]


def test_keys_with_known_prefixes_are_masked_without_context(spark):
    # These fake keys are built from the alphabet and are not real credentials.
    letters = "abcdefghijklmnopqrstuvwxyz"
    pem_block = f"-----BEGIN RSA PRIVATE KEY-----\n{letters}\n{letters}"
    cases = {
        f"use AKIA{letters[:16].upper()}.": "use <ACCESS_KEY>.",
        f"ghp_{letters} xoxb-{letters}": "<ACCESS_KEY> <ACCESS_KEY>",
        f"eyJ{letters}.eyJ{letters}.{letters}": "<ACCESS_KEY>",
        f"a {pem_block}\nab==\n-----END RSA PRIVATE KEY----- b": "a <PRIVATE_KEY> b",
        f"{pem_block}\ncut short": "<PRIVATE_KEY>\ncut short",
        pem_block + f"\n{letters}" * 20_000: "<PRIVATE_KEY>",
    }
    clean = [
        "ghp_" + "x" * 36,
        "it opens with -----BEGIN PRIVATE KEY----- and so on",
        "ASIA",
    ]
    masked = [
        row.text
        for row in collect_sorted(pii.redact(make_documents(spark, [*cases, *clean])))
    ]
    assert masked == [*cases.values(), *clean]


def test_passwords_are_masked_in_config_and_urls(spark):
    # These passwords are fake.
    cases = {
        "Password: madeup1 and": "Password: <PASSWORD> and",
        '{"db_passwd": "mädeup!2"}': '{"db_passwd": "<PASSWORD>"}',
        "DB_PASSWORD = 'madeup3'": "DB_PASSWORD = '<PASSWORD>'",
        "?password=123456&next=1": "?password=<PASSWORD>&next=1",
        "db://ann:madeup@localhost:1/x": "db://<URL_LOGIN>@localhost:1/x",
        "db://:madeup@example.org/x": "db://<URL_LOGIN>/x",
    }
    clean = [
        "Password: required",
        "password = sha256(entered)",
        "PASSWORD=${SECRET_1}",
        "last changed password: 2020-01-01",
        "db://ann:${SECRET}@localhost",
        "http://localhost:8080/@ann",
        "://" + "a:" * 100_000 + " @",
    ]
    masked = [
        row.text
        for row in collect_sorted(pii.redact(make_documents(spark, [*cases, *clean])))
    ]
    assert masked == [*cases.values(), *clean]


def test_context_increases_or_decreases_score(spark):
    docs = make_documents(spark, ["host 10.0.0.1", "see 10.0.0.1", "version 10.0.0.1"])
    assert [row.spans[0].score for row in collect_sorted(pii.find_spans(docs))] == [
        1.0,
        0.7,
        0.5,
    ]


def test_negative_context_alone_suppresses_masking_of_numbers_but_not_emails(spark):
    clean = [
        "section 3.2.1.4 of the act",
        "isbn 4111111111111111",
        "balance +1 202 555 0143",
    ]
    cases = {
        "server release 3.2.1.4": "server release <IP>",
        "noreply a@b.cd": "noreply <EMAIL>",
    }
    masked = [
        row.text
        for row in collect_sorted(pii.redact(make_documents(spark, [*clean, *cases])))
    ]
    assert masked == [*clean, *cases.values()]


def test_texts_with_long_runs_or_many_spans_are_fully_scanned(spark):
    runs = ["7" * 300_000, "1 " * 150_000, "a" * 300_000, "1." * 3 + "9" * 300_000]
    texts = [f"{run}, x@y.zz" for run in runs] + [
        "a@b" + ".c" * 100_000,
        "é x@y.zz " * 20_000,
    ]
    spans = collect_pii_matches(spark, texts)
    assert spans[:4] == [[("email", "x@y.zz")]] * 4
    assert spans[4:] == [[("email", texts[4])], [("email", "x@y.zz")] * 20_000]


def test_redaction_merges_overlapping_spans_and_preserves_clean_text(spark):
    texts = [
        "😀 a@b.cd,é 10.0.0.1",
        "to 10.0.0.1@b.cd now",
        "+1 202 10.0.0.111 x",
        *EDGE_CASE_TEXTS,
    ]
    masked = [
        row.text for row in collect_sorted(pii.redact(make_documents(spark, texts)))
    ]
    assert masked == [
        "😀 <EMAIL>,é <IP>",
        "to <EMAIL> now",
        "<PHONE> x",
        *EDGE_CASE_TEXTS,
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_pii_matches(spark, []) == []


def test_job_matches_reference_on_sample_data_without_python_udfs_or_shuffle(
    spark, small
):
    result = jobs.personal_data(spark, small)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    for row, input_row in zip(collect_sorted(result), load_rows(small), strict=True):
        spans = reference_spans(input_row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
