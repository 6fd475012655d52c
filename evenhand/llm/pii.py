"""Finding and masking personal data, with built-in functions only and without a shuffle.

A regular expression proposes spans, a validator such as Luhn's or the mod-97 check confirms them,
and the words nearby raise or lower their score. Shapes that are often something else, such as nine
digits, start below the threshold and so are reported only beside a supporting word.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.llm.expressions import quoted_col, let, prefix_scan, text_or_empty

# Context is read this many bytes to either side of a span, and moves its score by these amounts.
CONTEXT_BYTES = 48
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

# The countries whose international bank account numbers have each length (ISO 13616).
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

# What follows the country of an account number. A known length ends it before any next word.
IBAN_REST = "|".join(
    f"(?<={countries.replace(' ', '|')})(?: ?[A-Z0-9]){{{length - 2}}}"
    for length, countries in IBAN_COUNTRIES.items()
)

# Card numbers as they are printed: an issuer's first digits, and groups of 4-4-4-4 or 4-6-5.
FORMATTED_CARD = r"(?:(?=2[2-7]|[3-6])[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})"

# The names under which settings, forms and addresses carry a password.
PASSWORD_NAME = "(?:[Pp]ass(?:word|wort|wd|phrase)|PASS(?:WORD|WORT|WD|PHRASE))"

# What a template writes in place of a password starts with one of these.
PLACEHOLDER = r"[$%*<{\[]"


@dataclass(frozen=True)
class Recognizer:
    """How to find one kind of personal data.

    Attributes:
        pattern: A Java regular expression that never matches the empty text.
        confirm: Whether a match is valid. A match that fails is dropped and not tried shorter.
        score: The score of a confirmed match before its context is weighed.
        supports, doubts: Lower-case words that make the match more or less likely.
        triggers: Plain strings, one of which every match needs. A text with none is skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supports: str = ""
    doubts: str = ""
    triggers: tuple[str, ...] = tuple("0123456789")


def passes_luhn(value: Column) -> Column:
    """Whether a number has 13 to 19 digits and a right Luhn check digit."""

    def term(digit: Column, place: Column) -> Column:
        return F.when((place % 2 == 0) | (digit == 9), digit).otherwise(digit * 2 % 9)

    total = _array_sum(F.transform(F.reverse(_digits(value)), term))
    return _digit_count(value).between(13, 19) & (total % 10 == 0)


def passes_mod_97(value: Column) -> Column:
    """Whether an international bank account number has right check digits (ISO 7064)."""

    def shift_in(remainder: Column, symbol: Column) -> Column:
        number = F.conv(symbol, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
    symbols = F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0)
    return F.size(symbols).between(15, 34) & (
        F.aggregate(symbols, F.lit(0), shift_in) == 1
    )


def passes_routing_check(value: Column) -> Column:
    """Whether a US bank routing number sums to a multiple of ten under the weights 3, 7, 1."""
    weighted = F.transform(
        _digits(value), lambda digit, place: digit * F.lit([3, 7, 1])[place % 3]
    )
    return _array_sum(weighted) % 10 == 0


def _has_valid_octets(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)


def _has_ipv6_groups(value: Column) -> Column:
    groups = F.regexp_count(value, F.lit("[0-9A-Fa-f]+"))
    gaps = F.regexp_count(value, F.lit(":(?=:)"))
    return ((gaps == 0) & (groups == 8)) | ((gaps == 1) & groups.between(3, 7))


def _looks_random(value: Column) -> Column:
    return (
        (_digit_count(value) >= 2)
        & value.rlike("[A-Za-z]")
        & (_distinct_char_count(value) >= 10)
    )


def _looks_like_password(value: Column) -> Column:
    """A word of prose has no digit, and code that fetches a password has brackets."""
    return (_digit_count(value) > 0) & ~value.rlike(rf"^{PLACEHOLDER}|[(\[]")


def _distinct_char_count(value: Column) -> Column:
    return F.size(F.array_distinct(F.split(value, "")))


def _digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<int>")


def _digit_count(value: Column) -> Column:
    return F.regexp_count(value, F.lit("[0-9]"))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, number: total + number)


# Possessive repeats and look-behinds change no match. They keep a long run of letters or digits
# from overflowing the stack or being scanned once from each of its characters.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=lambda value: F.lit(True),
        score=0.85,
        supports="email mail contact write correo courriel",
        doubts="noreply placeholder",
        triggers=("@",),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        confirm=_has_valid_octets,
        score=0.7,
        supports="ip address host server client",
        doubts="version release build section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        confirm=passes_luhn,
        score=0.75,
        supports="card credit debit visa mastercard amex carte tarjeta karte",
        doubts="isbn imei order tracking serial",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=lambda value: _digit_count(value).between(9, 15),
        score=0.7,
        supports="phone tel telephone telefon mobile cell call fax",
        doubts="total balance offset",
        triggers=("+",),
    ),
    # Beside other digits, such as a date, the two patterns above take in too much and fail.
    Recognizer(
        "embedded_card",
        rf"(?<![0-9])(?:{FORMATTED_CARD}(?=[ -][0-9])|(?<=[0-9][ -]){FORMATTED_CARD}(?![0-9]))",
        confirm=passes_luhn,
        score=0.55,
        supports="card credit debit visa mastercard amex carte tarjeta karte",
        doubts="isbn imei order tracking serial",
    ),
    Recognizer(
        "embedded_phone",
        r"\+(?=(?:[ ().-]*+[0-9]){16})[1-9](?:[ ().-]{0,2}[0-9]){8,14}(?=\.? )",
        confirm=lambda value: ~value.rlike(r"^\+[0-9]+\.[0-9]+( |$)"),
        score=0.55,
        supports="phone tel telephone telefon mobile cell call fax",
        doubts="total balance offset",
        triggers=("+",),
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}(?=[0-9]{2})"
        rf"(?:{IBAN_REST}|[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?)\b",
        confirm=passes_mod_97,
        score=0.8,
        supports="iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        confirm=_has_ipv6_groups,
        score=0.6,
        supports="ip address host server client",
        doubts="fingerprint checksum",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
        score=0.4,
        supports="ssn social taxpayer",
        doubts="part order serial",
    ),
    Recognizer(
        "routing_number",
        r"(?<![\w.-])[0-9]{9}(?![\w-])",
        confirm=passes_routing_check,
        score=0.3,
        supports="routing aba",
        doubts="order tracking serial",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+.-]|[0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        confirm=lambda value: value.rlike(r"^\(?[2-9]"),
        score=0.3,
        supports="phone tel telephone mobile cell call fax",
        doubts="part order serial",
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        confirm=_looks_random,
        score=0.3,
        supports="token secret password passwd key apikey bearer credential",
        doubts="commit checksum digest public",
    ),
    Recognizer(
        "password",
        rf"""(?<={PASSWORD_NAME}["']? ?[:=] ?["']?)[^\s"',;&]{{6,}}+""",
        confirm=_looks_like_password,
        score=0.6,
        supports="user username login account",
        doubts="changed expires length policy",
        triggers=("pass", "Pass", "PASS"),
    ),
    Recognizer(
        "url_login",
        r"(?<=://)[^\s/?#@:]*+:[^\s/?#@]++(?=@)",
        confirm=lambda value: ~value.rlike(f":{PLACEHOLDER}"),
        score=0.8,
        doubts="placeholder",
        triggers=("@",),
    ),
    # The prefixes by which widely used services mark their keys, and JSON web tokens.
    Recognizer(
        "access_key",
        r"(?<![\w-])(?:A[KS]IA[A-Z0-9]{16}\b|eyJ[\w-]++\.eyJ[\w-]++\.[\w-]++"
        r"|(?:AIza|gh[oprsu]_|github_pat_|glpat-|[rs]k_live_|xox[abprs]-)[\w-]{20,}+)",
        confirm=lambda value: _distinct_char_count(value) >= 10,
        score=0.8,
        supports="token secret key apikey bearer credential",
        triggers=("AKIA", "ASIA", "AIza", "eyJ", "_", "glpat-", "xox"),
    ),
    # A block that was cut off before its closing line ends with its last line of Base64.
    Recognizer(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s*+(?:Proc-Type|DEK-Info): \S++)*+"
        r"(?:[\sA-Za-z0-9+/=\\]*+-----END [A-Z ]{1,40}-----|(?:\s*+[A-Za-z0-9+/=\\]{16,}+)++)",
        confirm=lambda value: value.rlike("[A-Za-z0-9+/]{16}"),
        score=0.95,
        triggers=("-----BEGIN",),
    ),
)


def find_spans(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Adds ``spans``: an array of ``(kind, start, end, byte_start, byte_end, score)``.

    Offsets count code points, or bytes of UTF-8, from 0 with the end exclusive. Spans come in the
    order of ``recognizers`` and then of the text. Those of one kind never overlap; those of
    different kinds may. No context takes a confirmed email, IPv4 address, card or international
    phone number below the default threshold.

    Each row is judged alone and whole, so repeated rows stay and an empty table stays empty. A null
    or empty text has no spans. Other columns pass through, but one called ``spans`` is replaced.
    """
    return docs.withColumn(
        "spans", _detect_spans(text_or_empty(text_col), recognizers, min_score)
    )


def redact(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    min_doubted_score: float = 0.6,
) -> DataFrame:
    """Replaces each span of :func:`find_spans` by a tag such as ``<EMAIL>``.

    Masking destroys text, so a span whose context speaks only against it must reach
    ``min_doubted_score``. "Section 3.2.1.4" then stays, but not "server release 3.2.1.4".

    Overlapping spans become one tag, named after the one that starts first, or is longer on a tie.
    A null text stays null, and all rows and other columns stay as they are.
    """
    text = quoted_col(text_col)
    lowest = {
        known.kind: known.score for known in sorted(recognizers, key=lambda r: -r.score)
    }
    unweighed = F.map_from_arrays(F.lit(list(lowest)), F.lit(list(lowest.values())))
    convincing = F.filter(
        _detect_spans(text_or_empty(text_col), recognizers, min_score),
        lambda span: span.score
        >= F.least(unweighed[span.kind], F.lit(min_doubted_score)),
    )
    spans = F.array_sort(
        convincing,
        lambda a, b: F.when(a.start == b.start, b.end - a.end).otherwise(
            a.start - b.start
        ),
    )
    masked = let(
        spans,
        lambda found: F.when(F.size(found) > 0, _mask_spans(text, found)).otherwise(
            text
        ),
    )
    return docs.withColumn(text_col, masked)


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    """Recognizers become data here, so that the steps after matching stand in the plan once."""

    def spans_of(proposal: Column, layout: Column) -> Column:
        return F.transform(
            proposal.matches,
            lambda value, i: F.when(
                proposal.valid[i], _scored_span(proposal, layout, value, i)
            ),
        )

    proposals = F.array(
        *(_candidate_matches(text, recognizer) for recognizer in recognizers)
    )
    by_kind = F.transform(
        F.filter(proposals, lambda proposal: F.array_contains(proposal.valid, True)),
        lambda proposal: let(
            _match_offsets(text, proposal), lambda layout: spans_of(proposal, layout)
        ),
    )
    triggered = _contains_any(
        text, {part for known in recognizers for part in known.triggers}
    )
    spans = F.filter(F.flatten(by_kind), lambda span: span.score >= min_score)
    return F.when(triggered, spans).otherwise(F.array())


def _contains_any(text: Column, parts: Collection[str]) -> Column:
    """Single characters are sought in one scan, and longer parts without a regular expression."""
    characters = "".join(
        sorted(f"\\x{{{ord(part):x}}}" for part in parts if len(part) == 1)
    )
    tests = [text.rlike(f"[{characters}]")] if characters else []
    tests += [text.contains(part) for part in sorted(parts) if len(part) != 1]
    return reduce(operator.or_, tests)


def _candidate_matches(text: Column, recognizer: Recognizer) -> Column:
    found = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return let(
        F.when(_contains_any(text, recognizer.triggers), found).otherwise(F.array()),
        lambda matches: F.struct(
            matches.alias("matches"),
            F.transform(matches, lambda value: recognizer.confirm(value)).alias(
                "valid"
            ),
            F.lit(recognizer.kind).alias("kind"),
            F.lit(recognizer.pattern).alias("pattern"),
            F.lit(recognizer.score).alias("score"),
            F.lit(recognizer.supports.split()).cast("array<string>").alias("supports"),
            F.lit(recognizer.doubts.split()).cast("array<string>").alias("doubts"),
        ),
    )


def _match_offsets(text: Column, proposal: Column) -> Column:
    """Where each match ends: the running length of the matches and of the gaps before them.

    The text's bytes come along, since a slice of them costs nothing however far into it it lies.
    """

    def ends(gaps: Column, length: Callable[[Column], Column]) -> Column:
        strides = F.transform(
            proposal.matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return prefix_scan(strides, operator.add)

    return let(
        F.split(text, proposal.pattern),
        lambda gaps: F.struct(
            ends(gaps, F.length).alias("ends"),
            ends(gaps, F.octet_length).alias("byte_ends"),
            text.cast("binary").alias("bytes"),
        ),
    )


def _scored_span(proposal: Column, layout: Column, value: Column, i: Column) -> Column:
    end = layout.ends[i]
    byte_end = layout.byte_ends[i]
    byte_start = byte_end - F.octet_length(value)
    before = _slice_bytes(
        layout.bytes, F.greatest(byte_start - CONTEXT_BYTES, F.lit(0)), byte_start
    )
    after = _slice_bytes(layout.bytes, byte_end, byte_end + CONTEXT_BYTES)
    context = F.lower(F.make_valid_utf8(F.concat_ws(" ", before, after)))
    score = let(
        F.split(context, r"\P{L}+"),
        lambda nearby: proposal.score
        + F.when(F.arrays_overlap(nearby, proposal.supports), CONTEXT_BOOST).otherwise(
            0.0
        )
        - F.when(F.arrays_overlap(nearby, proposal.doubts), CONTEXT_PENALTY).otherwise(
            0.0
        ),
    )
    return F.struct(
        proposal.kind.alias("kind"),
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        byte_start.alias("byte_start"),
        byte_end.alias("byte_end"),
        F.round(F.least(score, F.lit(1.0)), 6).alias("score"),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Tags spans that are sorted by start. ``reach`` is the farthest end up to each of them."""

    def rewrite(data: Column, reach: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            done = F.coalesce(F.get(reach, i - 1), F.lit(0))
            tag = F.concat(F.lit("<"), F.upper(span.kind), F.lit(">"))
            gap = _slice_bytes(data, done, span.byte_start)
            return F.when(span.byte_start >= done, F.concat(gap, tag))

        rest = _slice_bytes(data, F.element_at(reach, -1), F.length(data))
        return F.concat_ws("", F.transform(spans, piece), rest)

    reaches = prefix_scan(spans.byte_end, F.greatest)
    return let(
        text.cast("binary"),
        lambda data: let(reaches, lambda reach: rewrite(data, reach)),
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substr(data, start + 1, end - start).cast("string")
