"""Format-preserving PII pseudonymisation using only Spark SQL functions.

Candidates are matched by regex and then validated. Each valid value is parsed into mixed-radix
digits, such that every digit combination is also a valid value of that format. A keyed Feistel
network permutes the combinations, and the result is rendered in the original format. Equal values
therefore get the same pseudonym across documents without a lookup table or shuffle, distinct
values never collide, and anyone with the key can reverse the mapping.

Pseudonyms are linkable by design, so the data is not anonymous. The network is not a certified
cipher, and the key is part of the query plan, so treat plans and event logs as secrets too.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from staylift.functions.sql import array_of, literal

_FEISTEL_ROUNDS = 10

# A numeric match must not start or end inside a word or a longer dotted or dashed number.
_LEFT_BOUNDARY = r"(?<!\w)(?<!\d[.-])"
_RIGHT_BOUNDARY = r"(?:(?!\w|[.-]\d)|(?=T\d\d:))"

# Number prefixes of the major card networks.
_CARD_NETWORK_PATTERN = "^(?:2[2-7]|[3-6])"

# More four-digit groups than fit in one card. Must not end on the first group of a 4-6-5 card.
_DIGIT_GROUPS_PATTERN = r"\d{4}(?:[ -]\d{4}){4,}(?![ -]\d{6}[ -]\d)"

# Countries whose IBANs end in a full four-character group, keyed by group count. The count is
# the only way to separate such an IBAN from a word or number that follows it.
_IBAN_COUNTRIES_BY_GROUP_COUNT = {
    4: "BE",
    5: "AT|BA|EE|KZ|LT|LU|MN|XK",
    6: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    7: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    8: "LC",
}

# In the SQL expressions below, `value` is the matched text, `plain` is that text with non-digits
# removed, and `changed` is the array of permuted digits.
_DECIMAL_DIGITS_SQL = (
    "transform(split({}, ''), d -> struct(int(d) AS digit, 10 AS radix))"
)
_PERMUTED_DIGITS_SQL = "array_join(changed, '')"


@dataclass(frozen=True)
class _PiiFormat:
    """One format of a PII `kind`: its regex and the SQL to validate, parse and render a value."""

    kind: str
    pattern: str
    valid: str
    read: str
    write: str


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds `name` to `value` in `body`, evaluating `value` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _interleave(first: str, second: str) -> str:
    return f"array_join(zip_with({first}, {second}, (a, b) -> concat_ws('', a, b)), '')"


def _replace_digits(digits: str) -> str:
    """Build SQL that replaces the digits in `value`, preserving all other characters."""
    return _interleave("split(value, '[0-9]')", f"split({digits}, '')")


def _mixed_radix_digits(*digits: tuple[str, int]) -> str:
    return array_of(
        f"struct(int({digit}) AS digit, {radix} AS radix)" for digit, radix in digits
    )


def _luhn_remainder(digits: str) -> str:
    weight_fn = "(d, i) -> if(i % 2 = 0, int(d), int(d) * 2 - if(d > '4', 9, 0))"
    terms = f"transform(split(reverse({digits}), ''), {weight_fn})"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10"


def _split_card_numbers(digit_groups: str) -> str:
    """Build SQL that splits a `_DIGIT_GROUPS_PATTERN` match at card boundaries, left to right."""
    card_digits = "translate(array_join(slice(groups, place + 1, 4), ''), ' -', '')"
    is_card_start = f"(place = 0 OR g RLIKE {literal(_CARD_NETWORK_PATTERN)}) AND {_luhn_remainder(card_digits)} = 0"
    # One marker per group: first `c` for a possible card start, then `+` where a card continues.
    start_markers = f"array_join(transform(groups, (g, place) -> if({is_card_start}, 'c', '.')), '')"
    markers = f"split(regexp_replace({start_markers}, 'c...', '+++.'), '')"
    delimit_fn = "(g, s) -> if(s = '+', g, left(g, 4) || '|' || substr(g, 5) || '|')"
    segments = (
        f"split(array_join(zip_with(groups, {markers}, {delimit_fn}), ''), '[|]')"
    )
    return _let(
        "groups", f"regexp_extract_all({digit_groups}, '[0-9]+.?', 0)", segments
    )


def _card_format() -> _PiiFormat:
    """Build the payment card format, keeping the network digit and recomputing the Luhn digit."""
    check_digit = f"pmod(-({_luhn_remainder('concat(body, 0)')}), 10)"
    return _PiiFormat(
        "card",
        r"[1-9]\d{3}(?:[ -]?\d{4}){3}|[2-6]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
        f"{_luhn_remainder('plain')} = 0",
        _DECIMAL_DIGITS_SQL.format("substr(plain, 2, length(plain) - 2)"),
        _replace_digits(
            _let(
                "body",
                f"left(plain, 1) || {_PERMUTED_DIGITS_SQL}",
                f"body || {check_digit}",
            )
        ),
    )


def _iban_format() -> _PiiFormat:
    """Build the IBAN format, keeping letters and recomputing the mod-97 check digits."""

    def check_digits_expr(account: str) -> str:
        chars = f"split(replace(substr({account}, 5), ' ') || left({account}, 2) || '00', '')"
        merge_fn = (
            "(rest, s) -> (rest * if(s > '9', 100, 10) + int(conv(s, 36, 10))) % 97"
        )
        return f"lpad(98 - aggregate({chars}, 0, {merge_fn}), 2, '0')"

    with_check_digits = (
        f"overlay(account PLACING {check_digits_expr('account')} FROM 3)"
    )
    country_patterns = (
        rf"(?:{codes})\d\d(?: [A-Z\d]{{4}}){{{n - 1}}}"
        for n, codes in _IBAN_COUNTRIES_BY_GROUP_COUNT.items()
    )
    generic_pattern = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7} (?=[A-Z]{0,3}\d)[A-Z\d]{1,4})"
    return _PiiFormat(
        "iban",
        "|".join([*country_patterns, generic_pattern]),
        f"substr(value, 3, 2) = {check_digits_expr('value')} AND length(plain) > 2",
        _DECIMAL_DIGITS_SQL.format("substr(plain, 3)"),
        _let(
            "account",
            _replace_digits(f"'00' || {_PERMUTED_DIGITS_SQL}"),
            with_check_digits,
        ),
    )


def _ssn_format() -> _PiiFormat:
    """Build the SSN format: area 001 to 899 except 666, with a nonzero group and serial."""
    area, group, serial = (f"int(split_part(value, '-', {part}))" for part in (1, 2, 3))
    new_area = "changed[0] + if(changed[0] < 665, 1, 2)"
    return _PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        f"{area} BETWEEN 1 AND 899 AND {area} != 666 AND {group} > 0 AND {serial} > 0",
        _mixed_radix_digits(
            (f"{area} - if({area} < 666, 1, 2)", 898),
            (f"{group} - 1", 99),
            (f"{serial} - 1", 9999),
        ),
        f"format_string('%03d-%02d-%04d', {new_area}, changed[1] + 1, changed[2] + 1)",
    )


def _ipv4_format() -> _PiiFormat:
    """Build the IPv4 format, preserving the number of digits in each octet."""
    octets = "split(value, '[.]')"
    min_value, radix = (
        f"array({by_length})[length(p) - 1]"
        for by_length in ("0, 10, 100", "10, 90, 156")
    )
    return _PiiFormat(
        "ip_address",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        f"forall({octets}, p -> int(p) BETWEEN {min_value} AND 255)",
        f"transform({octets}, p -> struct(int(p) - {min_value} AS digit, {radix} AS radix))",
        f"array_join(zip_with({octets}, changed, (p, digit) -> digit + {min_value}), '.')",
    )


def _ipv6_format() -> _PiiFormat:
    """Build the global IPv6 format, keeping the first digit, digit/letter positions and case."""
    group = r"(?::\p{XDigit}{1,4})"
    read_expr, write_expr = _alphabet_codec_exprs(
        "substr(value, 2)", [string.digits, "abcdef", "ABCDEF"]
    )
    return _PiiFormat(
        "ip_address",
        rf"[23]\p{{XDigit}}{{3}}(?:{group}{{7}}|{group}{{0,5}}:{group}{{1,6}})",
        "size(split(value, ':')) <= 8",
        read_expr,
        f"left(value, 1) || {write_expr}",
    )


def _phone_format(pattern: str, prefix_length: str) -> _PiiFormat:
    """Build a format for phone numbers of up to 15 digits, preserving the dialling prefix."""
    return _PiiFormat(
        "phone",
        pattern,
        "length(plain) BETWEEN 8 AND 15",
        _DECIMAL_DIGITS_SQL.format(f"substr(plain, {prefix_length} + 1)"),
        _replace_digits(f"left(plain, {prefix_length}) || {_PERMUTED_DIGITS_SQL}"),
    )


def _date_format(pattern: str, datetime_format: str) -> _PiiFormat:
    """Build a format for dates from 1900 to 2099, a range of exactly 17 * 4297 days."""
    epoch = "DATE '1900-01-01'"
    day_offset = f"datediff(try_to_date(value, '{datetime_format}'), {epoch})"
    return _PiiFormat(
        "date",
        pattern,
        f"{day_offset} IS NOT NULL",
        _mixed_radix_digits(
            (f"{day_offset} DIV 4297", 17), (f"{day_offset} % 4297", 4297)
        ),
        f"date_format(date_add({epoch}, changed[0] * 4297 + changed[1]), '{datetime_format}')",
    )


def _day_first_date_format() -> _PiiFormat:
    """Build the format for dd/MM/yyyy dates that cannot be parsed as MM/dd/yyyy.

    These dates are permuted among themselves. Apart from leap days, every year has the same set.
    """
    year_dates = (date(1900, 1, 1) + timedelta(offset) for offset in range(365))
    prefixes = [f"{day:%d/%m/}" for day in year_dates if day.day > 12]
    prefix_array = f"split({literal(' '.join(prefixes))}, ' ')"
    day_index = f"array_position({prefix_array}, left(value, 6)) - 1"
    return _PiiFormat(
        "date",
        rf"(?:1[3-9]|[23]\d)/\d\d/{_YEAR}",
        f"{day_index} >= 0",
        _mixed_radix_digits(
            (day_index, len(prefixes)), ("int(right(value, 4)) - 1900", 200)
        ),
        f"get({prefix_array}, changed[0]) || (changed[1] + 1900)",
    )


def _day_first_leap_day_format() -> _PiiFormat:
    """Build the dd/MM/yyyy format for the 7 * 7 leap days from 1904 to 2096."""
    leap_index = "(int(right(value, 4)) - 1904) DIV 4"
    return _PiiFormat(
        "date",
        f"29/02/{_YEAR}",
        "try_to_date(value, 'dd/MM/yyyy') IS NOT NULL",
        _mixed_radix_digits((f"{leap_index} DIV 7", 7), (f"{leap_index} % 7", 7)),
        "'29/02/' || (1904 + 4 * (7 * changed[0] + changed[1]))",
    )


def _alphabet_codec_exprs(text: str, alphabets: Sequence[str]) -> tuple[str, str]:
    """Build SQL to encode each character as an index into its alphabet, and to decode it again.

    Characters outside all `alphabets` are left unchanged.
    """
    chars = f"split({text}, '')"
    alphabet_array = array_of(map(literal, alphabets))
    alphabet = (
        f"coalesce(get(filter({alphabet_array}, signs -> contains(signs, s)), 0), s)"
    )
    digit = _let(
        "own", alphabet, "struct(instr(own, s) - 1 AS digit, length(own) AS radix)"
    )
    decoded_chars = (
        f"zip_with({chars}, changed, (s, digit) -> substr({alphabet}, digit + 1, 1))"
    )
    return f"transform({chars}, s -> {digit})", f"array_join({decoded_chars}, '')"


def _email_format() -> _PiiFormat:
    """Build the email format, replacing local-part digits and Latin, Greek and Cyrillic letters."""
    lowercase_alphabets = [string.ascii_lowercase] + [
        "".join(
            char
            for char in map(chr, range(ord(first), ord(last) + 1))
            if char not in "÷ς"
        )
        for first, last in ("àþ", "αω", "ая")
    ]
    alphabets = [
        string.digits,
        *lowercase_alphabets,
        *map(str.upper, lowercase_alphabets),
    ]
    read_expr, write_expr = _alphabet_codec_exprs(
        "substring_index(value, '@', 1)", alphabets
    )
    return _PiiFormat(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,63}+",
        "true",
        read_expr,
        f"{write_expr} || '@' || substring_index(value, '@', -1)",
    )


_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

_FORMATS = (
    _email_format(),
    _iban_format(),
    _card_format(),
    _ssn_format(),
    _ipv4_format(),
    _ipv6_format(),
    _date_format(rf"{_YEAR}-\d\d-\d\d", "yyyy-MM-dd"),
    _date_format(rf"{_YEAR}/\d\d/\d\d", "yyyy/MM/dd"),
    _date_format(rf"\d\d\.\d\d\.{_YEAR}", "dd.MM.yyyy"),
    _date_format(rf"\d\d-\d\d-{_YEAR}", "dd-MM-yyyy"),
    _day_first_leap_day_format(),
    _day_first_date_format(),
    _date_format(rf"\d\d/\d\d/{_YEAR}", "MM/dd/yyyy"),
    _date_format(rf"[1-9]\d? {_MONTH} {_YEAR}", "d MMMM yyyy"),
    _date_format(rf"{_MONTH} [1-9]\d?, {_YEAR}", "MMMM d, yyyy"),
    _phone_format(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        "length(plain) - 10",
    ),
    _phone_format(r"\+[2-9](?:[ .()-]{0,2}\d){7,14}", "2"),
)

PII_KINDS = tuple(dict.fromkeys(fmt.kind for fmt in _FORMATS))


def pseudonymise(
    documents: DataFrame,
    key: str,
    kinds: Collection[str] = PII_KINDS,
    found_as: str | None = None,
) -> DataFrame:
    """Replace PII of the given `kinds` throughout `text` with pseudonyms derived from `key`.

    Other columns pass through. If set, `found_as` names a column to add or overwrite with the kind
    of each replaced value. Candidates that fail validation are left unchanged. When candidates
    overlap, the leftmost is used, although a card is detected anywhere in a longer run of
    four-digit groups. Null and empty texts are preserved, and rows are processed independently.
    Values keep their length, except for dates with month names. Slash-separated dates are parsed
    month-first where possible; the rest are linkable only to the same date in the same format.
    """
    replaced = documents.withColumn(
        "text", expr(_replace_pii_expr(key, kinds, backwards=False))
    )
    extra_columns = {found_as: col("text.kinds")} if found_as else {}
    return replaced.withColumns({"text": col("text.text"), **extra_columns})


def depseudonymise(
    documents: DataFrame, key: str, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Reverse `pseudonymise`, given the same key and kinds.

    A card directly preceded by other four-digit groups may not round-trip. Each of up to three
    such groups has a 10% chance of starting a valid card number that overlaps the pseudonym, in
    which case that number is matched instead.
    """
    return documents.withColumn(
        "text", expr(_replace_pii_expr(key, kinds, backwards=True))["text"]
    )


def _replace_pii_expr(key: str, kinds: Collection[str], backwards: bool) -> str:
    """Build SQL for a struct of the rewritten `text` and the `kinds` of the replaced values."""
    if not key or not kinds or set(kinds) - set(PII_KINDS):
        raise ValueError(f"Need a key and some of the kinds {', '.join(PII_KINDS)}.")
    formats = [fmt for fmt in _FORMATS if fmt.kind in kinds]
    pattern = literal(_build_candidate_pattern(formats))
    needs_split = f"candidate RLIKE {literal(f'^{_DIGIT_GROUPS_PATTERN}$')}"
    values = f"if({needs_split}, {_split_card_numbers('candidate')}, array(candidate))"
    replacement = _let(
        "pieces",
        f"transform({values}, value -> {_pseudonym_expr(formats, key, backwards)})",
        "struct(array_join(pieces.text, '') AS text, array_compact(pieces.kind) AS kinds)",
    )
    replacements = (
        f"transform(regexp_extract_all(text, {pattern}, 0), candidate -> {replacement})"
    )
    text = _interleave(f"split(text, {pattern})", "found.text")
    replaced = _let(
        "found", replacements, f"struct({text} AS text, flatten(found.kinds) AS kinds)"
    )
    unchanged = "struct(text, cast(array() AS array<string>) AS kinds)"
    return f"if(text RLIKE '[0-9@]', {replaced}, {unchanged})"


def _build_candidate_pattern(formats: Sequence[_PiiFormat]) -> str:
    alternatives = [
        rf"(?<![\p{{L}}\d]){fmt.pattern}" for fmt in formats if fmt.kind == "email"
    ]
    group_patterns = [_DIGIT_GROUPS_PATTERN for fmt in formats if fmt.kind == "card"]
    if numeric_pattern := "|".join(
        group_patterns + [fmt.pattern for fmt in formats if fmt.kind != "email"]
    ):
        # The leading lookahead rejects most positions without trying every format.
        alternatives.append(
            rf"(?=[\d+(A-Z]){_LEFT_BOUNDARY}(?:{numeric_pattern}){_RIGHT_BOUNDARY}"
        )
    return "|".join(alternatives)


def _pseudonym_expr(formats: Sequence[_PiiFormat], key: str, backwards: bool) -> str:
    """Build SQL for a candidate's new `text` and `kind`, or the original and null if invalid."""

    def build_format_case(get_expr: Callable[[_PiiFormat], str]) -> str:
        cases = (
            f"WHEN {index} THEN {get_expr(fmt)}" for index, fmt in enumerate(formats)
        )
        return f"CASE format {' '.join(cases)} END"

    anchored_patterns = (literal(f"^(?:{fmt.pattern})$") for fmt in formats)
    match_cases = " ".join(
        f"WHEN value RLIKE {pattern} THEN {n}"
        for n, pattern in enumerate(anchored_patterns)
    )
    kind = build_format_case(lambda fmt: literal(fmt.kind))
    permuted = _let(
        "digits",
        build_format_case(lambda fmt: fmt.read),
        _feistel(key, kind, backwards),
    )
    text = _let("changed", permuted, build_format_case(lambda fmt: fmt.write))
    result = (
        f"if({build_format_case(lambda fmt: fmt.valid)}, struct({text} AS text, {kind} AS kind),"
        " struct(value AS text, string(NULL) AS kind))"
    )
    return _let(
        "format",
        f"CASE {match_cases} END",
        _let("plain", "regexp_replace(value, '[^0-9]', '')", result),
    )


def _feistel(key: str, tweak: str, backwards: bool) -> str:
    """Build SQL for a Feistel network over `digits`, with even and odd positions as its halves.

    Each round adds a keyed hash of one half to the other, element-wise and modulo each radix.
    """
    secret = literal(hashlib.sha256(key.encode()).hexdigest())
    round_bounds, sign = (
        (f"{_FEISTEL_ROUNDS - 1}, 0", "-")
        if backwards
        else (f"0, {_FEISTEL_ROUNDS - 1}", "+")
    )
    fixed_half = "array_join(filter(state, (digit, i) -> i % 2 != step % 2), ',')"
    message = f"concat_ws(':', {secret}, {tweak}, array_join(digits.radix, ','), step, {fixed_half})"
    updated_digit = (
        f"int(pmod(digit {sign} shiftright(xxhash64(pad, i), 2), digits[i].radix))"
    )
    round_expr = _let(
        "pad",
        f"sha2({message}, 256)",
        f"transform(state, (digit, i) -> if(i % 2 = step % 2, {updated_digit}, digit))",
    )
    return f"aggregate(sequence({round_bounds}), digits.digit, (state, step) -> {round_expr})"
