"""Format-preserving PII pseudonymization using only built-in Spark SQL functions.

A regex finds each candidate value, and validation (Luhn checksum, calendar, address and number
ranges) filters out false positives. A valid value is ranked among all valid values of its format,
the rank is permuted under the key, and the value at the new rank is written in the original format.
Pseudonyms are therefore valid values themselves, deterministic across documents and runs, and
collision-free. No mapping table or shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    date_format,
    datediff,
    element_at,
    forall,
    format_string,
    left,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from gridlapse.llm.columns import let, total, with_struct_fields
from gridlapse.llm.feistel import FeistelCipher, integer_divide

# The years 1900 to 2099 contain exactly 17 x 4,297 days.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in `text` with pseudonyms, and list each `kind` and new `value` in `pii`.

    Covers card, phone and US social security numbers, IPv4 addresses, dates from 1900 to 2099,
    the local part of email addresses, passwords and access keys. Values that fail validation and
    all other characters are unchanged, so text length is preserved. As with any permutation, a
    value may occasionally map to itself. Anyone with access to `key` or the query plan can
    `restore` the original values.

    Rows are processed in full and independently, so duplicates are preserved and other columns may
    be null. Null or empty text is returned unchanged with an empty `pii`. An existing `pii` column
    is overwritten, and empty input produces empty output.
    """
    return _replace_pii(documents, FeistelCipher(key))


def restore(documents: DataFrame, key: str) -> DataFrame:
    """Reverse `pseudonymize` using the same key, and list the original values in `pii`."""
    return _replace_pii(documents, FeistelCipher(key, inverse=True))


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _zero_pad(number: Column, width: Column | int) -> Column:
    return lpad(number.cast("string"), lit(width), lit("0"))


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits of `value` with `digits`, in order. Return null if `digits` is null."""
    separators = split(value, r"\d")
    merged = zip_with(
        separators, split(digits, ""), lambda sep, digit: concat_ws("", sep, digit)
    )
    return array_join(merged, "")


def _permute_digits(digits: Column, tweak: Column, cipher: FeistelCipher) -> Column:
    """Map a string of up to 18 digits to one of the same length using a keyed permutation."""

    def permute(digits: Column) -> Column:
        length = F.length(digits)
        half = integer_divide(length, 2)
        radices = [
            F.pow(lit(10), n_digits).cast("bigint")
            for n_digits in (half, length - half)
        ]
        return _zero_pad(cipher.number(digits, *radices, tweak), length)

    return let(digits, permute)


def _append_luhn_digit(payload: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    def append_check_digit(payload: Column) -> Column:
        checksum = total(transform(split(reverse(payload), ""), luhn_value))
        return concat(payload, pmod(-checksum, 10).cast("string"))

    return let(payload, append_check_digit)


def _permute_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, keeping the leading industry digit and recomputing the check digit."""
    digits = _extract_digits(value)
    industry = left(digits, lit(1))
    account = substring(digits, 2, F.length(digits) - 2)
    is_valid = (industry != "0") & (
        _append_luhn_digit(concat(industry, account)) == digits
    )
    permuted = _permute_digits(account, concat(lit("card"), industry), cipher)
    return when(
        is_valid, _replace_digits(value, _append_luhn_digit(concat(industry, permuted)))
    )


def _permute_north_american_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute all but the country code and the range-restricted first area and exchange digits."""
    pattern = r"^(1?\d)(\d\d)(\d)(\d{6})$"
    digits = _extract_digits(value)
    fixed_digits = regexp_replace(digits, pattern, "$1$3")
    tweak = concat(lit("phone"), right(fixed_digits, lit(2)))
    permuted = _permute_digits(regexp_replace(digits, pattern, "$2$4"), tweak, cipher)
    merged = regexp_replace(
        concat(fixed_digits, permuted), r"(\d)(\d\d)(\d{6})$", "$2$1$3"
    )
    return _replace_digits(value, merged)


def _permute_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute all but the first three digits, which contain the country code."""
    digits = _extract_digits(value)
    prefix = left(digits, lit(3))
    permuted = _permute_digits(
        substr(digits, lit(4)), concat(lit("phone"), prefix), cipher
    )
    return _replace_digits(value, concat(prefix, permuted))


def _permute_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (split(value, "-")[i].cast("bigint") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    rank = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1

    def rank_to_ssn(rank: Column) -> Column:
        area = integer_divide(rank, 99 * 9999) + 1
        parts = (
            area + (area >= 666).cast("int"),
            integer_divide(rank, 9999) % 99 + 1,
            rank % 9999 + 1,
        )
        return format_string("%03d-%02d-%04d", *parts)

    return when(
        is_valid, let(cipher.number(rank, 898 * 99, 9999, lit("ssn")), rank_to_ssn)
    )


def _permute_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving each octet's digit count (0-9, 10-99 or 100-255)."""

    def rank_octet(octet: Column) -> Column:
        lower_bound = element_at(lit([0, 10, 100]), F.length(octet))
        range_size = element_at(lit([10, 90, 156]), F.length(octet))
        rank = octet.cast("bigint") - lower_bound
        return struct(
            lower_bound.alias("lowest"), range_size.alias("size"), rank.alias("rank")
        )

    def permute(octets: Column) -> Column:
        a, b, c, d = (octets[i]["size"] for i in range(4))
        place_values = array(b * c * d, c * d, d, lit(1))
        rank = total(
            zip_with(
                octets,
                place_values,
                lambda octet, place_value: octet["rank"] * place_value,
            )
        )

        def rank_to_address(rank: Column) -> Column:
            def decode_octet(octet: Column, place_value: Column) -> Column:
                return (
                    integer_divide(rank, place_value) % octet["size"] + octet["lowest"]
                ).cast("string")

            return array_join(zip_with(octets, place_values, decode_octet), ".")

        is_valid = forall(
            octets, lambda octet: octet["rank"].between(0, octet["size"] - 1)
        )
        return when(
            is_valid,
            let(cipher.number(rank, a * b, c * d, lit("ipv4")), rank_to_address),
        )

    return let(transform(split(value, r"\."), rank_octet), permute)


def _permute_date(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a date within 1900-2099. The mapping is the same for all three date formats."""
    formats = {r"^\d{4}": "yyyyMMdd", r"^\d\d/": "MMddyyyy", r"^\d\d\.": "ddMMyyyy"}
    digits = _extract_digits(value)

    def apply_detected_format(convert: Callable[[str], Column]) -> Column:
        cases = [
            when(value.rlike(pattern), convert(fmt)) for pattern, fmt in formats.items()
        ]
        return coalesce(*cases)

    def parse_date(fmt: str) -> Column:
        fields = [
            substring(digits, fmt.index(f) + 1, len(f)) for f in ("yyyy", "MM", "dd")
        ]
        return concat_ws("-", *fields).try_cast("date")

    def permute(rank: Column) -> Column:
        permuted_rank = cipher.number(rank, *_DAY_RADICES, lit("date")).cast("int")
        formatted = let(
            date_add(lit(_FIRST_DAY), permuted_rank),
            lambda day: apply_detected_format(lambda fmt: date_format(day, fmt)),
        )
        is_valid = rank.between(0, _DAY_RADICES[0] * _DAY_RADICES[1] - 1)
        return when(is_valid, _replace_digits(value, formatted))

    return let(datediff(apply_detected_format(parse_date), lit(_FIRST_DAY)), permute)


def _permute_email(value: Column, cipher: FeistelCipher) -> Column:
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat(cipher.characters(local_part, lower(domain)), lit("@"), domain)


def _permute_credential(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a secret, preserving its field name or access key prefix."""
    prefix = regexp_extract(value, f"^(?:{_SECRET_NAME}|{_ACCESS_KEY_PREFIX})", 0)
    secret = substr(value, F.length(prefix) + 1)
    return concat(prefix, cipher.characters(secret, lit("credential")))


class _PiiFormat(NamedTuple):
    """A PII kind, its regex, and a pseudonym function that returns null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _with_number_boundaries(pattern: str) -> str:
    """Wrap `pattern` so that it does not match inside a longer word or decimal number."""
    return rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{pattern})(?:(?=T\d)|(?![0-9A-Za-z]|\.\d))"


_LOCAL_PART_CHAR = r"[\p{L}\d._%+-]"
_EMAIL = rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}{{1,64}}+@(?:[\p{{L}}\d-]{{1,63}}\.){{1,8}}\p{{L}}{{2,63}}"
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
_ACCESS_KEY_PREFIX = "A[KS]IA"
# A named secret must contain both letters and digits, to avoid matching ordinary words in prose.
_CREDENTIAL = (
    rf"{_SECRET_NAME}(?=[\w+/-]*?\d)(?=[\w+/-]*?[A-Za-z])[\w+/-]{{8,}}+(?!{_LOCAL_PART_CHAR}{{0,64}}@)"
    rf"|(?<!\w){_ACCESS_KEY_PREFIX}[0-9A-Z]{{16}}(?!\w)"
)
_CARD = _with_number_boundaries(
    r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
)
_SSN = _with_number_boundaries(r"\d{3}-\d\d-\d{4}")
_IPV4 = _with_number_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}")
_DATE = _with_number_boundaries(
    r"\d{4}[/-]\d\d[/-]\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}"
)
_NORTH_AMERICAN_PHONE = _with_number_boundaries(
    r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1(?:[ -]?\d){10}"
)
# International phone numbers have 8 to 15 digits in any grouping, so a match must stop where a
# value of another format begins.
_NEXT_VALUE = rf" (?:{_CARD}(?! \d{{4}}\b)|{_SSN}|{_DATE}|{_NORTH_AMERICAN_PHONE})"
_INTERNATIONAL_PHONE = _with_number_boundaries(
    rf"\+[2-9](?:[ ()-]{{0,2}}\d){{7}}(?:(?!{_NEXT_VALUE})[ ()-]{{0,2}}\d){{0,7}}"
)
_TEXT_FORMATS = (
    _PiiFormat("email", _EMAIL, _permute_email),
    _PiiFormat("credential", _CREDENTIAL, _permute_credential),
)
_NUMERIC_FORMATS = (
    _PiiFormat("card", _CARD, _permute_card),
    _PiiFormat("phone", _NORTH_AMERICAN_PHONE, _permute_north_american_phone),
    _PiiFormat("phone", _INTERNATIONAL_PHONE, _permute_international_phone),
    _PiiFormat("ssn", _SSN, _permute_ssn),
    _PiiFormat("ipv4", _IPV4, _permute_ipv4),
    _PiiFormat("date", _DATE, _permute_date),
)
# A lookahead on the first character avoids trying all six numeric patterns at most positions.
_ANY_NUMBER = rf"(?=[\d(+])(?:{'|'.join(fmt.pattern for fmt in _NUMERIC_FORMATS)})"
_CANDIDATE = f"{_EMAIL}|{_CREDENTIAL}|{_ANY_NUMBER}"
_PREFILTER = rf"[\d@]|{_ACCESS_KEY_PREFIX}"


def _replace_pii(documents: DataFrame, cipher: FeistelCipher) -> DataFrame:
    if not cipher.key:
        raise ValueError("pseudonyms need a key")
    text = col("text")

    def build_finding(value: Column) -> Column:
        finding = lit(None)
        for kind, pattern, pseudonym_fn in reversed(_TEXT_FORMATS + _NUMERIC_FORMATS):
            replacement = struct(
                lit(kind).alias("kind"), pseudonym_fn(value, cipher).alias("value")
            )
            finding = when(value.rlike(f"^(?:{pattern})$"), replacement).otherwise(
                finding
            )
        return finding

    def apply_replacements(values: Column, findings: Column) -> Column:
        replacements = zip_with(
            findings,
            values,
            lambda finding, original: coalesce(finding["value"], original),
        )
        parts = zip_with(
            split(text, _CANDIDATE), replacements, lambda a, b: concat_ws("", a, b)
        )
        return struct(
            when(size(values) > 0, array_join(parts, "")).otherwise(text).alias("text"),
            F.filter(findings, lambda finding: finding["value"].isNotNull()).alias(
                "pii"
            ),
        )

    candidates = when(
        text.rlike(_PREFILTER), regexp_extract_all(text, lit(_CANDIDATE), 0)
    )
    result = let(
        coalesce(candidates, array()),
        lambda values: let(
            transform(values, build_finding),
            lambda findings: apply_replacements(values, findings),
        ),
    )
    return with_struct_fields(documents, result)
