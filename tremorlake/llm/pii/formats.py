"""Supported PII formats: how each is detected, validated, and converted to and from mixed-radix digits."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase
from string import digits as decimal_digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    left,
    length,
    lit,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    try_to_date,
    when,
    zip_with,
)

from tremorlake.llm.columns import interleave, let


@dataclass(frozen=True)
class Format:
    """A format in which each character is replaced by one from the same alphabet.

    Characters outside the alphabets are preserved, as are the prefix and suffix matched by ``head`` and ``tail``.
    Values with the same ``kind`` and digits get the same replacement digits, regardless of punctuation.
    """

    kind: str
    pattern: str
    alphabets: tuple[str, ...] = (decimal_digits,)
    head: str = ""
    tail: str = ""

    def is_valid(self, value: Column) -> Column:
        return lit(True)

    def read(self, value: Column) -> Column:
        """Encode the value as an array of ``(digit, radix)`` structs."""

        def encode_character(character: Column) -> Column:
            alphabet = self._alphabet_of(character)
            return _digit_struct(position(character, alphabet) - 1, length(alphabet))

        return transform(self._characters(value), encode_character)

    def write(self, value: Column, digits: Column) -> Column:
        """Decode ``digits`` into a string with the same format as ``value``."""

        def decode_digit(original: Column, digit: Column) -> Column:
            return self._alphabet_of(original).substr((digit + 1).cast("int"), lit(1))

        characters = zip_with(self._characters(value), digits, decode_digit)
        body = interleave(split(self._part(value, 2), self._any_character), characters)
        return concat(self._part(value, 1), body, self._part(value, 3))

    @property
    def _any_character(self) -> str:
        return f"[{''.join(self.alphabets)}]"

    def _part(self, value: Column, group_index: int) -> Column:
        return regexp_extract(value, f"^({self.head})(.*?)({self.tail})$", group_index)

    def _characters(self, value: Column) -> Column:
        return regexp_extract_all(self._part(value, 2), lit(self._any_character), 0)

    def _alphabet_of(self, character: Column) -> Column:
        return coalesce(
            *(
                when(lit(alphabet).contains(character), alphabet)
                for alphabet in self.alphabets
            )
        )


class CardNumber(Format):
    """A Luhn-valid card number. The first digit (the card network) is preserved and the check digit is recomputed."""

    def is_valid(self, value: Column) -> Column:
        return value == self._with_check_digit(value)

    def write(self, value: Column, digits: Column) -> Column:
        return let(super().write(value, digits), self._with_check_digit)

    @staticmethod
    def _with_check_digit(value: Column) -> Column:
        payload = left(value, length(value) - 1)
        weighted = transform(
            reverse(_extract_integers(payload, r"\d")),
            lambda digit, i: digit * (2 - i % 2),
        )
        total = aggregate(
            weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
        )
        return concat(payload, pmod(-total, 10).cast("string"))


class Iban(Format):
    """An IBAN with valid check digits. The country code is preserved and the check digits are recomputed."""

    def is_valid(self, value: Column) -> Column:
        return value == self._with_check_digits(value)

    def write(self, value: Column, digits: Column) -> Column:
        return let(super().write(value, digits), self._with_check_digits)

    @staticmethod
    def _with_check_digits(value: Column) -> Column:
        country = substring(value, 1, 2)
        account = substr(value, lit(5))
        characters = regexp_extract_all(
            concat(account, country, lit("00")), lit(r"\w"), 0
        )
        remainder = aggregate(
            characters,
            lit(0),
            lambda acc, char: concat(acc.cast("string"), conv(char, 36, 10)).cast("int")
            % 97,
        )
        return format_string("%s%02d%s", country, 98 - remainder, account)


class SocialSecurityNumber(Format):
    """A US SSN with no all-zero part and an area number that is neither 666 nor above 899."""

    def is_valid(self, value: Column) -> Column:
        return ~value.rlike("^(000|666|9)|-00-|0000$")

    def read(self, value: Column) -> Column:
        area, group, serial = (_extract_integers(value)[i] - 1 for i in range(3))
        return array(
            _digit_struct(area - (area >= 666).cast("int"), 898),
            _digit_struct(group, 99),
            _digit_struct(serial, 9999),
        )

    def write(self, value: Column, digits: Column) -> Column:
        area = digits[0] + (digits[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area + 1, digits[1] + 1, digits[2] + 1)


class IPv4Address(Format):
    """An IPv4 address: four octets from 0 to 255, without leading zeros."""

    def is_valid(self, value: Column) -> Column:
        return (array_max(_extract_integers(value)) <= 255) & ~value.rlike(r"\b0\d")

    def read(self, value: Column) -> Column:
        return transform(
            _extract_integers(value), lambda octet: _digit_struct(octet, 256)
        )

    def write(self, value: Column, digits: Column) -> Column:
        return array_join(digits.cast("array<string>"), ".")


@dataclass(frozen=True)
class CalendarDate(Format):
    """A date from 1900 to 2099 in the ``layout`` format. The range has 17 * 4,297 days, hence the two radices."""

    layout: str = "yyyy-MM-dd"

    def is_valid(self, value: Column) -> Column:
        return try_to_date(value, self.layout).isNotNull()

    def read(self, value: Column) -> Column:
        day_offset = datediff(try_to_date(value, self.layout), lit(_MIN_DATE))
        return array(
            _digit_struct(day_offset % 17, 17),
            _digit_struct(floor(day_offset / 17), 4297),
        )

    def write(self, value: Column, digits: Column) -> Column:
        return date_format(
            date_add(lit(_MIN_DATE), (digits[0] + 17 * digits[1]).cast("int")),
            self.layout,
        )


def _digit_struct(digit: Column, radix: Column | int) -> Column:
    return struct(
        digit.cast("long").alias("digit"), lit(radix).cast("long").alias("radix")
    )


def _extract_integers(value: Column, pattern: str = r"\d+") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


_MIN_DATE = date(1900, 1, 1)
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_ALPHANUMERIC_ALPHABETS = (decimal_digits, ascii_lowercase, ascii_uppercase)
# Treat a-f as a separate alphabet so hexadecimal values remain hexadecimal.
_HEX_PRESERVING_ALPHABETS = (
    decimal_digits,
    ascii_lowercase[:6],
    ascii_lowercase[6:],
    ascii_uppercase[:6],
    ascii_uppercase[6:],
)
_SECRET_ASSIGNMENT = r"""(?i:password|passwd|secret|token|(?:api|access|secret)[_-]?key)["']? ?[=:] ?["']?"""
_KEY_PREFIX = "(?:AKIA|ASIA|gh[opsu]_|xox[abp]-|[rs]k_live_)"
_NORTH_AMERICAN_PHONE = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
_INTERNATIONAL_PHONE = r"\+[1-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"

FORMATS = (
    Format(
        "email",
        r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _ALPHANUMERIC_ALPHABETS,
        tail=r"\.[A-Za-z]+",
    ),
    # After a colon and a space, a word without digits is more likely prose than a secret.
    Format(
        "secret",
        _SECRET_ASSIGNMENT + r"(?!(?<=: )[A-Za-z]++(?!\d))[\w+/!#$%&*@^-]{6,}+",
        _HEX_PRESERVING_ALPHABETS,
        head=_SECRET_ASSIGNMENT,
    ),
    Format(
        "access_key",
        _KEY_PREFIX + "[A-Za-z0-9-]{16,}+",
        _ALPHANUMERIC_ALPHABETS,
        head=_KEY_PREFIX,
    ),
    Iban(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _ALPHANUMERIC_ALPHABETS,
        head="....",
    ),
    Format(
        "phone",
        f"{_NORTH_AMERICAN_PHONE}|{_INTERNATIONAL_PHONE}",
        head=r"\+\d{1,3}(?=\D)|\+[17]|\+\d\d|",
    ),
    CardNumber(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        head=".",
        tail=".",
    ),
    SocialSecurityNumber("ssn", r"\d{3}-\d\d-\d{4}"),
    IPv4Address("ipv4", r"(?<!\d\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.\d)"),
    Format(
        "ipv6", r"(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}", _HEX_PRESERVING_ALPHABETS
    ),
    CalendarDate("date", _YEAR + r"-\d\d-\d\d"),
    CalendarDate("date", r"\d\d/\d\d/" + _YEAR, layout="MM/dd/yyyy"),
    CalendarDate("date", r"\d\d\.\d\d\." + _YEAR, layout="dd.MM.yyyy"),
    CalendarDate("date", rf"{_MONTH} [1-9]\d?, {_YEAR}", layout="MMMM d, yyyy"),
    CalendarDate("date", rf"[1-9]\d? {_MONTH} {_YEAR}", layout="d MMMM yyyy"),
)
"""If several formats match at the same position, the first takes precedence."""
