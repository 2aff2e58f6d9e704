"""Replacing personal data by pseudonyms of the same format, built from SQL functions.

Card and account numbers, phone and social security numbers, IPv4 and email addresses and dates
are found by pattern and validated. Each is turned into symbols, permuted under a key by a Feistel
network and written back with its separators and fresh check digits. So a pseudonym is a valid
value of the same kind and length, equal values get equal pseudonyms in every document and
spelling, different values never do, and whoever has the key can restore them. No table of values
is kept and nothing is shuffled.

Values that fail validation, and all other text, stay as they are. Null stays null and has no
findings. Texts are rewritten in full and each on its own, so repeated rows get equal results.
Where patterns overlap the leftmost match wins, and then the kind listed first. Only a date that
names its month may change in length, and its day is written without a leading zero.

The key becomes part of the query plan. Keep plans and event logs of such jobs private.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    element_at,
    floor,
    format_string,
    left,
    length,
    lit,
    lower,
    overlay,
    pmod,
    position,
    regexp_extract,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
    year,
    zip_with,
)

from orderlake.functions.columns import as_column
from orderlake.llm.columns import let, find_matches
from orderlake.llm.feistel import permute

# A character of an email address is replaced by one of the same alphabet and case.
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHANUMERIC = "0-9A-Za-zÀ-ÖØ-Þà-öø-þА-я"
_EMAIL_LOCAL_PART_CHAR = rf"[{_ALPHANUMERIC}ßÿĀ-ɏ._%+-]"

# A number stands alone: it continues no word and is no part of a longer dotted number.
_NUMBER_START = r"(?=[0-9A-Z+(])(?<![A-Za-z0-9])(?<![0-9]\.)"
_NUMBER_END = r"(?![A-Za-z0-9])(?!\.[0-9])"

# Dates are permuted among the 17 x 4297 days of two centuries.
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = (17, 4297)
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    r"\d\d\.\d\d\.\d{4}": "dd.MM.yyyy",
    r"\d\d/\d\d/\d{4}": "MM/dd/yyyy",
    r"\d{4}/\d\d/\d\d": "yyyy/MM/dd",
}
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
# Layouts of the day, the month's name and the year.
_TEXT_DATE_FORMATS = {
    rf"\d\d? (?:{_MONTHS}) \d{{4}}": "%1$d %2$s %3$d",
    rf"(?:{_MONTHS}) \d\d?, \d{{4}}": "%2$s %1$d, %3$d",
}

# The countries whose account numbers fill their last group of four, by length. Only the length
# tells such a number from a word or an amount that follows it.
_IBAN_LENGTHS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    32: "LC",
}
_IBAN_PATTERNS = (
    *(
        rf"(?:{own})\d\d(?: [0-9A-Z]{{4}}){{{n // 4 - 1}}}"
        for n, own in _IBAN_LENGTHS.items()
    ),
    r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: \d{1,3})?)",
)


@dataclass(frozen=True)
class PiiFormat:
    """A kind of personal data.

    ``symbols`` turns a valid value into an array of ``symbol`` and ``radix``, such that any choice
    of symbols stands for a valid value too. ``render`` spells new symbols like a given value.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    symbols: Callable[[Column], Column]
    render: Callable[[Column, Column], Column]
    before: str = _NUMBER_START
    after: str = _NUMBER_END


def _symbol(value: Column, radix: Column | int) -> Column:
    return struct(
        value.cast("long").alias("symbol"), lit(radix).cast("long").alias("radix")
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _digits_to_symbols(digits: Column) -> Column:
    return transform(find_matches(digits, "[0-9]"), lambda digit: _symbol(digit, 10))


def _symbols_to_digits(symbols: Column) -> Column:
    return array_join(symbols.cast("array<string>"), "")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """The text with each match of the pattern replaced by the next of ``replacements``."""
    pieces = zip_with(
        split(text, pattern), replacements, lambda a, b: concat_ws("", a, b)
    )
    return array_join(pieces, "")


def _replace_digits(value: Column, digits: Column) -> Column:
    return _replace_matches(value, "[0-9]", find_matches(digits, "[0-9]"))


def _luhn_remainder(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        return when(place % 2 == 0, digit).otherwise(
            translate(digit, "123456789", "246813579")
        )

    terms = transform(find_matches(reverse(digits), "[0-9]"), weighted)
    return aggregate(terms, lit(0), lambda total, term: total + term.cast("int")) % 10


def _card_network_prefix(card: Column) -> Column:
    """The digits that stay: the first, and after a 2 the next, so that no year comes of them."""
    return regexp_extract(card, r"^2?\d", 0)


def _card_symbols(value: Column) -> Column:
    """All digits between those that tell the network and the check digit."""
    digits = _extract_digits(value)
    staying = length(_card_network_prefix(value))
    return _digits_to_symbols(digits.substr(staying + 1, length(digits) - staying - 1))


def _render_card(value: Column, symbols: Column) -> Column:
    body = concat(_card_network_prefix(value), _symbols_to_digits(symbols))
    check = pmod(-_luhn_remainder(concat(body, lit("0"))), 10)
    return _replace_digits(value, concat(body, check.cast("string")))


def _iban_remainder(value: Column) -> Column:
    def append(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = concat(substr(value, lit(5)), substring(value, 1, 4))
    return aggregate(find_matches(rotated, "[0-9A-Z]"), lit(0), append)


def _render_iban(value: Column, symbols: Column) -> Column:
    def checked(unchecked: Column) -> Column:
        return overlay(
            unchecked, format_string("%02d", 98 - _iban_remainder(unchecked)), 3
        )

    return let(
        _replace_digits(value, concat(lit("00"), _symbols_to_digits(symbols))), checked
    )


def _is_valid_iban(value: Column) -> Column:
    return (_iban_remainder(value) == 1) & substring(value, 3, 2).between("02", "98")


def _ssn_symbols(value: Column) -> Column:
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    area_number = area - 1 - (area > 666).cast("int")
    return array(
        _symbol(area_number, 898), _symbol(group - 1, 99), _symbol(serial - 1, 9999)
    )


def _render_ssn(_: Column, symbols: Column) -> Column:
    area = symbols[0] + 1 + (symbols[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


def _country_code_length(phone: Column) -> Column:
    """How many leading digits stay, so that +1 555... is linked with the national spelling."""
    return (
        when(phone.rlike(r"^(\+1|1[ .-])"), 1)
        .when(phone.startswith("+"), 2)
        .otherwise(0)
    )


def _render_phone(value: Column, symbols: Column) -> Column:
    country = left(_extract_digits(value), _country_code_length(value))
    return _replace_digits(value, concat(country, _symbols_to_digits(symbols)))


def _lookup_by_width(octet: Column, values: Sequence[int]) -> Column:
    return element_at(lit(list(values)), length(octet))


def _octet_symbols(value: Column) -> Column:
    """Each octet among those with as many digits: 0 to 9, 10 to 99 or 100 to 255."""

    def symbol(octet: Column) -> Column:
        least = _lookup_by_width(octet, (0, 10, 100))
        count = _lookup_by_width(octet, (10, 90, 156))
        return _symbol(octet.cast("int") - least, count)

    return transform(find_matches(value, "[0-9]+"), symbol)


def _render_ipv4(value: Column, symbols: Column) -> Column:
    octets = find_matches(value, "[0-9]+")
    moved = zip_with(
        octets, symbols, lambda old, new: new + _lookup_by_width(old, (0, 10, 100))
    )
    return array_join(moved.cast("array<string>"), ".")


def _month_names() -> Column:
    return lit(_MONTHS.split("|"))


def _parse_date(value: Column) -> Column:
    def read(layout: str) -> Column:
        fields = (
            substring(value, layout.index(f) + 1, len(f)) for f in ("yyyy", "MM", "dd")
        )
        return concat_ws("-", *fields).try_cast("date")

    month = array_position(_month_names(), regexp_extract(value, _MONTHS, 0)).cast(
        "string"
    )
    in_words = concat_ws(
        "-", right(value, lit(4)), month, regexp_extract(value, r"\d+", 0)
    )
    in_digits = (when(value.rlike(p), read(f)) for p, f in _DATE_FORMATS.items())
    return coalesce(*in_digits, when(value.rlike(_MONTHS), in_words.try_cast("date")))


def _date_symbols(value: Column) -> Column:
    number, (few, many) = datediff(_parse_date(value), lit(_FIRST_DAY)), _DAY_RADICES
    return array(_symbol(number % few, few), _symbol(floor(number / few), many))


def _render_date(value: Column, symbols: Column) -> Column:
    day = date_add(
        lit(_FIRST_DAY), (symbols[1] * _DAY_RADICES[0] + symbols[0]).cast("int")
    )

    def write(layout: str) -> Column:
        fields = layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
        return regexp_replace(day.cast("string"), r"(\d+)-(\d+)-(\d+)", fields)

    words = dayofmonth(day), element_at(_month_names(), F.month(day)), year(day)
    return coalesce(
        *(when(value.rlike(p), write(f)) for p, f in _DATE_FORMATS.items()),
        *(
            when(value.rlike(p), format_string(f, *words))
            for p, f in _TEXT_DATE_FORMATS.items()
        ),
    )


# The letters and digits of an address before its top-level domain.
_EMAIL_CHARACTER = rf"[{_ALPHANUMERIC}](?![A-Za-z]{{0,23}}\z)"


def _alphabet_of(character: Column) -> Column:
    return F.filter(
        lit(list(ALPHABETS)), lambda letters: letters.contains(lower(character))
    )[0]


def _email_symbols(value: Column) -> Column:
    def symbol(character: Column) -> Column:
        alphabet = _alphabet_of(character)
        return _symbol(position(lower(character), alphabet) - 1, length(alphabet))

    return transform(find_matches(value, _EMAIL_CHARACTER), symbol)


def _render_email(value: Column, symbols: Column) -> Column:
    def character(old: Column, symbol: Column) -> Column:
        new = substr(_alphabet_of(old), symbol.cast("int") + 1, lit(1))
        return when(old == lower(old), new).otherwise(upper(new))

    characters = zip_with(find_matches(value, _EMAIL_CHARACTER), symbols, character)
    return _replace_matches(value, _EMAIL_CHARACTER, characters)


FORMATS = (
    PiiFormat(
        "email",
        rf"{_EMAIL_LOCAL_PART_CHAR}++@(?:[{_ALPHANUMERIC}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}",
        lambda value: lit(True),
        _email_symbols,
        _render_email,
        before=f"(?<!{_EMAIL_LOCAL_PART_CHAR})",
        after=f"(?![{_ALPHANUMERIC}])",
    ),
    PiiFormat(
        "iban",
        "|".join(_IBAN_PATTERNS),
        _is_valid_iban,
        lambda value: _digits_to_symbols(substr(value, lit(5))),
        _render_iban,
    ),
    PiiFormat(
        "card",
        r"[2-6]\d{12,18}|(?!20)[2-6]\d{3}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        lambda value: _luhn_remainder(value) == 0,
        _card_symbols,
        _render_card,
    ),
    PiiFormat(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        _ssn_symbols,
        _render_ssn,
    ),
    PiiFormat(
        "date",
        "|".join(_DATE_FORMATS | _TEXT_DATE_FORMATS),
        lambda value: _parse_date(value).between(_FIRST_DAY, _LAST_DAY),
        _date_symbols,
        _render_date,
        after=rf"(?:(?=T\d\d:)|{_NUMBER_END})",
    ),
    PiiFormat(
        "ipv4",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        lambda value: value.rlike(
            r"^(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?:\.|$)){4}$"
        ),
        _octet_symbols,
        _render_ipv4,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
        r"|\+1(?: ?\d){10}|\+[2-9](?:[ .-]?\(?\d\)?){6,13}\d",
        lambda value: length(_extract_digits(value)).between(8, 15),
        lambda value: _digits_to_symbols(
            substr(_extract_digits(value), _country_code_length(value) + 1)
        ),
        _render_phone,
    ),
)


def pseudonymize(
    text: Column | str, key: bytes, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """A struct of the new ``text`` and its ``findings``, each a ``kind`` and a ``pseudonym``."""
    return let(
        as_column(text), lambda text: _transform_pii(text, key, formats, inverse=False)
    )


def restore(
    text: Column | str, key: bytes, formats: Sequence[PiiFormat] = FORMATS
) -> Column:
    """The text from which ``pseudonymize`` made this one."""
    return let(
        as_column(text), lambda text: _transform_pii(text, key, formats, inverse=True)
    ).text


def _transform_pii(
    text: Column, key: bytes, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    # Kinds that begin alike share their test of what stands before, which most places fail.
    endings = {f.before: [] for f in formats}
    for f in formats:
        endings[f.before].append(f"(?:{f.pattern}){f.after}")
    pattern = "|".join(
        f"{before}(?:{'|'.join(own)})" for before, own in endings.items()
    )

    def finding(value: Column) -> Column:
        def of_kind(kind: Column) -> Column:
            def per_format(step: Callable[[PiiFormat], Column]) -> Column:
                return coalesce(*(when(kind == f.kind, step(f)) for f in formats))

            def moved(symbols: Column) -> Column:
                return permute(symbols.symbol, symbols.radix, kind, key, inverse)

            symbols = let(per_format(lambda f: f.symbols(value)), moved)
            new = let(
                symbols, lambda symbols: per_format(lambda f: f.render(value, symbols))
            )
            return when(
                kind.isNotNull(), struct(kind.alias("kind"), new.alias("pseudonym"))
            )

        kinds = (
            when(value.rlike(rf"\A(?:{f.pattern})\z"), when(f.is_valid(value), f.kind))
            for f in formats
        )
        return let(coalesce(*kinds), of_kind)

    def rewritten(values: Column) -> Column:
        def assemble(findings: Column) -> Column:
            new = zip_with(
                findings, values, lambda found, old: coalesce(found.pseudonym, old)
            )
            woven = when(
                size(values) > 0, _replace_matches(text, pattern, new)
            ).otherwise(text)
            return struct(
                woven.alias("text"), array_compact(findings).alias("findings")
            )

        return let(transform(values, finding), assemble)

    candidates = when(text.rlike("[0-9@]"), find_matches(text, pattern)).otherwise(
        array()
    )
    return let(candidates, rewritten)
