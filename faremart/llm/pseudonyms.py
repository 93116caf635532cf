"""Format-preserving pseudonymization of PII, in a single SQL expression with no shuffle.

A value that passes its format's validation is encoded as mixed-radix digits, such that *every* digit combination
decodes to a valid value. A keyed Feistel network permutes the digits, which are then rendered in the original layout
with recomputed check digits. Equal values therefore get the same pseudonym across the corpus regardless of
punctuation, distinct values never collide, and only the key is needed to reverse the mapping.
"""

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from faremart.errors import BadParameter

_FEISTEL_ROUNDS = 10
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_DIGITS_SQL = "regexp_replace(v, '[^0-9]', '')"


@dataclass(frozen=True)
class _PiiFormat:
    """A textual PII format. All fields but ``kind`` and ``pattern`` are SQL expressions over the matched text ``v``.

    ``written`` can also reference the permuted digits ``d``. Formats of the same ``kind`` share a permutation.
    """

    kind: str
    pattern: str
    valid: str
    digits: str
    radices: str
    written: str


def _let_sql(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _fill_template_sql(
    characters: str, slot_pattern: str = "[0-9]", template: str = "v"
) -> str:
    """Return SQL that fills the template's slots with ``characters`` in order, preserving the punctuation."""
    filled = f"zip_with(split({template}, '{slot_pattern}'), split({characters}, ''), (gap, c) -> concat_ws('', gap, c))"
    return f"array_join({filled}, '')"


def _digit_array_sql(text: str) -> str:
    return f"transform(split({text}, ''), c -> int(c))"


def _decimal_format(
    kind: str, pattern: str, valid: str, secret: str, rebuilt: str
) -> _PiiFormat:
    """Build a format that permutes the ``secret`` digits. ``rebuilt`` derives all digits from the result, ``new``."""
    output_sql = _fill_template_sql(_let_sql("new", "array_join(d, '')", rebuilt))
    return _PiiFormat(
        kind,
        pattern,
        valid,
        _digit_array_sql(secret),
        f"array_repeat(10, length({secret}))",
        output_sql,
    )


def _card_format() -> _PiiFormat:
    """Build the Luhn-validated payment card format. The first digit, which identifies the network, is preserved."""

    def luhn_sql(number: str) -> str:
        terms = f"transform({_digit_array_sql(f'reverse({number})')}, (x, i) -> if(i % 2 = 0, x, 2 * x - if(x > 4, 9, 0)))"
        return f"aggregate({terms}, 0, (total, x) -> (total + x) % 10)"

    return _decimal_format(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        valid=f"{luhn_sql(_DIGITS_SQL)} = 0",
        secret=f"substring({_DIGITS_SQL}, 2, length({_DIGITS_SQL}) - 2)",
        rebuilt=f"concat(left(v, 1), new, pmod(-{luhn_sql('concat(left(v, 1), new, 0)')}, 10))",
    )


def _iban_format() -> _PiiFormat:
    """Build the IBAN format, validated by its mod-97 checksum. The country code and other letters are preserved."""

    def mod97_sql(account: str) -> str:
        rotated = f"split(regexp_replace(replace({account}, ' '), '^(.{{4}})(.*)', '$2$1'), '')"
        return f"aggregate({rotated}, 0, (rest, c) -> (rest * if(c < 'A', 10, 100) + int(conv(c, 36, 10))) % 97)"

    with_zero_checksum = _fill_template_sql("concat('00', new)")
    return _decimal_format(
        "account",
        r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        valid=f"{mod97_sql('v')} = 1 AND length({_DIGITS_SQL}) > 4 AND substring(v, 3, 2) BETWEEN '02' AND '98'",
        secret=f"substring({_DIGITS_SQL}, 3)",
        rebuilt=f"format_string('%02d%s', 98 - {mod97_sql(with_zero_checksum)}, new)",
    )


def _phone_format() -> _PiiFormat:
    """Build the North American and international phone format. Permutes the last ten digits, except one after a +."""
    return _decimal_format(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:(?:[ -]| ?\(|\) ?)?\d){7,14}",
        valid=f"length({_DIGITS_SQL}) BETWEEN 8 AND 15",
        secret=f"right(substring({_DIGITS_SQL}, if(v LIKE '+%', 2, 1)), 10)",
        rebuilt=f"concat(left({_DIGITS_SQL}, length({_DIGITS_SQL}) - length(new)), new)",
    )


def _ssn_format() -> _PiiFormat:
    """Build the US Social Security number format. Valid areas are 001 to 899 except 666, and no part may be zero."""
    area, group, serial = (f"int(split(v, '-')[{part}])" for part in range(3))
    return _PiiFormat(
        "social_security",
        r"\d{3}-\d{2}-\d{4}",
        valid=f"{area} BETWEEN 1 AND 899 AND {area} != 666 AND {group} > 0 AND {serial} > 0",
        digits=f"array({area} - if({area} > 666, 2, 1), {group} - 1, {serial} - 1)",
        radices="array(898, 99, 9999)",
        written="format_string('%03d-%02d-%04d', d[0] + if(d[0] >= 665, 2, 1), d[1] + 1, d[2] + 1)",
    )


def _ipv4_format() -> _PiiFormat:
    """Build the IPv4 address format. Each octet keeps its number of digits."""
    octets = "split(v, '[.]')"
    min_value = "array(0, 10, 100)[length(octet) - 1]"
    return _PiiFormat(
        "ip_address",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        valid=f"forall({octets}, octet -> int(octet) >= {min_value} AND int(octet) <= 255)",
        digits=f"transform({octets}, octet -> int(octet) - {min_value})",
        radices=f"transform({octets}, octet -> array(10, 90, 156)[length(octet) - 1])",
        written=f"array_join(zip_with({octets}, d, (octet, x) -> x + {min_value}), '.')",
    )


def _email_format() -> _PiiFormat:
    """Build the email format. In the local part, ASCII letters map to letters of the same case and digits to digits."""
    local_part = "substring_index(v, '@', 1)"
    alnum_chars = f"regexp_extract_all({local_part}, '[A-Za-z0-9]', 0)"
    ascii_base = (
        "ascii(CASE WHEN slot >= 'a' THEN 'a' WHEN slot >= 'A' THEN 'A' ELSE '0' END)"
    )
    new_chars = f"array_join(zip_with({alnum_chars}, d, (slot, x) -> char({ascii_base} + x)), '')"
    return _PiiFormat(
        "email",
        r"[A-Za-z0-9][\p{L}0-9._%+-]{0,63}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}\p{L}{2,63}",
        valid="length(v) <= 254",
        digits=f"transform({alnum_chars}, slot -> ascii(slot) - {ascii_base})",
        radices=f"transform({alnum_chars}, slot -> if(slot >= 'A', 26, 10))",
        written=f"concat({_fill_template_sql(new_chars, '[A-Za-z0-9]', local_part)}, '@', substring_index(v, '@', -1))",
    )


def _date_format(layout: str) -> _PiiFormat:
    """Build a format for valid dates from 1800 to 2199. The century is preserved.

    ``layout`` uses Y (year), M and D (zero-padded month and day), B (month name) and d (unpadded day).
    """
    patterns = {
        "Y": r"(?:18|19|20|21)\d\d",
        "M": r"\d\d",
        "D": r"\d\d",
        "B": f"(?:{_MONTHS})",
        "d": r"[1-9]\d?",
    }
    format_specs = {"Y": "%1$d", "M": "%2$02d", "D": "%3$02d", "B": "%4$s", "d": "%3$d"}
    letters = [letter.upper() for letter in layout if letter in patterns]
    fields = {
        letter: f"split(v, '[^A-Za-z0-9]+')[{index}]"
        for index, letter in enumerate(letters)
    }
    months = f"split('{_MONTHS}', '[|]')"
    month = (
        fields["M"]
        if "M" in fields
        else f"string(array_position({months}, {fields['B']}))"
    )
    date = f"try_cast(concat_ws('-', {fields['Y']}, {month}, {fields['D']}) AS date)"
    century_start = f"make_date(int(left({fields['Y']}, 2)) * 100, 1, 1)"
    # A century has 75 * 487 days if it begins with a leap year, and 92 * 397 otherwise.
    radices = f"if({fields['Y']} LIKE '20%', array(75, 487), array(92, 397))"
    template = "".join(format_specs.get(letter, letter) for letter in layout)
    return _PiiFormat(
        "date",
        "".join(patterns.get(letter, f"[{letter}]") for letter in layout),
        valid=f"{date} IS NOT NULL",
        digits=_let_sql(
            "n",
            f"datediff({date}, {century_start})",
            f"array(int(n div {radices}[1]), n % {radices}[1])",
        ),
        radices=radices,
        written=_let_sql(
            "new",
            f"date_add({century_start}, d[0] * {radices}[1] + d[1])",
            f"format_string('{template}', year(new), month(new), day(new), {months}[month(new) - 1])",
        ),
    )


def _build_formats(day_first: bool) -> list[_PiiFormat]:
    """Return the supported PII formats in order of matching precedence."""
    layouts = (
        "Y-M-D",
        "Y/M/D",
        "D.M.Y",
        "D/M/Y" if day_first else "M/D/Y",
        "B d, Y",
        "d B Y",
    )
    return [
        _email_format(),
        _iban_format(),
        _card_format(),
        _ipv4_format(),
        _ssn_format(),
        *map(_date_format, layouts),
        _phone_format(),
    ]


def _feistel_sql(secret: str, inverse: bool) -> str:
    """Return SQL that permutes ``p.digits``, keyed by column ``secret``. Rounds alternate odd and even positions."""
    other_half = "array_join(filter(state, (x, place) -> place % 2 != turn % 2), ',')"
    message = f"concat_ws(':', {secret}, p.kind, array_join(p.radices, ','), string(turn), string(i), {other_half})"
    shift = f"{'-' if inverse else '+'} bigint(conv(left(sha2({message}, 256), 15), 16, 10))"
    round_sql = f"transform(state, (x, i) -> if(i % 2 = turn % 2, int(pmod(x {shift}, p.radices[i])), x))"
    rounds = (
        f"sequence({_FEISTEL_ROUNDS}, 1)"
        if inverse
        else f"sequence(1, {_FEISTEL_ROUNDS})"
    )
    return f"aggregate({rounds}, p.digits, (state, turn) -> {round_sql})"


def _pii_replacement_expr(secret: str, day_first: bool, inverse: bool) -> Column:
    formats = _build_formats(day_first)
    parse_cases = " ".join(
        f"WHEN v RLIKE r'^(?:{fmt.pattern})$' THEN if({fmt.valid}, struct({index} AS format,"
        f" '{fmt.kind}' AS kind, {fmt.digits} AS digits, {fmt.radices} AS radices), NULL)"
        for index, fmt in enumerate(formats)
    )
    render_cases = " ".join(
        f"WHEN {index} THEN {fmt.written}" for index, fmt in enumerate(formats)
    )
    permuted = _let_sql(
        "d", _feistel_sql(secret, inverse), f"CASE p.format {render_cases} END"
    )
    replacement = _let_sql(
        "p", f"CASE {parse_cases} END", f"if(p IS NULL, v, {permuted})"
    )

    # A match must not be part of a longer word or decimal number, but a time may follow a date.
    patterns = "|".join(fmt.pattern for fmt in formats)
    candidate_regex = (
        rf"r'(?<![A-Za-z0-9])(?<!\d\.)(?:{patterns})(?!(?!T\d)[A-Za-z0-9]|\.\d)'"
    )
    gaps = f"split(text, {candidate_regex})"
    matches = f"regexp_extract_all(text, {candidate_regex}, 0)"
    rewritten = f"array_join(zip_with({gaps}, {matches}, (before, v) -> concat_ws('', before, {replacement})), '')"
    return expr(f"if(text RLIKE '[0-9@]', {rewritten}, text)")


def _replace_pii(
    docs: DataFrame, key: str, day_first: bool, inverse: bool
) -> DataFrame:
    if not key:
        raise BadParameter("pseudonyms need a key")
    # Pass the key in a table row, which query plans do not print. A literal would leak into the event log.
    key_subquery = docs.sparkSession.sql(
        "VALUES (?)", [hashlib.sha256(key.encode()).hexdigest()]
    ).scalar()
    secret = f"secret_{uuid.uuid4().hex}"
    return (
        docs.withColumn(secret, key_subquery)
        .withColumn("text", _pii_replacement_expr(secret, day_first, inverse))
        .drop(secret)
    )


def pseudonymize(docs: DataFrame, key: str, day_first: bool = False) -> DataFrame:
    """Pseudonymize card numbers, IBANs, phone numbers, SSNs, IP addresses, email addresses and dates in ``text``.

    ``day_first`` controls how dates such as 01/02/2003 are parsed. Values that fail validation and all other text are
    left unchanged. Rows are processed independently, so null and empty texts, duplicate rows and all other columns
    pass through. The key is sent to the executors, but never appears in a printed query plan.
    """
    return _replace_pii(docs, key, day_first, inverse=False)


def restore(docs: DataFrame, key: str, day_first: bool = False) -> DataFrame:
    """Undo ``pseudonymize``, given the same arguments."""
    return _replace_pii(docs, key, day_first, inverse=True)
