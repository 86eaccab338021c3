"""PII kind definitions: candidate patterns, and the validators, gazetteers and cues used by the labelers.

All patterns run in linear time and bounded stack space on any input: quantifiers are possessive or bounded, and a
pattern that begins with a repeated character class is only tried at the start of a run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwellmark.llm.arrays import let

# Gazetteers. Common given names in English, Spanish, French and German:
GIVEN_NAMES = """
    Alejandro Alice Andreas Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily
    Emma François Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John Joseph José Juan Julia Jürgen Karen
    Klaus Laura Linda Lucía Luis Manuel Maria Marie Mary María Michael Michel Miguel Monika Nathalie Patricia Paul Peter
    Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"""
# Titles and salutations that precede a person's name.
TITLES = (
    "Dear Doctor Dr Frau Herr Madame Miss Monsieur Mr Mrs Ms Professor Señor Señora"
)
# Words that mark a capitalised phrase as a non-person entity.
NON_PERSON_ENTITY_WORDS = """
    Airport Avenue Bank Church City College Commons Company County Foundation Hospital Institute License Museum Park
    Public River Road School Software States Street The University"""
STREET_WORDS = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Way"
MAIL_PROVIDERS = "gmail gmx hotmail icloud orange outlook proton protonmail web yahoo"
# Role-based mailboxes, which do not identify a person.
ROLE_MAILBOXES = "abuse admin contact help info no-reply noreply postmaster press sales support webmaster"
# Context cues. Words that precede a non-personal identifier, and words that follow a quantity or company name:
NON_PII_CUES = "build checksum commit doi hash invoice isbn md5 order part release serial sha1 sha256 sku version"
NON_PII_SUFFIXES = (
    "bytes dollars eur euros gmbh inc items kg km ltd miles points units usd"
)
# Words allowed between a cue and the candidate span.
LINKING_WORDS = "address at id is me no number on to us was"

_DIGIT = "[0-9]"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}++"
_NEVER_MATCH = "(?!)"


def any_of(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated ``words``."""
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _skip_validation(value: Column) -> Column:
    return F.lit(None).cast("boolean")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def is_valid_number(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), luhn_term),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.length(digits).between(12, 19) & (total % 10 == 0)

    return let(_extract_digits(value), is_valid_number)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.replace(
        F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4))), F.lit(" ")
    )
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


def _make_regex_validator(
    good: str = _NEVER_MATCH, bad: str = _NEVER_MATCH
) -> Callable[[Column], Column]:
    return lambda value: F.when(value.rlike(bad), False).when(value.rlike(good), True)


@dataclass(frozen=True)
class PiiKind:
    """One kind of PII. Its candidate spans are the leftmost non-overlapping matches of ``pattern``."""

    name: str
    pattern: str
    # A cheap prefilter regex that matches every text containing a candidate; other texts are skipped.
    needs: str = ""
    # Validates a candidate's strict format or checksum; returns null if inconclusive.
    is_well_formed: Callable[[Column], Column] = _skip_validation
    # Gazetteer patterns for known personal and known public values.
    personal: str = _NEVER_MATCH
    public: str = _NEVER_MATCH
    # Context words that typically precede this kind.
    cues: str = ""
    # A well-formed candidate of a base kind is always reported, regardless of its classifier score.
    is_base: bool = False


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_well_formed=lambda value: F.lit(True),
        personal=rf"(?i)@{any_of(MAIL_PROVIDERS)}\.",
        public=rf"(?i)\A{any_of(ROLE_MAILBOXES)}@",
        cues="contact email mail mailto write",
        is_base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs=_DIGIT,
        is_well_formed=_is_ip,
        # Private, loopback and unspecified addresses, and subnet masks.
        public=r"\A(?:0|10|127|192\.168|255)\.",
        cues="client from host ip",
        is_base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        needs=_DIGIT,
        is_well_formed=_is_card,
        # Issuer prefixes and number lengths of the major card networks.
        personal=r"\A(?=4|5[1-5]|3[47]|6011)(?:[ -]?[0-9]){15,16}\z",
        cues="amex card carte karte mastercard tarjeta visa",
        is_base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs=_DIGIT,
        is_well_formed=lambda value: F.length(_extract_digits(value)).between(9, 15),
        cues="call fax mobile phone tel telefon teléfono téléphone",
        is_base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])?[0-9]{3,4}[ .-][0-9]{4}(?![.-]?\w)",
        needs=_DIGIT,
        is_well_formed=_make_regex_validator(
            good=r"\A(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-]",
            bad=r"\A[12][0-9]{3}-[12]...\z",
        ),
        # Toll-free area codes.
        public=r"\A\(?0?8(?:00|33|44|55|66|77|88)\b",
        cues="call fax mobile phone tel telefon teléfono téléphone",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?\w)",
        needs=_DIGIT,
        # Reject SSN area, group and serial numbers that are never issued.
        is_well_formed=_make_regex_validator(
            good="", bad=r"\A(?:000|666|9)|-00-|-0000"
        ),
        cues="security ssn taxpayer",
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        needs=_DIGIT,
        is_well_formed=_is_iban,
        cues="account compte cuenta iban konto",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        needs=_DIGIT,
        # Prefixes of widely used access tokens.
        personal=r"\A(?:AKIA|AIza|gh[opsu]_|glpat-|[rs]k[_-]|xox[abp]-)",
        cues="apikey bearer key passwd password secret token",
    ),
    PiiKind(
        "birth_date",
        r"(?=[0-9])(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![./-]?\w)",
        needs=_DIGIT,
        cues="birth birthday born dob geboren nacimiento naissance",
    ),
    PiiKind(
        "street_address",
        rf"[0-9](?<![\w.,-].)[0-9]{{0,4}}(?: {_CAPITALISED_WORD}){{1,3}} {any_of(STREET_WORDS)}(?!\p{{L}})",
        needs=_DIGIT,
        is_well_formed=_make_regex_validator(good=r"\A[1-9]"),
        cues="address deliver live lives living resides ship",
    ),
    PiiKind(
        "spelled_email",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]++)++",
        needs=r"[(\[][Aa][Tt][)\]]",
        is_well_formed=_make_regex_validator(good=r"[A-Za-z]{2}\z"),
        personal=rf"(?i)[)\]] ?{any_of(MAIL_PROVIDERS)}\b",
        public=rf"(?i)\A{any_of(ROLE_MAILBOXES)} ?[(\[]",
        cues="contact email mail write",
    ),
    PiiKind(
        "name",
        # Two or three capitalised words. A title or given name after some other word starts a new phrase.
        rf"(?={_CAPITALISED_WORD} \p{{Lu}})(?<!\p{{L}})(?!{any_of(TITLES)} )"
        rf"(?:{any_of(GIVEN_NAMES)}(?: {_CAPITALISED_WORD}){{1,2}}"
        rf"|{_CAPITALISED_WORD}(?: (?!{any_of(GIVEN_NAMES + ' ' + TITLES)} ){_CAPITALISED_WORD}){{1,2}})",
        personal=rf"\A{any_of(GIVEN_NAMES)} ",
        public=rf"\b{any_of(NON_PERSON_ENTITY_WORDS)}\b",
        cues=f"{TITLES} name patient signed",
    ),
)
