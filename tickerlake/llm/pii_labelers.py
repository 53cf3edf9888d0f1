"""PII recognizers and the regex, gazetteer and context labeling functions that vote on matches.

All patterns run in linear time and constant stack space: quantifiers are possessive, and a match
cannot start in the middle of a run that has already failed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    length,
    lit,
    regexp_replace,
    sequence,
    substring,
    when,
)

from tickerlake.functions.binding import let

# Gazetteers: common given names, location and organization keywords, and well-known prefixes.
GIVEN_NAMES = (
    "ana anna antonio carlos carmen david elizabeth emma francisco hans james jane jean jennifer "
    "joão john josé juan julia klaus laura linda luis maria marie mary michael michel patricia "
    "paul pedro peter pierre robert sarah sophie stefan susan thomas ursula william"
)
NON_PERSON_WORDS = (
    "avenue bank city company corporation foundation inc institute license ltd public road street "
    "university"
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton yahoo"
ROLE_MAILBOXES = "admin info noreply postmaster sales support webmaster"
CARD_ISSUERS = "34 37 4 51 52 53 54 55 6011 65"
CALLING_CODES = "1 33 34 351 39 44 49 52 55 81 86 91"
PRIVATE_NETWORKS = r"0 10 127 169\.254 192\.168"
KEY_PREFIXES = "AIza AKIA ASIA ghp_ glpat- sk_live_ xoxb- xoxp-"

# Context words indicating that the following number or code is not PII.
IMPERSONAL_CUES = (
    "build checksum commit invoice isbn md5 order release serial sha1 sha256 version"
)
TITLES = "dear dr frau herr madame monsieur mr mrs ms prof señor señora sr sra"

_MAILBOX = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL = "[A-Za-z0-9-]++"
_DIGIT = "[0-9]"
_AT_SIGN_OR_BRACKET = r"[@(\[]"
_NEVER_MATCH = "(?!)"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$")


def _is_card(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            value = substring(digits, -position, 1).cast("int") * (2 - position % 2)
            return acc + when(value > 9, value - 9).otherwise(value)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return length(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(match), passes_luhn)


@dataclass(frozen=True)
class PatternRecognizer:
    """A regex-based recognizer for one kind of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern`` in texts that match the
    ``trigger`` prefilter. ``check`` validates a match's format, returning null if inconclusive. A
    valid match from a ``base`` recognizer is treated as PII regardless of the votes. ``listed``
    and ``unlisted`` are gazetteer patterns that vote for and against a match, and ``cues`` are
    context words that typically precede one.
    """

    kind: str
    pattern: str
    trigger: str
    check: Callable[[Column], Column]
    cues: str
    listed: str = _NEVER_MATCH
    unlisted: str = _NEVER_MATCH
    base: bool = False


_MAIL_CUES = "contact correo courriel e-mail email mail write"
_PHONE_CUES = (
    "call cell fax mobile phone tel telefon telefone telephone teléfono téléphone"
)

RECOGNIZERS = (
    PatternRecognizer(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++",
        trigger=_AT_SIGN_OR_BRACKET,
        check=lambda _: lit(True),
        cues=_MAIL_CUES,
        listed=rf"(?i)@{_any_of(MAIL_PROVIDERS)}\.|^{_any_of(GIVEN_NAMES)}\b",
        unlisted=rf"(?i)^{_any_of(ROLE_MAILBOXES)}@",
        base=True,
    ),
    PatternRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        trigger=_DIGIT,
        check=_is_ip,
        cues="address client host ip login",
        unlisted=rf"^{_any_of(PRIVATE_NETWORKS)}\.",
        base=True,
    ),
    PatternRecognizer(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        trigger=_DIGIT,
        check=_is_card,
        cues="amex card carte cartão karte mastercard tarjeta visa",
        listed=f"^(?={_any_of(CARD_ISSUERS)})(?:[0-9][ -]?){{15,16}}$",
        base=True,
    ),
    PatternRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger=_DIGIT,
        check=lambda match: length(_extract_digits(match)).between(10, 15),
        cues=_PHONE_CUES,
        listed=rf"^\+{_any_of(CALLING_CODES)}[ .(-]",
        base=True,
    ),
    PatternRecognizer(
        "email",
        rf"(?<!{_MAILBOX}){_MAILBOX}++ ?[(\[]at[)\]] ?{_DOMAIN_LABEL}"
        rf"(?:(?:\.| ?[(\[]dot[)\]] ?){_DOMAIN_LABEL})++",
        trigger=_AT_SIGN_OR_BRACKET,
        check=lambda _: lit(True),
        cues=_MAIL_CUES,
        listed=rf"(?i)\b{_any_of(MAIL_PROVIDERS)}\b",
    ),
    PatternRecognizer(
        "phone",
        r"(?<![0-9+])(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3,5}[ .-][0-9]{4}(?![0-9])",
        trigger=_DIGIT,
        check=lambda match: when(match.startswith("("), True),
        cues=_PHONE_CUES,
    ),
    PatternRecognizer(
        "national_id",
        r"(?<![0-9-])[0-9]{3}(?:-[0-9]{2}-[0-9]{4}|\.[0-9]{3}\.[0-9]{3}-[0-9]{2})(?![0-9-])",
        trigger=_DIGIT,
        check=lambda match: ~match.rlike("^(?:000|666|9..)-|-00-|-0000"),
        cues="cpf security ssn taxpayer",
    ),
    PatternRecognizer(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+",
        trigger=_DIGIT,
        check=lambda match: when(
            match.rlike(r"^[a-z]++(?:-[a-z]++)++-[0-9]++$"), False
        ),
        cues="apikey bearer key passwd password secret token",
        listed=f"^{_any_of(KEY_PREFIXES)}",
    ),
    PatternRecognizer(
        "name",
        rf"(?=\p{{Lu}})(?<!\pL)(?!(?iu:{_any_of(TITLES)}) )"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}",
        trigger=r" (?<=\p{Ll} )\p{Lu}",
        check=lambda match: when(match.rlike(r"(?<!\pL)(\pL++) \1(?!\pL)"), False),
        cues=f"{TITLES} name signed",
        listed=rf"(?iu)(?<!\pL){_any_of(GIVEN_NAMES)} ",
        unlisted=rf"(?i)\b{_any_of(NON_PERSON_WORDS)}\b",
    ),
)

KINDS = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))
LABELERS = ("form", "placeholder", "gazetteer", "context")


def votes(
    recognizer: PatternRecognizer, match: Column, left_context: Column
) -> dict[str, Column]:
    """Return each labeling function's vote on a match: 1 (PII), -1 (not PII) or 0 (abstain)."""

    def is_preceded_by(cues: str) -> Column:
        return left_context.rlike(
            rf"(?iu)(?<!\pL){_any_of(cues)}(?: (?:at|is|me|number|on|to))*\PL*$"
        )

    def vote(is_negative: Column, is_positive: Column) -> Column:
        return when(is_negative, -1).when(is_positive, 1).otherwise(0)

    labeler_votes = (
        coalesce(2 * recognizer.check(match).cast("int") - 1, lit(0)),
        vote(_extract_digits(match).rlike(r"([0-9])\1{6}|1234567"), lit(False)),
        vote(match.rlike(recognizer.unlisted), match.rlike(recognizer.listed)),
        vote(is_preceded_by(IMPERSONAL_CUES), is_preceded_by(recognizer.cues)),
    )
    return dict(zip(LABELERS, labeler_votes, strict=True))
