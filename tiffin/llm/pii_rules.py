"""Rules that extract candidate PII spans, and labelers (labeling functions) that vote on them.

The patterns are Java regular expressions. They use possessive quantifiers and match only from the
start of a character run, so they take linear time and avoid stack overflows on any input.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    conv,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
)

# Gazetteers, in lower case.
GIVEN_NAMES = """
    ahmed alice ana andrew anna anne antonio barbara bob carlos carmen charles claire daniel david
    elena elizabeth emily emma fatima george hans isabel james jane jean jennifer jessica john jose
    joseph juan julia karen klaus laura linda lisa lucas luis maria marie mark mary michael mohammed
    nancy olga olivia patricia paul peter pierre priya richard robert sarah sophie stefan susan
    thomas wei william"""
FAMILY_NAMES = """
    anderson becker bernard brown chen clark davis doe dubois dupont fernandez fischer garcia
    gonzalez harris hernandez ivanov jackson johnson jones khan kim kumar lee lewis lopez martin
    martinez meyer miller moore moreau müller nguyen patel perez robinson rodriguez rossi sanchez
    schmidt schneider silva singh smith taylor thompson wagner walker wang weber williams wilson"""
STREET_TYPES = (
    "ave avenue blvd boulevard court drive lane place rd road square st street way"
)
ORGANISATION_WORDS = """
    airport association bank college commons company foundation hospital institute license museum
    park school university"""
TOP_LEVEL_DOMAINS = (
    "au br ca ch cn com de edu es eu fr gov in info io it jp net nl org ru uk us"
)
ROLE_MAILBOXES = "abuse admin info no-reply noreply postmaster sales support webmaster"
CARD_ISSUER_PREFIXES = "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 6011 62 65"
IBAN_COUNTRIES = "at be ch de dk es fi fr gb ie it lu nl no pl pt se"

# Keywords indicating that the following number or name is not PII.
NON_PII_KEYWORDS = (
    "build doi invoice isbn model order part release serial sku tracking version"
)

# Number of characters before and after a span that are available to the context labelers.
CONTEXT_BEFORE = 40
CONTEXT_AFTER = 2


def regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


@dataclass(frozen=True)
class Rule:
    """Defines candidate spans of one ``kind``: the leftmost non-overlapping ``pattern`` matches.

    Every match contains ``trigger``, which serves as a cheap prefilter. For a ``base`` rule, all
    matches that pass ``check`` are reported regardless of the classifier's prediction. The other
    fields configure the labelers; a labeler abstains if its field is unset.
    """

    kind: str
    pattern: str
    trigger: str
    cues: str
    base: bool = False
    shape: str | None = None
    check: Callable[[Column], Column] | None = None
    known_start: str | None = None
    known_end: str | None = None
    impersonal: str | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(_extract_digits(value)), ""), weight_digit)
    has_valid_checksum = (
        aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    )
    return when(
        length(_extract_digits(value)).between(12, 19), has_valid_checksum
    ).otherwise(False)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _has_valid_octets(value: Column) -> Column:
    octet_pattern = r"\A0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)\z"
    return forall(split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


_MAILBOX = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+"
_EMAIL_KEYWORDS = "contact correo courriel e-mail email mail mailto reach write"
_PHONE_KEYWORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_HOST_KEYWORDS = "address client host ip login"

# Spans with the same start offset are sorted by the order in which their kinds first appear here.
RULES = (
    Rule(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        cues=_EMAIL_KEYWORDS,
        base=True,
        shape=r"[A-Za-z0-9][^@]{0,63}@[^@]{1,250}\.[A-Za-z]{2,24}",
        known_start=rf"{regex_alternation(GIVEN_NAMES)}(?![a-z])",
        known_end=rf"\.{regex_alternation(TOP_LEVEL_DOMAINS)}",
        impersonal=rf"\A{regex_alternation(ROLE_MAILBOXES)}@",
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        trigger="[0-9]",
        cues=_HOST_KEYWORDS,
        base=True,
        shape=r"[1-9][0-9]{0,2}(\.(0|[1-9][0-9]{0,2})){3}",
        check=_has_valid_octets,
        impersonal=r"\A(0|127|255)\.",
    ),
    Rule(
        "card",
        r"[0-9](?:[ -]?+[0-9]){11,}+",
        trigger="[0-9]",
        cues="amex card carte credit debit karte mastercard tarjeta visa",
        base=True,
        shape=r"[0-9]{4}([ -]?)([0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})",
        check=_passes_luhn,
        known_start=regex_alternation(CARD_ISSUER_PREFIXES),
    ),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        trigger="[0-9]",
        cues=_PHONE_KEYWORDS,
        base=True,
        shape=r"\+[1-9]([ .-]?\(?[0-9]\)?){8,14}",
        check=lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    Rule(
        "email",
        rf"(?i)(?<!{_MAILBOX}){_MAILBOX}++(?: at | ?[(\[]at[)\]] ?)[a-z0-9-]++"
        r"(?:(?: dot | ?[(\[]dot[)\]] ?)[a-z0-9-]++)++",
        trigger=r"(?i)[ (\[]dot",
        cues=_EMAIL_KEYWORDS,
        shape=r"(?i).{1,300}dot.{1,2}[a-z]{2,24}",
        known_start=rf"{regex_alternation(GIVEN_NAMES)}(?![a-z])",
        known_end=rf"\b{regex_alternation(TOP_LEVEL_DOMAINS)}",
        impersonal=rf"\A{regex_alternation(ROLE_MAILBOXES)}\b",
    ),
    Rule(
        "ip",
        r"(?i)(?<![0-9a-z:])[0-9a-f]{1,4}+(?:::?+[0-9a-f]{1,4}+){2,7}+",
        trigger=":",
        cues=_HOST_KEYWORDS,
        shape=r"[^:]+(:[^:]+){7}|[^:]+(:[^:]+)*:(:[^:]+)+",
        known_start="2[0-9a-f]{3}:",
    ),
    Rule(
        "phone",
        r"(?:\([0-9]{2,5}\) ?|(?<![0-9])[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
        trigger="[0-9]",
        cues=_PHONE_KEYWORDS,
        shape=r"(\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|\(?0[1-9].*",
        check=lambda value: length(_extract_digits(value)).between(10, 11),
        impersonal=r"\A\(?8(00|77|88)",
    ),
    Rule(
        "national_id",
        r"(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])",
        trigger="[0-9]",
        cues="security ssn taxpayer",
        shape="(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    ),
    Rule(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        trigger="[0-9]",
        cues="account compte cuenta iban konto",
        check=_passes_mod_97,
        known_start=regex_alternation(IBAN_COUNTRIES),
    ),
    Rule(
        "address",
        rf"(?<![0-9.,])[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,4}}+",
        trigger="[0-9]",
        cues="address adresse deliver dirección home lives ship",
        known_end=f" {regex_alternation(STREET_TYPES)}",
        impersonal=rf"\b{regex_alternation(ORGANISATION_WORDS)}\b",
    ),
    Rule(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}{{1,30}}+ {_CAPITALISED}(?!\p{{L}}| {_CAPITALISED})",
        trigger=" ",
        cues="dear dr frau herr madame monsieur mr mrs ms name patient regards señor señora signed",
        known_start=f"{regex_alternation(GIVEN_NAMES)} ",
        known_end=f" {regex_alternation(FAMILY_NAMES)}",
        impersonal=rf"\A(.+) \1\z|\b{regex_alternation(ORGANISATION_WORDS + ' ' + STREET_TYPES)}\z",
    ),
)

KINDS = tuple(dict.fromkeys(rule.kind for rule in RULES))
BASE_KINDS = tuple(rule.kind for rule in RULES if rule.base)


def dispatch_by_rule(build_expr: Callable[[Rule], Column | None]) -> Column:
    """Build a CASE expression on the ``rule`` index column; null if ``build_expr`` returns None."""
    case_expr = when(lit(False), None)
    for rule_index, rule in enumerate(RULES):
        if (rule_expr := build_expr(rule)) is not None:
            case_expr = case_expr.when(col("rule") == rule_index, rule_expr)
    return case_expr


def labeler_votes() -> dict[str, Column]:
    """Return each labeler's vote on a span's ``value`` and its ``before`` and ``after`` context.

    A vote is 1 for PII, -1 for non-PII and 0 to abstain.
    """
    value = col("value")
    before = lower("before")
    after = col("after")

    def matches(text: Column, template: str, pattern: str | None) -> Column | None:
        return None if pattern is None else text.rlike(template.format(pattern))

    def follows_keyword(keywords: str) -> Column:
        return before.rlike(
            rf"(?<!\p{{L}}){regex_alternation(keywords)}(?!\p{{L}})[^\n]{{0,24}}\z"
        )

    def vote(positive: Column | None = None, negative: Column | None = None) -> Column:
        votes = [
            when(cond, label)
            for cond, label in ((negative, -1), (positive, 1))
            if cond is not None
        ]
        return coalesce(*votes, lit(0))

    has_valid_format = dispatch_by_rule(
        lambda rule: matches(value, r"\A(?:{})\z", rule.shape)
    )
    passes_check = dispatch_by_rule(lambda rule: rule.check and rule.check(value))
    has_known_prefix = dispatch_by_rule(
        lambda rule: matches(lower(value), r"\A{}", rule.known_start)
    )
    has_known_suffix = dispatch_by_rule(
        lambda rule: matches(lower(value), r"{}\z", rule.known_end)
    )
    is_non_pii = dispatch_by_rule(
        lambda rule: matches(lower(value), "{}", rule.impersonal)
    )
    is_partial_token = before.rlike(r"(\w|[0-9][.-])\z") | after.rlike(
        r"\A(\w|[.-][0-9])"
    )
    return {
        "regex_shape": vote(has_valid_format, ~has_valid_format),
        "regex_check": vote(passes_check, ~passes_check),
        "gazetteer_start": vote(has_known_prefix),
        "gazetteer_end": vote(has_known_suffix),
        "gazetteer_impersonal": vote(negative=is_non_pii),
        "context_cue": vote(dispatch_by_rule(lambda rule: follows_keyword(rule.cues))),
        "context_impersonal": vote(negative=follows_keyword(NON_PII_KEYWORDS)),
        "context_boundary": vote(negative=is_partial_token),
    }


def span_features() -> dict[str, Column]:
    """Return the binary (0 or 1) features that the span classifier uses alongside the votes."""
    features = {
        "is_long": length("value") >= 16,
        "has_separator": col("value").rlike("[ -]"),
        "follows_colon": col("before").rlike(r"[:=] ?\z"),
        "is_enclosed": col("before").rlike(r"""[(<"']\z"""),
    }
    return {name: feature.cast("int") for name, feature in features.items()}
