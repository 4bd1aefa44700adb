"""PII candidate detectors and their labeling functions, which vote 1 (positive), -1 (negative) or 0 (abstain).

Every pattern runs in time linear in the text length, and none uses the stack for repetition. A pattern that starts
with a repeated character class is tried only at the start of a run of that class, which yields the same matches.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    forall,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    split,
    substring_index,
    transform,
    when,
)

from trailspark.functions.expressions import bind_once
from trailspark.llm.columns import total

Test = Callable[[Column], Column]

# Gazetteers: common given names, mail providers, shared mailboxes, street suffixes, and
# well-known access key prefixes.
GIVEN_NAMES = """
    Adam Ahmed Alice Ana Andrew Anna Anne Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima Francisco Hans Isabel Jacques James Jan Jane Javier Jean Jennifer Jessica John
    José Joseph Juan Julia Karen Katarzyna Klaus Laura Linda Lucas Luis Manuel Maria María Marie Mark Martin Mary
    Michael Michel Mohammed Monika Nathalie Olivia Patricia Paul Peter Pierre Piotr Priya Richard Robert Sabine
    Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
""".split()
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton protonmail web yahoo yandex".split()
SHARED_MAILBOXES = (
    "admin contact info no-reply noreply postmaster sales support webmaster".split()
)
STREET_SUFFIXES = "Ave Avenue Blvd Boulevard Close Court Drive Lane Place Rd Road Square St Street Terrace".split()
KEY_PREFIXES = (
    "AIza AKIA ASIA gho_ ghp_ github_pat_ glpat- hf_ sk- sk_live_ xoxb- xoxp-".split()
)
IBAN_COUNTRIES = (
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE SK".split()
)

# Issuer prefixes of the major card networks, alone and combined with each network's valid number lengths.
CARD_ISSUERS = "2[2-7]|3[04-8]|4|5[1-5]|6[0245]"
ISSUED_CARD_PATTERN = (
    "4(?:.{12}|.{15}|.{18})|3[47].{13}|3[068].{12}|(?:2[2-7]|35|5[1-5]|6[0245]).{14}"
)

# Placeholder passwords used in documentation and templates.
PLACEHOLDER_PATTERN = (
    r"(?i)^(?:[$<{%].*|[*x.]+|pass|passwd|password|secret|changeme|example|your.*)$"
)

TITLES = "Dear|Dr|Frau|Herr|Madame|Miss|Mme|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora|Sr|Sra"
NON_PII_CUES = "build|checksum|commit|digest|invoice|isbn|md5|order|release|revision|serial|sha1|sha256|version"


def vote(in_favour: Column, against: Column | bool = False) -> Column:
    return when(in_favour, 1).when(lit(against), -1).otherwise(0)


def _regex_labeler(pattern: str, against: str | bool = False) -> Test:
    return lambda match: vote(
        match.rlike(pattern),
        match.rlike(against) if isinstance(against, str) else against,
    )


def _context_labeler(keywords: str) -> Test:
    """Build a labeler that votes 1 if the preceding text contains a keyword, else -1 if it contains a non-PII cue."""
    return _regex_labeler(
        rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})", rf"(?i)\b(?:{NON_PII_CUES})\b"
    )


def _alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _guarded_alternation(words: list[str]) -> str:
    """Build an `_alternation` for scanning whole texts, with a first-character lookahead to skip other positions."""
    first_chars = "".join(sorted({word[0] for word in words}))
    return f"(?=[{first_chars}]){_alternation(words)}"


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_ipv6(match: Column) -> Column:
    """Check for eight groups, or two to seven groups with exactly one `::`."""
    groups, double_colons = (
        regexp_count(match, lit(pattern)) for pattern in ("[^:]+", ":(?=:)")
    )
    return ((double_colons == 0) & (groups == 8)) | (
        (double_colons == 1) & groups.between(2, 7)
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(8, 15)


def _is_card(match: Column, min_digits: int = 16) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    def is_valid(digits: Column) -> Column:
        return length(digits).between(min_digits, 19) & (
            total(transform(split(digits, ""), luhn_term)) % 10 == 0
        )

    return bind_once(reverse(_extract_digits(match)), is_valid)


def _is_iban(match: Column) -> Column:
    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)", "$2$1")
    values = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    return (
        aggregate(
            values,
            lit(0),
            lambda acc, v: (acc * when(v < 10, 10).otherwise(100) + v) % 97,
        )
        == 1
    )


class Detector(NamedTuple):
    """Generates candidate spans by matching `pattern` in texts that pass the cheaper prefilter regex `needs`.

    `regex` and `gazetteer` vote on the match, and `context` on the preceding text. When the format alone confirms
    or rules out a match, as with a checksum, `settled` returns 1 or -1 and overrides the votes.
    """

    kind: str
    needs: str
    pattern: str
    regex: Test
    gazetteer: Test
    context: Test
    settled: Test = lambda _: lit(0)


_CARD_CUES = _context_labeler(
    "amex|card|carte|credit|debit|karte|mastercard|tarjeta|visa"
)
_HOST_CUES = _context_labeler("address|client|host|ip|server")
_SECRET_CUES = _context_labeler(
    "apikey|auth|bearer|credential|key|passwd|password|secret|token"
)
_PHONE_CUES = _context_labeler(
    "call|cell|fax|mobile|móvil|phone|tel|tél|telefon|teléfono|telephone|téléphone"
)

DEFAULT_DETECTORS = (
    Detector(
        "email",
        needs="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        regex=_regex_labeler(r"\.[A-Za-z]{2,24}$", against=True),
        gazetteer=_regex_labeler(
            rf"(?i)@{_alternation(MAIL_PROVIDERS)}[0-9]*\.",
            against=f"(?i)^{_alternation(SHARED_MAILBOXES)}@",
        ),
        context=_context_labeler("contact|correo|courriel|email|mail|mailto|write"),
        settled=lambda _: lit(1),
    ),
    Detector(
        "ip",
        needs="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        regex=lambda match: vote(_is_ip(match), against=True),
        gazetteer=lambda match: -vote(match.rlike(r"^(?:0|127|255)\.")),
        context=_HOST_CUES,
        settled=lambda match: vote(_is_ip(match), against=True),
    ),
    Detector(
        "card",
        needs="[0-9]",
        pattern="[0-9](?:[ -]?[0-9]){12,}+",
        regex=lambda match: vote(_is_card(match, min_digits=13), against=True),
        gazetteer=_regex_labeler(f"^(?:{CARD_ISSUERS})", against=True),
        context=_CARD_CUES,
        settled=lambda match: vote(
            _is_card(match), against=~_is_card(match, min_digits=13)
        ),
    ),
    Detector(
        "phone",
        needs="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        regex=lambda match: vote(_is_phone(match), against=True),
        gazetteer=_regex_labeler(
            r"^\+(?:1|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-5])[ (-].{7}",
            against=r"^\+0",
        ),
        context=_PHONE_CUES,
        settled=lambda match: vote(_is_phone(match)),
    ),
    # Match cards next to an expiry date or other number, where the full digit run would fail the checksum.
    Detector(
        "card",
        needs="[0-9]",
        pattern=rf"(?=[2-6])(?<![\w.])(?={CARD_ISSUERS})[0-9]{{4}}"
        r"(?:[0-9]{9,15}+|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})(?!\w)",
        regex=lambda match: vote(_is_card(match, min_digits=13), against=True),
        gazetteer=lambda match: vote(
            _extract_digits(match).rlike(f"^(?:{ISSUED_CARD_PATTERN})$"), against=True
        ),
        context=_CARD_CUES,
        settled=lambda match: -vote(~_is_card(match, min_digits=13)),
    ),
    Detector(
        "ipv6",
        needs=":",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?::{1,2}+[0-9A-Fa-f]{1,4}+){1,7}+(?!\w|:\w)",
        regex=lambda match: vote(_is_ipv6(match) & match.rlike("[0-9]"), against=True),
        gazetteer=_regex_labeler(
            "(?i)^(?:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80):", against=True
        ),
        context=_HOST_CUES,
        settled=lambda match: -vote(~_is_ipv6(match)),
    ),
    Detector(
        "local_phone",
        needs="[0-9]",
        pattern=r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![.-]?[0-9])",
        regex=_regex_labeler(
            r"^(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[2-9][0-9]{2}-",
            against=r"^\(?[01]",
        ),
        gazetteer=lambda match: -vote(match.rlike(r"^\(?8(?:00|33|44|55|66|77|88)")),
        context=_PHONE_CUES,
    ),
    Detector(
        "national_id",
        needs="[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        regex=_regex_labeler("^...-(?!00)..-(?!0000)", against=True),
        gazetteer=lambda match: -vote(match.rlike("^(?:000|666|9)")),
        context=_context_labeler("social security|ssn|taxpayer"),
    ),
    Detector(
        "iban",
        needs="[0-9]",
        pattern=r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        regex=lambda match: vote(_is_iban(match), against=True),
        gazetteer=_regex_labeler(f"^{_alternation(IBAN_COUNTRIES)}", against=True),
        context=_context_labeler("account|bank|compte|cuenta|iban|konto"),
    ),
    Detector(
        "secret",
        needs="[0-9]",
        pattern=r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        regex=_regex_labeler(
            "^[0-9a-f]{32,}+$|^(?=.*[a-z])(?=.*[A-Z])(?:[^0-9]*+[0-9]){4}",
            against="[a-z]{3}[_-][a-z]{3}",
        ),
        gazetteer=_regex_labeler(
            f"^{_alternation(KEY_PREFIXES)}", against="(?i)placeholder|xxxxxx|000000"
        ),
        context=_SECRET_CUES,
    ),
    # Randomly generated keys may contain no digits.
    Detector(
        "secret",
        needs=_guarded_alternation(KEY_PREFIXES),
        pattern=rf"(?<![\w-]){_alternation(KEY_PREFIXES)}[A-Za-z_-]{{16,}}+(?!\w)",
        regex=_regex_labeler("^....(?:[^A-Z]*+[A-Z]){4}", against=True),
        gazetteer=lambda match: -vote(match.rlike("(?i)example|placeholder|xxxxxx")),
        context=_SECRET_CUES,
    ),
    Detector(
        "private_key",
        needs="PRIVATE KEY-----",
        pattern=r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,16}PRIVATE KEY-----",
        regex=_regex_labeler("[A-Za-z0-9+/]{40}", against=True),
        gazetteer=_regex_labeler(
            r"-----(?:\s|\\n)*+(?:MII|MIG|MHc|MC4|b3BlbnNzaC1rZXk)"
        ),
        context=_SECRET_CUES,
    ),
    Detector(
        "login",
        needs="://",
        pattern=r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)",
        regex=_regex_labeler(":.{4}"),
        gazetteer=lambda match: -vote(
            substring_index(match, ":", -1).rlike(PLACEHOLDER_PATTERN)
        ),
        context=_context_labeler(
            "amqp|ftp|mongodb|mysql|postgres|postgresql|redis|sftp|smtp"
        ),
        settled=lambda match: -vote(
            substring_index(match, ":", -1).rlike(PLACEHOLDER_PATTERN)
        ),
    ),
    Detector(
        "address",
        needs="[0-9]",
        pattern=rf"(?<![\w.-])[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} {_alternation(STREET_SUFFIXES)}(?!\p{{L}})",
        regex=_regex_labeler("^(?!(?:19|20)[0-9]{2} )[1-9]", against=True),
        gazetteer=_regex_labeler("(?:Avenue|Boulevard|Lane|Road|Street)$"),
        context=_context_labeler("address|deliver|live|lives|resides|ship"),
    ),
    Detector(
        "name",
        needs=r" \p{Lu}",
        pattern=rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{TITLES})(?: \p{{Lu}}\p{{Ll}}++)++",
        regex=lambda match: -vote(match.rlike(r"^(\S++) \1(?!\S)|^(?:\S++ ){3}")),
        gazetteer=lambda match: vote(substring_index(match, " ", 1).isin(GIVEN_NAMES)),
        context=_regex_labeler(
            rf"(?<!\p{{L}})(?:{TITLES}|[Nn]ame(?: is)?|[Ss]igned(?: by)?|[Rr]egards|[Ss]incerely)\W{{1,3}}$"
        ),
    ),
)
