"""PII candidate detection, with votes from regex, gazetteer and context labeling functions.

Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain). The patterns use possessive quantifiers and
start only where a match is possible, so each runs in linear time and constant stack on any input.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradframe.functions.arrays import let
from gradframe.llm.lexicon import mean_weight
from gradframe.llm.spans import prefix_scan

CONTEXT_CHARS = 40
LABELERS = ("regex", "gazetteer", "context")
SHAPE_FEATURES = ("touches_a_word", "follows_a_colon", "has_separators")

# Gazetteers: common email providers, role-based mailboxes, non-routable networks, card issuer
# prefixes, toll-free area codes, access token prefixes, street types, common given names,
# words that indicate a non-person entity, titles, and generic salutations.
MAIL_PROVIDERS = "aol|gmail|gmx|hotmail|icloud|outlook|proton|yahoo"
ROLE_MAILBOXES = "admin|info|no-reply|noreply|postmaster|sales|support|webmaster"
PRIVATE_NETWORKS = r"0|10|127|169\.254|192\.168|255"
CARD_ISSUERS = "34|37|4|51|52|53|54|55|6011|65"
TOLL_FREE = "800|833|844|855|866|877|888"
TOKEN_PREFIXES = "AIza|AKIA|ghp_|glpat-|sk-|sk_live_|xoxb-|xoxp-"
STREET_TYPES = "Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|St|Street|Way"
GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Anna|Anne|Antonio|Barbara|Bob|Carlos|Carmen|Charles|Daniel|David|Elizabeth|"
    "Emma|Fatima|Hans|Ivan|James|Jane|Jean|Jennifer|John|José|Joseph|Juan|Julia|Laura|Linda|Luis|"
    "Maria|Marie|María|Mary|Michael|Mohammed|Olga|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|"
    "Sophie|Susan|Thomas|Wei|William"
)
NON_PERSON_WORDS = (
    "Airport|Avenue|Bank|City|College|Commons|Company|Foundation|Inc|Institute|License|Ltd|Museum|"
    "Park|Public|River|Road|School|Software|States|Street|The|University"
)
TITLES = "Dear|Dr|Mr|Mrs|Ms|Prof"
GENERIC_ADDRESSEES = (
    "All|Colleague|Customer|Diary|Editor|Friend|Madam|Member|Reader|Sir|Team|User"
)

OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TWO_WORDS_AT_MOST = r"(?:\P{L}+\p{L}+){0,2}\P{L}*"
OBFUSCATED_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"

# Positive and negative cue words, matched in the context just before a candidate.
NUMBER_LABELS = "build|invoice|isbn|order|release|section|serial|sku|tracking|version"
CONTEXT_CUES = {
    "email": ("contact|e-?mail|mailto|reach|write", "for example|placeholder"),
    "ip": ("address|client|from|host|ip|ipv6|login", NUMBER_LABELS),
    "card": ("amex|card|credit|debit|mastercard|visa", NUMBER_LABELS),
    "phone": ("call|cell|fax|mobile|phone|tel|telephone", NUMBER_LABELS),
    "national_id": ("social security|ssn|taxpayer", NUMBER_LABELS),
    "secret": (
        "bearer|key|passwd|password|secret|token",
        "checksum|commit|digest|md5|sha|uuid",
    ),
    "address": (
        "address|deliver|home|lives?|resides?|ship",
        "headquarters|museum|office|store",
    ),
    "person": (
        "dear|dr|mr|mrs|ms|name|patient|signed|sincerely",
        "brand|city|company|product",
    ),
}


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        scaled = digit.cast("int") * (1 + i % 2)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), passes_luhn
    ).otherwise(False)


@dataclass(frozen=True)
class PiiDetector:
    """A candidate pattern for one PII type, with its regex and gazetteer labeling rules.

    ``well_formed`` may return null to abstain. Well-formed candidates from a ``base`` detector are
    PII regardless of other votes. The pattern only runs on texts containing one of ``needs``, or a
    digit if ``needs_digit`` is set.
    """

    kind: str
    pattern: str
    well_formed: Callable[[Column], Column] = lambda _: F.lit(True)
    listed: str | None = None
    excluded: str | None = None
    needs: tuple[str, ...] = ("",)
    needs_digit: bool = False
    base: bool = False


FINDERS = (
    PiiDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        listed=rf"(?i)@(?:{MAIL_PROVIDERS})\.",
        excluded=f"(?i)^(?:{ROLE_MAILBOXES})@",
        needs=("@",),
        base=True,
    ),
    PiiDetector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        excluded=rf"^(?:{PRIVATE_NETWORKS})\.",
        needs_digit=True,
        base=True,
    ),
    PiiDetector(
        "card",
        "[0-9](?:[ -]?[0-9]){11,}+",
        _is_card_number,
        listed=f"^(?=(?:[0-9][ -]?){{15,16}}$)(?:{CARD_ISSUERS})",
        needs_digit=True,
        base=True,
    ),
    PiiDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        excluded=rf"^\+1[ (.-]*(?:{TOLL_FREE})",
        needs=("+",),
        base=True,
    ),
    PiiDetector(
        "email",
        rf"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:{OBFUSCATED_DOT}[\w-]++)++",
        listed=f"(?i){MAIL_PROVIDERS}",
        excluded=rf"(?i)^(?:{ROLE_MAILBOXES})\b",
        needs=("[at]", "(at)"),
    ),
    PiiDetector(
        "ip",
        r"(?<![\w:])\p{XDigit}{4}(?:::?\p{XDigit}{1,4}){2,7}+(?!\w|:\w)",
        lambda value: value.rlike("::|(?::[^:]+){7}"),
        excluded="(?i)^fe80",
        needs=(":",),
    ),
    # Catches card numbers next to other digits, which break the base detector's Luhn check.
    PiiDetector(
        "card",
        "(?<![0-9])[3-6](?:[0-9]{14,15}|[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])",
        _is_card_number,
        needs_digit=True,
    ),
    PiiDetector(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        lambda value: F.when(value.rlike("[(.-]"), True),
        excluded=rf"^\(?(?:{TOLL_FREE})",
        needs_digit=True,
    ),
    PiiDetector(
        "national_id",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        needs_digit=True,
    ),
    PiiDetector(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        lambda value: F.when(~value.rlike("[A-Za-z]"), False),
        listed=f"^(?:{TOKEN_PREFIXES})",
        needs_digit=True,
    ),
    PiiDetector(
        "address",
        r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        lambda value: F.when(value.startswith("0"), False),
        listed=rf" (?:{STREET_TYPES})(?: |$)",
        needs_digit=True,
    ),
    PiiDetector(
        "person",
        r"\p{Lu}\p{Ll}++(?= \p{Lu})"
        f"(?<!Call|Contact|Hello|Hi|Patient|{TITLES})"
        r"(?: \p{Lu}\p{Ll}++)++",
        lambda value: F.when(value.rlike("(?: [^ ]+){4}"), False),
        listed=f"(?:^| )(?:{GIVEN_NAMES}) ",
        excluded=f"(?:^| )(?:{NON_PERSON_WORDS})(?: |$)",
    ),
    # Single-word names must follow a title, since every sentence starts with a capitalized word.
    PiiDetector(
        "person",
        rf"\p{{Lu}}(?<=\b(?:{TITLES})\.? .)\p{{L}}*+(?:['-]\p{{Lu}}\p{{L}}*+)*+(?! \p{{Lu}}\p{{Ll}})",
        lambda value: ~value.rlike(rf"^(?:.|{TITLES}|{GENERIC_ADDRESSEES})s?$"),
        listed=f"^(?:{GIVEN_NAMES})$",
        excluded=f"^(?:{TITLES}|{GENERIC_ADDRESSEES}|{NON_PERSON_WORDS})s?$",
        needs=tuple(TITLES.split("|")),
    ),
)


def _vote(
    value: Column, positive_pattern: str | None, negative_pattern: str | None
) -> Column:
    def matches(pattern: str | None) -> Column:
        return value.rlike(pattern).cast("int") if pattern else F.lit(0)

    return matches(positive_pattern) - matches(negative_pattern)


def _build_features(
    detector: PiiDetector, value: Column, before: Column, after: Column
) -> Column:
    """Build the feature vector: the ``LABELERS`` votes followed by the ``SHAPE_FEATURES`` flags."""
    cues = (
        rf"(?i)(?<!\p{{L}})(?:{words}){TWO_WORDS_AT_MOST}$"
        for words in CONTEXT_CUES[detector.kind]
    )
    adjacent_chars = F.concat(F.right(before, F.lit(1)), after)
    return F.array(
        F.zeroifnull(2 * detector.well_formed(value).cast("int") - 1),
        _vote(value, detector.listed, detector.excluded),
        _vote(before, *cues),
        adjacent_chars.rlike(r"[\p{L}_/]").cast("int"),
        before.rlike(r"[:=]\W{0,3}$").cast("int"),
        value.rlike("[ ().-]").cast("int"),
    )


def _extract_name_words(detector: PiiDetector, value: Column) -> Column:
    """Return the first and last word of a person's name, or an empty array for other PII types."""
    if detector.kind != "person":
        return F.array().cast("array<string>")
    return F.array_distinct(
        F.array(*(F.substring_index(value, " ", side) for side in (1, -1)))
    )


def _detect_candidates(detector_idx: int, text: Column, has_digit: Column) -> Column:
    detector = FINDERS[detector_idx]

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def to_candidate(end: Column, i: Column) -> Column:
            before = F.right(
                F.concat_ws("", F.get(matches, i - 1), gaps[i]), F.lit(CONTEXT_CHARS)
            )
            after = F.substring(gaps[i + 1], 1, 1)
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(detector_idx).alias("finder"),
                end.alias("end"),
                _build_features(detector, matches[i], before, after).alias("evidence"),
                _extract_name_words(detector, matches[i]).alias("words"),
            )

        offset_deltas = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(offset_deltas, operator.add), to_candidate)

    def locate_matches(matches: Column) -> Column:
        candidates = let(
            F.split(text, detector.pattern),
            lambda gaps: build_candidates(matches, gaps),
        )
        return F.when(F.size(matches) > 0, candidates)

    has_substring = reduce(operator.or_, map(text.contains, detector.needs))
    prefilter = has_digit if detector.needs_digit else has_substring
    return F.when(
        prefilter,
        let(F.regexp_extract_all(text, F.lit(detector.pattern), 0), locate_matches),
    )


def _add_gazetteer_vote(candidate: Column, names: Collection[str]) -> Column:
    """Change a gazetteer abstention to a positive vote if a candidate word is in ``names``."""
    has_known_name = mean_weight(candidate["words"], dict.fromkeys(names, 1)) > 0

    def update_vote(vote: Column, i: Column) -> Column:
        abstains = (i == LABELERS.index("gazetteer")) & (vote == 0)
        return F.when(abstains & has_known_name, 1).otherwise(vote)

    return candidate.withField(
        "evidence", F.transform(candidate["evidence"], update_vote)
    )


def find_candidates(text: Column, names: Collection[str] = ()) -> Column:
    """Return all candidates as a sorted array of ``(start, finder, end, evidence, words)``."""

    def run_detectors(has_digit: Column) -> Column:
        per_detector = F.array(
            *(_detect_candidates(i, text, has_digit) for i in range(len(FINDERS)))
        )
        return F.sort_array(F.flatten(F.array_compact(per_detector)))

    candidates = let(text.rlike("[0-9]"), run_detectors)
    return (
        F.transform(candidates, lambda c: _add_gazetteer_vote(c, names))
        if names
        else candidates
    )
