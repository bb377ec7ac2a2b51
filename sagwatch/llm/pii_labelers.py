"""PII candidate extraction, and the labelers that vote on each candidate.

Everything here is Spark SQL. A rule can reference the candidate's ``value``, its ``digits``, and the text ``before``
and ``after`` it. The patterns are possessive and anchored at the start of a run, so long runs of letters or
digits take linear time without growing the stack. These optimisations do not change what the patterns match.
"""

from dataclasses import dataclass

from sagwatch.llm.corpus import bind

CONTEXT_CHARS = 32


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given names, street words, mail providers, role accounts and access key prefixes.
GIVEN_NAMES = _regex_alternation("""
    Ahmed Alice Ana Andrea Anna Antonio Barbara Bob Carlos Carmen Charles Chen Claire Daniel David Elena Elizabeth
    Emily Emma Fatima Francisco Hans Isabel James Jane Javier Jean Jennifer Jessica John Jose José Joseph Juan Julia
    Karen Klaus Laura Li Linda Lucas Luis Maria Marie Mark Mary María Michael Michel Mohammed Nathalie Olivia Patricia
    Paul Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang Yuki
""")
NON_NAME_WORDS = _regex_alternation(
    "Bank City Company Corporation Foundation Institute License New North Public South The University"
)
STREET_WORDS = _regex_alternation(
    "Avenida Avenue Boulevard Calle Court Drive Lane Place Road Rue Square Strasse Street Way"
)
MAIL_PROVIDERS = _regex_alternation(
    "aol gmail gmx hotmail icloud mail outlook proton yahoo"
)
ROLE_ACCOUNTS = _regex_alternation(
    "admin info no-reply noreply postmaster sales support webmaster"
)
KEY_PREFIXES = _regex_alternation("AIza AKIA eyJ ghp_ glpat- sk- sk_ xox")

# Context cues: words that precede a person's name, and words after which a number is rarely PII.
TITLES = _regex_alternation(
    "contact dear dr frau hello herr hi madame monsieur mr mrs ms name prof señor señora signed"
)
IMPERSONAL_CUES = _regex_alternation(
    "build checksum commit invoice isbn order part release serial sha sku ticket version"
)

_HAS_DIGIT = "has_digit"
_MAIL_CUES = _regex_alternation("contact correo courriel e-?mail mail write")
_PHONE_CUES = _regex_alternation(
    "call cell fax mobile phone tel telefon teléfono téléphone"
)
_IP_CUES = _regex_alternation("address client host ip login")
_CARD_CUES = _regex_alternation(
    "account amex card carte credit debit karte konto mastercard tarjeta visa"
)
_CARD_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|62|65)"
_CARD_SHAPE = r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$"
_LOCAL_PART = r"[A-Za-z0-9._%+-]"

_LUHN_SUM = """aggregate(
    transform(split(reverse(digits), ''), (digit, i) -> int(digit) * (1 + i % 2)),
    0, (total, term) -> total + if(term > 9, term - 9, term))"""
_IBAN_REMAINDER = """aggregate(
    transform(split(replace(concat(substr(value, 5), left(value, 4)), ' '), ''), c -> int(conv(c, 36, 10))),
    0, (rest, n) -> (rest * if(n > 9, 100, 10) + n) % 97)"""


@dataclass(frozen=True)
class CandidateFinder:
    """Extraction rules for one kind of PII. ``needs`` is a cheap prefilter that any text with a match must pass.

    A ``base`` kind is decided by its ``valid`` rule alone. For other kinds that rule is one vote, and null
    abstains. The remaining fields are labeler patterns: the typical format (``shape``), positive and negative
    gazetteer entries (``known`` and ``harmless``), and preceding context words (``cues``).
    """

    kind: str
    pattern: str
    needs: str = _HAS_DIGIT
    base: bool = False
    valid: str | None = None
    shape: str | None = None
    known: str | None = None
    harmless: str | None = None
    cues: str | None = None

    def votes(self) -> dict[str, str]:
        """Return SQL for each labeler's vote: 1 for PII, -1 for not PII, 0 to abstain."""

        def vote_sql(expr: str, positive: str | None, negative: str | None) -> str:
            cases = [
                f"WHEN {expr} RLIKE r'{pattern}' THEN {vote}"
                for pattern, vote in ((negative, -1), (positive, 1))
                if pattern
            ]
            return f"CASE {' '.join(cases)} ELSE 0 END" if cases else "0"

        def whole_word_regex(words: str) -> str:
            return rf"(?iu)(?<!\pL){words}(?!\pL)"

        return {
            "validity": (
                f"coalesce(2 * int({self.valid}) - 1, 0)" if self.valid else "0"
            ),
            "shape": vote_sql("value", self.shape, None),
            "gazetteer": vote_sql("value", self.known, self.harmless),
            "context": vote_sql(
                "before",
                whole_word_regex(self.cues),
                whole_word_regex(IMPERSONAL_CUES) + r"(?: no| number)?\W*$",
            ),
            "boundary": vote_sql("concat(right(before, 1), after)", None, r"[\pL\pN]"),
        }


FINDERS = (
    CandidateFinder(
        "email",
        rf"(?:(?<!{_LOCAL_PART})|\G){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(body, '@')",
        base=True,
        shape=r"\.[A-Za-z]{2,6}$",
        known=rf"(?i)@{MAIL_PROVIDERS}",
        harmless=rf"(?i)^{ROLE_ACCOUNTS}@",
        cues=_MAIL_CUES,
    ),
    CandidateFinder(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        base=True,
        valid=r"forall(split(value, r'\.'), part -> double(part) <= 255)",
        shape=r"^(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}$",
        harmless=r"^(?:0|127|255)\.",
        cues=_IP_CUES,
    ),
    CandidateFinder(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        base=True,
        valid=f"if(length(digits) BETWEEN 13 AND 19, {_LUHN_SUM} % 10 = 0, false)",
        shape=_CARD_SHAPE,
        known=_CARD_ISSUERS,
        cues=_CARD_CUES,
    ),
    CandidateFinder(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        base=True,
        valid="length(digits) BETWEEN 9 AND 15",
        shape=r"^\+[1-9][0-9]{0,2}[ .-]",
        known=r"^\+(?:1|33|34|44|49|52|81|86|91)",
        cues=_PHONE_CUES,
    ),
    CandidateFinder(
        "spelled_email",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs="contains(body, '[at]') OR contains(body, '(at)')",
        shape=r"\W[A-Za-z]{2,6}$",
        known=rf"(?i)at[\])] ?{MAIL_PROVIDERS}",
        harmless=rf"(?i)^{ROLE_ACCOUNTS}\b",
        cues=_MAIL_CUES,
    ),
    CandidateFinder(
        "ipv6",
        r"(?<![\w:])(?:\p{XDigit}{1,4}::?){3,7}\p{XDigit}{1,4}(?![\w:])",
        needs="has_digit AND contains(body, ':')",
        shape=r"::|^(?:\p{XDigit}+:){7}",
        known=r"^2\p{XDigit}{3}:",
        cues=_IP_CUES,
    ),
    CandidateFinder(
        "local_phone",
        r"(?<![0-9])(?:\([0-9]{2,5}\)|[0-9]{2,5})[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
        shape=r"^\(?[2-9][0-9]{2}\)?[ .-][0-9]{3}[.-][0-9]{4}$",
        harmless=r"^\(?8(?:00|88)\D",
        cues=_PHONE_CUES,
    ),
    CandidateFinder(
        "account",
        r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){1,3}[0-9]{0,3}(?![0-9])",
        valid=f"if(length(digits) >= 13, {_LUHN_SUM} % 10 = 0, NULL)",
        cues=_CARD_CUES,
    ),
    CandidateFinder(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        valid=f"{_IBAN_REMAINDER} = 1",
        known=r"^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL|PL|PT)",
        cues=_regex_alternation("account bank iban konto transfer"),
    ),
    CandidateFinder(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        valid=r"NOT value RLIKE '^(000|666|9)|-00-|0000$'",
        cues=_regex_alternation("id insurance security ssn"),
    ),
    CandidateFinder(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        cues=_regex_alternation("birth birthday born dob geboren nacid[ao] née?"),
    ),
    CandidateFinder(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        shape=r"^(?:\p{XDigit}{32}|\p{XDigit}{40}|\p{XDigit}{64})$",
        known=f"^{KEY_PREFIXES}",
        cues=_regex_alternation("apikey bearer key passwd password secret token"),
    ),
    CandidateFinder(
        "address",
        r"(?<![0-9.,])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        known=rf"\b{STREET_WORDS}\b",
        shape=rf"{STREET_WORDS}$",
        cues=_regex_alternation("address adresse deliver dirección lives? ship"),
    ),
    CandidateFinder(
        "name",
        rf"(?=\p{{Lu}})(?<!\pL)(?!(?iu:{TITLES})\b)\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        needs=r"body RLIKE r' \p{Lu}(?<=\p{Ll} \p{Lu})'",
        known=rf"(?<!\pL){GIVEN_NAMES} ",
        harmless=rf"\b{NON_NAME_WORDS}\b",
        cues=TITLES,
    ),
)

KINDS = tuple(finder.kind for finder in FINDERS)
BASE_KINDS = tuple(finder.kind for finder in FINDERS if finder.base)
LABELERS = tuple(FINDERS[0].votes())

# Span classifier features in addition to the kind and the votes.
TRAITS = {
    "quoted": r"before RLIKE r'[\x22\x27]$'",
    "assigned": r"before RLIKE r'[:=]\W{0,2}$'",
    "long": "length(value) >= 16",
    "ends_clause": r"after RLIKE r'^[.,;\n]?$'",
}


def candidates_sql(text: str) -> str:
    """Return SQL for all candidates in a non-null text: ``kind, start, end, base, votes, traits``."""
    candidates = f"concat({', '.join(map(_matches_sql, FINDERS))})"
    return bind(text, "body", bind("body RLIKE '[0-9]'", _HAS_DIGIT, candidates))


def prefix_scan_sql(array_name: str, combine_template: str) -> str:
    """Return SQL for the running sum or maximum of an array variable. ``combine_template`` has two ``{}`` placeholders.

    Appending to an array copies it, so the scan instead doubles its stride over a logarithmic number of steps.
    """
    stride = "shiftleft(1, step)"
    scan_step = f"transform(so_far, (x, j) -> if(j < {stride}, x, {combine_template.format('x', f'so_far[j - {stride}]')}))"
    return f"aggregate(sequence(0, int(log2(size({array_name}) + 1))), {array_name}, (so_far, step) -> {scan_step})"


def _matches_sql(finder: CandidateFinder) -> str:
    """Return SQL for the candidates of one kind.

    Spark does not expose match offsets, so they are computed as a running sum of gap and match lengths.
    """
    candidate = f"""named_struct(
        'kind', '{finder.kind}', 'start', ends[i] - length(value), 'end', ends[i], 'base', {finder.base},
        'votes', array({", ".join(finder.votes().values())}),
        'traits', array({", ".join(f"int({trait})" for trait in TRAITS.values())}))"""
    candidate = bind(
        f"right(gaps[i], {CONTEXT_CHARS})",
        "before",
        bind("left(gaps[i + 1], 1)", "after", candidate),
    )
    if finder.base and finder.valid:
        candidate = f"if({finder.valid}, {candidate}, NULL)"
    candidate = bind("regexp_replace(value, '[^0-9]+', '')", "digits", candidate)
    offset_deltas = "transform(found, (value, i) -> length(gaps[i]) + length(value))"
    matches = f"filter(transform(found, (value, i) -> {candidate}), c -> c IS NOT NULL)"
    matches = bind(
        bind(offset_deltas, "steps", prefix_scan_sql("steps", "{} + {}")),
        "ends",
        matches,
    )
    matches = bind(f"split(body, r'{finder.pattern}')", "gaps", matches)
    matches = f"if(size(found) = 0, array(), {matches})"
    matches = bind(
        f"regexp_extract_all(body, r'{finder.pattern}', 0)", "found", matches
    )
    return f"if({finder.needs}, {matches}, array())"
