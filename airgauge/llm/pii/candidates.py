"""Extract candidate PII spans and their features using column expressions.

The regexes limit backtracking and use only possessive or bounded quantifiers on groups, so they run in linear time
and avoid stack overflows on texts of any length.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgauge.functions.columns import any_of, case_when

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "national_id",
    "iban",
    "birth_date",
    "address",
    "device",
    "secret",
    "name",
)


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII. Valid matches of a ``base`` pattern bypass the classifier and are always redacted.

    The regex runs only on texts containing one of its ``triggers``, or a digit if it has no triggers. Every match
    must also satisfy this prefilter, so that skipping other texts does not lose matches.
    """

    kind: str
    pattern: str
    base: bool = False
    triggers: tuple[str, ...] = ()


_AT = r"(?: ?[\[(](?i:at)[\])] ?| (?i:at) | @ )"
_DOT = r"(?: ?[\[(](?i:dot)[\])] ?| (?i:dot) |\.)"
_AT_SIGN_VARIANTS = (
    " @ ",
    *(
        template.format(at)
        for template in ("[{}]", "({})", " {} ")
        for at in ("at", "At", "aT", "AT")
    ),
)
_STREET_SUFFIXES = "Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Boulevard|Blvd|Court|Way"

# Prefixes of private keys, JWTs and access keys for well-known services.
_KEY_PREFIXES = (
    "-----BEGIN",
    "AIza",
    "AKIA",
    "eyJ",
    "ghp_",
    "github_pat_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_KEY_PREFIX_PATTERN = f"(?:{'|'.join(_KEY_PREFIXES)})"
_KEY_CHAR = r"[\w+/!#$%&*-]"
_MIXED_KEY = rf"(?={_KEY_CHAR}{{8}})(?={_KEY_CHAR}{{0,63}}?\d)(?={_KEY_CHAR}{{0,63}}?[A-Za-z]){_KEY_CHAR}++"
_KEY_TAIL = r"(?:\.[\w-]{10,}+){0,2}={0,2}"

# Keywords that precede a person's name. After a title, a single word also matches as a name.
_TITLES = ("mr", "mrs", "ms", "dr", "prof", "herr", "frau", "mme", "señor", "señora")
_NAME_CUES = (*_TITLES, "name", "dear", "regards", "sincerely", "signed", "patient")
_CAPITALIZED_WORD = r"\p{Lu}\p{Ll}{1,24}+"
_FULL_NAME = rf"{_CAPITALIZED_WORD}(?:(?: \p{{Lu}}\.)?[ -]{_CAPITALIZED_WORD}){{1,2}}"
_TITLED_NAME = rf"(?<=\b(?i:{'|'.join(_TITLES)})\.? ){_CAPITALIZED_WORD}"

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
        ("@",),
    ),
    CandidateGenerator("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", True),
    CandidateGenerator(
        "card", r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])", True
    ),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", True),
    CandidateGenerator(
        "email",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_AT}[\w-]{{1,63}}+(?:{_DOT}[A-Za-z]{{2,63}}+){{1,4}}",
        triggers=_AT_SIGN_VARIANTS,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+(?![\w:])",
        triggers=(":",),
    ),
    CandidateGenerator(
        "card",
        r"\d(?<!\w\d)(?:\d{12,18}+|\d{3}(?:[ .-]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{5})(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        r"(?:\(\d{2,5}\) ?|\d(?<!\w\d)\d{0,4}+[ ./-])\d{2,4}+(?:[ .-]?\d{2,4}){0,3}(?!\w)",
    ),
    CandidateGenerator("phone", r"\d(?<!\w\d)\d{6,11}+(?!\w)"),
    CandidateGenerator(
        "national_id", r"\d(?<![\w-]\d)\d{2}[ -]?\d{2}[ -]?\d{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z]\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birth_date", r"\d(?<!\w\d)(?:\d{3}-\d\d-\d\d|\d?[./]\d\d?[./]\d{4})(?!\w)"
    ),
    CandidateGenerator(
        "address",
        rf"\d(?<!\w\d)\d{{0,4}}+(?: [A-Z][a-z]{{1,20}}+){{1,3}} (?:{_STREET_SUFFIXES})(?!\w)",
    ),
    CandidateGenerator(
        "device",
        r"(?<![\w:-])[0-9A-Fa-f]{2}(?:[:-][0-9A-Fa-f]{2}){5}(?![\w:-])",
        triggers=(":", "-"),
    ),
    CandidateGenerator("secret", rf"(?<!{_KEY_CHAR}){_MIXED_KEY}{_KEY_TAIL}"),
    CandidateGenerator(
        "secret",
        rf"(?<![\w-]){_KEY_PREFIX_PATTERN}[\w-]{{16,}}+{_KEY_TAIL}",
        triggers=_KEY_PREFIXES,
    ),
    CandidateGenerator(
        "secret",
        r"-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----[\w\s+/=\\]++-----END [A-Z ]{0,12}PRIVATE KEY-----",
        triggers=("PRIVATE KEY",),
    ),
    CandidateGenerator(
        "name",
        rf"(?=\p{{Lu}})\b(?!(?i:{'|'.join(_NAME_CUES)})\b)(?:{_FULL_NAME}|{_TITLED_NAME})\b",
        # A full name matches without any cue, so every text is searched.
        triggers=("",),
    ),
)

# Context keywords for each kind of PII, followed by keywords that indicate non-PII numbers.
CUES = {
    "email": ("email", "e-mail", "mail", "write to", "contact"),
    "ip": ("ip", "host", "client", "logged in from"),
    "card": ("card", "visa", "mastercard", "amex"),
    "phone": ("phone", "tel", "telefon", "mobile", "call", "fax"),
    "national_id": ("ssn", "social security", "tax id", "passport"),
    "iban": ("iban", "account", "transfer to"),
    "birth_date": ("born", "birth", "dob", "birthday"),
    "address": ("address", "lives at", "deliver to"),
    "device": ("mac", "device", "adapter"),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
    ),
    "name": _NAME_CUES,
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "tracking",
    "part",
    "build",
    "ticket",
    "sku",
    "total",
)
AMOUNT_WORDS = ("usd", "eur", "dollars", "people", "units", "km", "kg", "bytes")

_CONTEXT_CHARS = 32


def extract_digits(value: Column) -> Column:
    """Strip all non-digit characters."""
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def iban_remainder(value: Column) -> Column:
    """Return the ISO 13616 remainder modulo 97, which is 1 for a valid IBAN."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            F.when(code >= ord("A"), 100 * remainder + code - 55).otherwise(
                10 * remainder + code - ord("0")
            )
            % 97
        )

    rotated = F.regexp_replace(F.translate(value, " ", ""), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)


def _is_valid() -> Column:
    """Check a value against the validation rule for its kind. Kinds without a rule always pass."""
    kind = F.col("kind")
    value = F.col("value")
    digits = F.col("digits")
    rules = {
        "ip": value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$))++$"),
        "card": luhn_remainder(digits) == 0,
        "phone": F.length(digits).between(9, 15),
        "iban": iban_remainder(value) == 1,
    }
    return case_when((kind == name, rule) for name, rule in rules.items()).otherwise(
        True
    )


def _build_features() -> dict[str, Column]:
    value = F.col("value")
    left_context = F.lower("before")
    num_digits = F.length("digits")
    # Require five letters: a period after a shorter word may mark an abbreviation, such as "tel." or "prof.".
    starts_sentence = left_context.rlike(r"\p{L}{5}[.!?]\s+$")

    def is_preceded_by(cues: tuple[str, ...]) -> Column:
        return ~starts_sentence & left_context.rlike(
            rf"(?:\b|_)(?:{'|'.join(cues)})(?:\b|_)[^0-9\n]{{0,16}}$"
        )

    return {
        **{f"is_{kind}": F.col("kind") == kind for kind in KINDS},
        "valid": F.col("valid"),
        "length": F.length(value),
        "n_digits": num_digits,
        "n_groups": F.regexp_count(value, F.lit(r"(?U)\w+")),
        "first_group": F.length(F.regexp_extract(value, r"(?U)^\w*", 0)),
        "last_group": F.length(F.regexp_extract(F.reverse(value), r"(?U)^\w*", 0)),
        "first_digit": F.ascii("digits"),
        "has_brackets": value.rlike(r"[\[(]"),
        "has_hyphen": value.contains("-"),
        "has_point": value.contains("."),
        "has_space": value.contains(" "),
        "common_domain": value.rlike(r"(?i)\W(?:com|org|net|edu|gov|io|uk)$"),
        "key_prefix": value.rlike(rf"(?s)^{_KEY_PREFIX_PATTERN}.{{16}}"),
        "own_cue": case_when(
            (F.col("kind") == kind, is_preceded_by(cues)) for kind, cues in CUES.items()
        ),
        "harmless_cue": is_preceded_by(NON_PII_CUES),
        "amount_follows": F.lower("after").rlike(rf"^ ?(?:{'|'.join(AMOUNT_WORDS)})\b"),
    }


def _find_matches(texts: DataFrame) -> DataFrame:
    """Find each generator's leftmost non-overlapping matches, using the gaps between them for offsets and context."""
    text = F.col("text")
    generator_id = F.col("generator")

    def passes_prefilter(gen: CandidateGenerator) -> Column:
        return (
            any_of(map(text.contains, gen.triggers))
            if gen.triggers
            else F.col("has_digit")
        )

    def case_by_generator(expr_fn) -> Column:
        return case_when(
            (generator_id == i, expr_fn(gen)) for i, gen in enumerate(GENERATORS)
        )

    applicable_ids = F.array(
        *(F.when(passes_prefilter(gen), i) for i, gen in enumerate(GENERATORS))
    )
    matches = texts.withColumn("has_digit", text.rlike("[0-9]")).withColumn(
        "generator", F.explode(applicable_ids)
    )
    matches = matches.withColumn(
        "values",
        case_by_generator(
            lambda gen: F.regexp_extract_all(text, F.lit(gen.pattern), 0)
        ),
    )
    matches = matches.withColumn(
        "gaps",
        F.when(
            F.size("values") > 0,
            case_by_generator(lambda gen: F.split(text, gen.pattern)),
        ),
    )
    num_matches = F.size("values")
    with_context = F.arrays_zip(
        "values",
        F.slice("gaps", 1, num_matches).alias("before"),
        F.slice("gaps", 2, num_matches).alias("after"),
    )
    return matches.select(
        "doc_key", "generator", F.posexplode(with_context).alias("index", "match")
    ).select(
        *("doc_key", "generator", "index"),
        case_by_generator(lambda gen: gen.kind).alias("kind"),
        case_by_generator(lambda gen: gen.base).alias("base"),
        F.col("match.values").alias("value"),
        F.length("match.before").alias("skipped"),
        F.right("match.before", F.lit(_CONTEXT_CHARS)).alias("before"),
        F.left("match.after", F.lit(_CONTEXT_CHARS)).alias("after"),
    )


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Generate candidate spans from a DataFrame with ``doc_key`` and ``text`` columns.

    Returns ``doc_key``, ``kind``, ``base``, ``start``, ``end`` and integer ``features``. Offsets are zero-based,
    end-exclusive and measured in code points. Candidates from different generators may overlap. Only candidates are
    shuffled, partitioned by document.
    """
    matches = _find_matches(texts).distinct().repartition("doc_key")
    match_window = Window.partitionBy("doc_key", "generator").orderBy("index")
    offsets_df = matches.withColumn(
        "end", F.sum(F.col("skipped") + F.length("value")).over(match_window)
    )
    validated_df = offsets_df.withColumn(
        "digits", extract_digits(F.col("value"))
    ).withColumn("valid", _is_valid())
    return validated_df.filter("valid OR NOT base").select(
        *("doc_key", "kind", "base"),
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        F.when(
            ~F.col("base"),
            F.array(*(feature.cast("int") for feature in _build_features().values())),
        ).alias("features"),
    )
