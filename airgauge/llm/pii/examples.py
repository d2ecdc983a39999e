"""Synthetic labelled sentences for training a detector when no annotated data is available."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgauge.functions.columns import case_when
from airgauge.llm.pii.candidates import (
    AMOUNT_WORDS,
    CUES,
    NON_PII_CUES,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)

# Placeholders: # is a digit, % a hex digit, * a lowercase letter, ^ an uppercase letter, ~ any letter or digit,
# ! a Luhn check digit and ?? the IBAN check digits.
# These are PII by format alone, except for card, phone and national ID values in a non-PII or amount context.
UNAMBIGUOUS_FORMATS = {
    "email": (
        "***** [at] ****** [dot] ***",
        "****.*****(at)*****.com",
        "***** at ***** dot com",
        "**** @ *****.org",
    ),
    "ip": (
        "2001:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%",
        "2001:%%%::%%%%:%%%:%%%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        *("4##############!", "37############!"),
        *("5### #### #### ###!", "4###-####-####-###!", "4###.####.####.###!"),
    ),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "1-###-###-####",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE?? #### #### #### #### ##",
        "GB??ABCD##############",
        "FR?? #### #### #### #### #### ###",
    ),
    "address": ("## M**** Street", "#### N**** H*** Road", "# O** Avenue"),
    "device": ("%%:%%:%%:%%:%%:%%", "%%-%%-%%-%%-%%-%%"),
    "secret": (
        *(
            "AKIA" + 16 * "^",
            "AKIA" + 4 * "^^#^",
            "ghp_" + 36 * "~",
            "sk-" + 48 * "~",
            "xoxb-###########-" + 24 * "~",
        ),
        ".".join(("eyJ" + 33 * "~", "eyJ" + 60 * "~", 43 * "~")),
        "\n".join(
            (
                "-----BEGIN PRIVATE KEY-----",
                64 * "~",
                40 * "~",
                "-----END PRIVATE KEY-----",
            )
        ),
    ),
}

# These are PII only when preceded by a cue for their kind.
AMBIGUOUS_FORMATS = {
    "card": ("1###############", "9###############", "1### #### #### ####"),
    "phone": ("##########", "### ### ####", "###-####", "0###/#######", "###########"),
    "national_id": ("#########", "### ## ####"),
    "birth_date": ("19##-0#-1#", "1#.0#.19##", "#/2#/19##", "200#-1#-2#"),
    "secret": (
        32 * "%",
        40 * "%",
        "#" + 23 * "~",
        20 * "~" + "/#" + 20 * "~" + "==",
        "^*****##$",
        "*******#",
    ),
    "name": (
        *("^*****", "^*** ^*****", "^***** ^. ^****", "^** ^****-^******"),
        *("^********* ^***********", "^******* ^***** ^*********"),
    ),
}

# Negative examples: these are never labelled as PII.
NON_PII_FORMATS = (
    *(
        "19##-20##",
        "# ### ###",
        "## ### ### ###",
        "###.##",
        "#.###.###",
        "#.####",
        "##-##",
        "1#:3#:4#",
        "## ## ##",
    ),
    *(
        "#.##.####",
        "##.###.3##.###",
        "###.4##.###.###",
        "978##########",
        "################",
        "4###############",
    ),
    *(
        "#### #### #### ####",
        "AB##CDEF####GH",
        "XY## #### #### ####",
        "**** at *** dot ******",
        "*** at *** dot ***",
    ),
)

_ALPHABETS = {
    "#": string.digits,
    "%": string.digits + "abcdef",
    "*": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "~": string.ascii_letters + string.digits,
}
_FILLERS = (
    "",
    "we saw",
    "here is",
    "and then",
    "see",
    "it was noted that",
    "result:",
    "from the list,",
)
_CONNECTORS = (" ", ": ", " is ", " no. ", " number ")
_ENDINGS = ("", ".", " and so on.", ", thanks", " as before", "\n")


def _random_index(num_options: int | Column, *salt: Column | str) -> Column:
    return F.pmod(F.xxhash64("id", *map(F.lit, salt)), num_options).cast("int")


def _random_choice(options: tuple[str, ...], salt: str) -> Column:
    return F.split(F.lit("|".join(options)), r"\|")[_random_index(len(options), salt)]


def _fill_placeholder(character: Column, place: Column) -> Column:
    cases = (
        (
            character == placeholder,
            F.substring(F.lit(alphabet), _random_index(len(alphabet), place) + 1, 1),
        )
        for placeholder, alphabet in _ALPHABETS.items()
    )
    return case_when(cases).otherwise(character)


def labelled_examples(spark: SparkSession, num_rows: int = 8000) -> DataFrame:
    """Generate ``num_rows`` deterministic rows of ``text`` (a formatted value in context) and ground-truth ``spans``."""
    formats = (
        *(
            f"telling;{kind};{template}"
            for kind, templates in UNAMBIGUOUS_FORMATS.items()
            for template in templates
        ),
        *(
            f"ambiguous;{kind};{template}"
            for kind, templates in AMBIGUOUS_FORMATS.items()
            for template in templates
        ),
        *(f"harmless;;{template}" for template in NON_PII_FORMATS),
    )
    format_parts = F.split(_random_choice(formats, "format"), ";")
    examples_df = spark.range(num_rows, numPartitions=1 + num_rows // 50_000).select(
        *("id", format_parts[0].alias("group"), format_parts[1].alias("kind")),
        F.array_join(
            F.transform(F.split(format_parts[2], ""), _fill_placeholder), ""
        ).alias("value"),
        _random_choice(
            ("own", "own", "none", "none", "none", "harmless", "amount"), "context"
        ).alias("context"),
    )
    group, kind, value, context = map(F.col, ("group", "kind", "value", "context"))
    luhn_digit = F.pmod(
        -luhn_remainder(extract_digits(F.translate(value, "!", "0"))), 10
    ).cast("string")
    iban_digits = F.lpad(
        (98 - iban_remainder(F.translate(value, "?", "0"))).cast("string"), 2, "0"
    )
    kind_cue = case_when(
        (kind == name, _random_choice(cues, "cue")) for name, cues in CUES.items()
    )
    cue = F.when(context == "own", kind_cue).when(
        context == "harmless", _random_choice(NON_PII_CUES, "cue")
    )
    cue_prefix = F.coalesce(
        F.concat(cue, _random_choice(_CONNECTORS, "connector")), F.lit("")
    )
    amount_suffix = F.concat(F.lit(" "), _random_choice(AMOUNT_WORDS, "amount"))
    examples_df = examples_df.withColumns(
        {
            "before": F.concat(
                _random_choice(_FILLERS, "filler"), F.lit(" "), cue_prefix
            ),
            "value": F.replace(
                F.replace(value, F.lit("!"), luhn_digit), F.lit("??"), iban_digits
            ),
            "after": F.when(context == "amount", amount_suffix).otherwise(
                _random_choice(_ENDINGS, "ending")
            ),
        }
    )
    is_non_pii_number = kind.isin("card", "phone", "national_id") & context.isin(
        "harmless", "amount"
    )
    is_pii = ((group == "telling") & ~is_non_pii_number) | (
        (group == "ambiguous") & (context == "own")
    )
    start = F.length("before").cast("long")
    span = F.struct(kind, start.alias("start"), (start + F.length(value)).alias("end"))
    return examples_df.select(
        F.concat("before", "value", "after").alias("text"),
        F.array_compact(F.array(F.when(is_pii, span))).alias("spans"),
    )
