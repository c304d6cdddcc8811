"""Native Spark expressions for cleaning and tokenizing social media text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Patterns that each cleaning profile replaces with a space, in order. "service" and "notebook"
# preserve the legacy rules, bugs included, for compatibility with models trained on them.
NOISE_RULES = {
    "standard": {
        "urls": r"(https?|ftp|file)://[!-~]+",
        "mentions": r"@.+?( |$)",
        "geo_tags": r"\{%.+?%\}",
        "topic_tags": r"\{#.+?#\}",
        "headlines": r"【.+?】",
        "zero_width": "\u200b",
        "line_breaks": r"[\r\n]",
    },
    "service": {
        "urls": r"(http?|ftp|file)://[-A-Za-z0-9+%@#/?=~_|!:,.;]+[-A-Za-z0-9+&@#?%=~|]",
        "mentions": r"@.+?( |$)",
        "geo_tags": r"\{%.+?%\}",
        "topic_tags": r"\{#.+?%\}",
        "headlines": r"【.+?】",
        "zero_width": "\u200b",
        "letter_n": r"n",
    },
    "notebook": {
        "urls": r"(https?|ftp|file)://[-A-Za-z0-9+&@#/%=~_|]",
        "mentions": r"@.+?( |$)",
        "geo_tags": r"\{%.+?%\}",
        "topic_tags": r"\{#.+?#\}",
        "headlines": r"【.+?】",
        "zero_width": "\u200b",
    },
}

# A substring present in every match of a rule. Checking for it is much cheaper than the regex.
_RULE_MARKERS = {
    "urls": "://",
    "mentions": "@",
    "geo_tags": "{%",
    "topic_tags": "{#",
    "headlines": "【",
    "zero_width": "\u200b",
}

# Characters with the Unicode White_Space property.
_WHITE_SPACE = "".join(
    map(
        chr,
        [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
        + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000],
    )
)

# Code point ranges are much cheaper to test than a Unicode script, and also cover ideographs
# newer than the JVM's Unicode version.
HAN_LETTER = r"[\x{4e00}-\x{9fff}\x{20000}-\x{323af}[\p{L}&&\p{IsHan}]]"
# Also includes the few non-letter Han characters, such as the ideographic zero used in years.
HAN_CHARACTER = r"[\x{4e00}-\x{9fff}\x{20000}-\x{323af}\p{IsHan}]"
_OTHER_LETTER = r"[\p{L}&&\P{IsHan}]"
_OTHER_LETTER_OR_NUMBER = r"[[\p{L}\p{N}]&&\P{IsHan}]"
_WORD = r"[\p{L}\p{N}_]++"


def get_noise_pattern(profile: str, rule: str) -> str:
    """Return a rule as a Java regex in UNIX_LINES mode, where only a line feed ends a line."""
    return "(?d)" + NOISE_RULES[profile][rule]


def apply_noise_rule(text: Column, profile: str, rule: str) -> Column:
    """Replace each match of a rule with a space.

    `text` is referenced up to three times, so pass a plain column rather than an expression.
    """
    replaced = F.regexp_replace(text, get_noise_pattern(profile, rule), " ")
    if rule not in _RULE_MARKERS:
        return replaced
    return F.when(F.contains(text, F.lit(_RULE_MARKERS[rule])), replaced).otherwise(
        text
    )


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def letter_tokens(text: Column | str, runs_of: str | None = None) -> Column:
    """Tokenize into single Han characters and runs of other letters, dropping runs with numbers.

    Adjacent Han characters in the character class `runs_of` form one token for later segmentation.
    """
    han_pattern = runs_of + "++" if runs_of else HAN_LETTER
    token_pattern = f"{han_pattern}|{_OTHER_LETTER}++(?!{_OTHER_LETTER_OR_NUMBER})"
    # A run containing a number matches outside the capture group and yields an empty string.
    matches = F.regexp_extract_all(
        text, F.lit(f"({token_pattern})|{_OTHER_LETTER_OR_NUMBER}++"), 1
    )
    return F.array_remove(matches, "")


def numeric_tokens(text: Column | str) -> Column:
    """Extract the runs that `letter_tokens` drops because they contain a number."""
    pattern = (
        f"{_OTHER_LETTER}++(?!{_OTHER_LETTER_OR_NUMBER})|({_OTHER_LETTER_OR_NUMBER}++)"
    )
    return F.array_remove(F.regexp_extract_all(text, F.lit(pattern), 1), "")


def join_tokens(tokens: Column | str) -> Column:
    return F.array_join(tokens, " ")


def split_tokens(text: Column | str) -> Column:
    """Split space-separated text into tokens. The inverse of `join_tokens`."""
    return F.array_remove(F.split(text, " "), "")


def lower_case(text: Column | str) -> Column:
    """Lowercase Unicode text independently of the JVM locale.

    Turkish and Lithuanian have special lowercasing rules for I and J. With a collation, Spark uses
    the collation's locale instead of the system locale, and UNICODE is locale-neutral.
    """
    return F.lower(F.collate(text, "UNICODE")).cast(StringType("UTF8_BINARY"))


def lower_tokens(tokens: Column | str) -> Column:
    """Lowercase every token. Joining into one string first keeps this within codegen."""
    return split_tokens(lower_case(join_tokens(tokens)))


def letter_terms(text: Column) -> Column:
    """Return the lowercased `letter_tokens` of a text.

    Lowercasing before tokenizing is faster and gives the same terms, except for dotted I, which
    gains a combining mark, and capital sigma, whose lowercase form is context-dependent.
    """
    has_special_casing = text.contains("İ") | text.contains("Σ")
    lowercased_tokens = lower_tokens(letter_tokens(text))
    return F.when(has_special_casing, lowercased_tokens).otherwise(
        letter_tokens(lower_case(text))
    )


def spaced_tokens(text: Column | str) -> Column:
    """Tokenize pre-segmented text, keeping digits and any square brackets around a word."""
    return F.regexp_extract_all(text, F.lit(rf"\[?{_WORD}\]?"), 0)


def extract_emoticons(text: Column | str) -> Column:
    """Extract lowercased emoticons such as `[smile]`, including their brackets."""
    return F.regexp_extract_all(lower_case(text), F.lit(rf"\[{_WORD}\]"), 0)


def percent_encode(text: Column | str) -> Column:
    """Percent-encode all UTF-8 bytes except ASCII letters, digits and `-._~`."""
    encoded = F.url_encode(text)
    for form_style, url_style in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form_style), F.lit(url_style))
    return encoded


def percent_decode(text: Column) -> Column:
    """Percent-decode text, preserving `+`. Return null for a malformed escape or invalid UTF-8."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    # The decoder replaces invalid bytes with U+FFFD, so valid UTF-8 leaves that count unchanged.
    input_replacement_count = F.regexp_count(text, F.lit(r"(?i)%EF%BF%BD|\x{FFFD}"))
    is_utf8 = F.regexp_count(decoded, F.lit(r"\x{FFFD}")) == input_replacement_count
    return F.when(~text.rlike(r"%(?!\p{XDigit}{2})") & is_utf8, decoded)
