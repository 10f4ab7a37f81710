"""A small synthetic training set for the PII tagger, for teams without labelled data.

All names, numbers and secrets are randomly generated rather than taken from real people.
"""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from starsift.llm.pii_patterns import Span
from starsift.sources.tables import create_local_dataframe

EXAMPLE_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"

# Placeholder codes: W is a capitalised word, w a lowercase word, A an uppercase letter and 9 a
# digit; x, X and z are long hexadecimal, uppercase alphanumeric and mixed alphanumeric strings.
_VALUE_FORMATS = {
    "name": ("<W> <W>", "<W> <W>", "<W> <A>. <W>", "<W> <W>-<W>", "<W>"),
    "address": (
        "<99> <W> Street",
        "<999> <W> Avenue, <W>",
        "<9999> <W> Road, <W>, <AA> <99999>",
        "<999> <W> <W> Lane",
        "<W> Straße <99>, <99999> <W>",
        "<99> rue <W>, <99999> <W>",
        "Calle <W> <99>, <99999> <W>",
    ),
    "local_phone": ("(<999>) <999>-<9999>", "<999>-<999>-<9999>", "<999>.<999>.<9999>"),
    "national_id": ("<999>-<99>-<9999>",),
    "birth_date": ("<9999>-<99>-<99>", "<99>/<99>/<9999>", "<99>.<99>.<9999>"),
    "secret": ("<x>", "<X>", "<z>"),
}
# Positive examples: phrases that contain PII.
_PII_TEMPLATES = (
    *(
        f"{title} {{name}}"
        for title in ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Frau", "Madame")
    ),
    *(
        f"{cue} {{name}}"
        for cue in ("my name is", "My name is", "Name:", "signed by", "me llamo")
    ),
    "Dear {name},",
    *(f"{cue}{{address}}" for cue in ("", "lives at ", "Address: ", "ship to ")),
    *(f"{cue}{{local_phone}}" for cue in ("", "call ", "Tel: ", "phone ")),
    *(
        f"{cue}{{national_id}}"
        for cue in ("", "SSN ", "SSN: ", "social security number ")
    ),
    *(f"{cue} {{birth_date}}" for cue in ("born on", "born", "DOB:", "date of birth:")),
    *(f"{key}={{secret}}" for key in ("password", "token", "api_key", "secret")),
    *(f'{key} = "{{secret}}"' for key in ("password", "token", "api_key", "secret")),
    *(f"{cue} {{secret}}" for cue in ("Password:", "Bearer")),
)
# Hard negatives: similar phrases with no PII, or only PII that the regex patterns already detect.
_NON_PII_TEMPLATES = (
    "Version <9>.<9>",
    "version <9>",
    "the <W> <W>",
    "in <W>",
    "the <AAA> <W> <W> <W>,",
    "<AA> <AA>-<AA> <9>.<9>",
    "published on <9999>-<99>-<99>",
    "<9999>-<99>-<99>",
    "Date: <99>/<99>/<9999>",
    "on <99>.<99>.<9999>",
    "<9999>-<9999>",
    "pages <999>-<999>",
    "<99> <w>",
    "<999> <W>",
    "<9999> <W> <W>",
    "$<999>.<99>",
    "<9>,<999>,<999>",
    "(<9999>)",
    "commit <x>",
    "<w>=<w>",
    '<w> = "<w>"',
    "the password is <w>",
    "my <w> is <W>",
    "<W>: <W> <w>",
    "<w>.<99>@<w><9>.<w>.com",
    "<w>@<w>.org",
    "<999>.<999>.<999>.<999>",
    "<99>.<999>.<9>.<99>",
    "<9999999999999999>",
    "<9999> <9999> <9999> <9999>",
    "https://<w>.com/<w>/<99999>",
    "<AAAAAA> <AAAA> <AAAAAAAAAAAA>",
)
_FILLER_WORDS = "the of and to in a is that for on by with at my number I der und la de el y".split()
_ALPHABETS = {
    "9": string.digits,
    "A": string.ascii_uppercase,
    "x": string.digits + "abcdef",
    "X": string.digits + string.ascii_uppercase,
    "z": string.digits + string.ascii_letters,
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 2_000, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``(text, spans)`` rows, about half of which contain PII."""
    rng = Random(seed)
    return create_local_dataframe(
        spark, [_generate_example(rng) for _ in range(count)], EXAMPLE_SCHEMA
    )


def _generate_example(rng: Random) -> tuple[str, list[Span]]:
    text, spans = _generate_filler_text(rng) + " ", []
    template = rng.choice(_PII_TEMPLATES if rng.random() < 0.55 else _NON_PII_TEMPLATES)
    for index, part in enumerate(re.split(r"[{}]", template)):
        value = _fill_placeholders(
            rng.choice(_VALUE_FORMATS[part]) if index % 2 else part, rng
        )
        if index % 2:
            spans.append(Span(part, len(text), len(text) + len(value)))
        text += value
    separator = rng.choice([" ", " ", ", ", ". "])
    suffix = _generate_filler_text(rng)
    return (
        text
        + separator
        + (suffix if separator == ". " else suffix[:1].lower() + suffix[1:]),
        spans,
    )


def _fill_placeholders(template: str, rng: Random) -> str:
    def generate_value(code: str) -> str:
        if code in "Ww":
            return (
                _generate_word(rng).capitalize() if code == "W" else _generate_word(rng)
            )
        length = 1 if code in "9A" else rng.randint(12, 40)
        return "".join(rng.choices(_ALPHABETS[code], k=length))

    return re.sub(
        r"<(\w+)>", lambda match: "".join(map(generate_value, match[1])), template
    )


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10)))


def _generate_filler_text(rng: Random) -> str:
    words = []
    for _ in range(rng.randint(0, 9)):
        symbols = "".join(rng.choices(string.punctuation, k=rng.randint(1, 3)))
        word = rng.choices(
            [_generate_word(rng), rng.choice(_FILLER_WORDS), symbols], [14, 5, 1]
        )[0]
        is_sentence_start = not words or words[-1].endswith(".")
        punctuation = rng.choices(["", ",", ".", "!", "!!", "?"], [28, 4, 8, 1, 1, 1])[
            0
        ]
        words.append((word.capitalize() if is_sentence_start else word) + punctuation)
    # Include title case and uppercase so the tagger learns that capitals alone do not imply a name.
    return rng.choices([str, str.title, str.upper], [8, 1, 1])[0](" ".join(words))
