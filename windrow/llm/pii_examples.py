"""A small labelled dataset to bootstrap a PII tagger. All names, numbers and secrets are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from windrow.llm.pii_patterns import Span

# Fields in braces are filled from VALUE_TEMPLATES. Only those listed in KINDS are labelled.
SENTENCE_TEMPLATES = (
    "Please ask {title} {person} about it.",
    "{title} {person}, who leads the team, agreed.",
    "We thank {title} {person}.",
    "My name is {person}.",
    "Name: {person}",
    "She lives at {street}, near the park.",
    "Send it to {street}.",
    "Call {telephone} after noon.",
    "Phone: {telephone}",
    "You can reach us on {telephone}.",
    "Write to {mailbox} for a copy.",
    "SSN {identifier}",
    "The form gives {identifier}, as before.",
    '{key} = "{secret}"',
    "{key}={secret}",
    "{key}: {secret}",
    "Authorization: Bearer {secret}",
    "Order {figure} left on {figure}.",
    "{figure}",
    "{proper} {figure}.",
    "See {proper}, version {figure}, and {proper}.",
    "Commit {digest} fixes it.",
    "The {key} was changed, so call the office.",
    "The name of that street is on the drive.",
    "{proper} = {figure}",
    "{fixed_form}",
)
KINDS = ("person", "street", "telephone", "mailbox", "identifier", "secret")
# Placeholders: # is a digit, % a hex digit, * a letter or digit, ~ a word and ^ a capitalized word.
VALUE_TEMPLATES = {
    "person": ("^", "^ ^", "^ ^", "^ ^-^"),
    "street": ("## ^ Street", "### ^ Road", "# ^ Avenue", "#### ^ Lane", "### ^ Drive"),
    "telephone": ("(###) ###-####", "###-###-####", "###.###.####"),
    "mailbox": ("~ [at] ~ [dot] com", "~.~ (at) ~ (dot) org", "~[at]~.net"),
    "identifier": ("###-##-####",),
    "secret": ("%" * 18, "%" * 32, "%" * 40, "#*#*#" + "*" * 8, "~_#*#*#" + "*" * 20),
    "title": ("Mr.", "Mrs.", "Ms", "Dr.", "Dr", "Prof."),
    "key": ("password", "token", "api_key", "secret", "TOKEN", "Password"),
    "figure": (
        *("#" * num_digits for num_digits in (1, 2, 3, 4, 6, 10, 13, 16)),
        *(
            "#.#",
            "#.##.#",
            "####-##-##",
            "##:##",
            "#,###",
            "####-####",
            "#### #### #### ####",
        ),
    ),
    "proper": ("^", "^ ^", "^ ^ ^", "the ^ ^"),
    "digest": ("%" * 8, "%" * 40),
    "fixed_form": (
        "~.##@~#.example.com",
        "~@example.org",
        "###.##.###.##",
        "http://example.org/~",
    ),
}
SEPARATORS = (" ", "! ", ", ", ". ", ": ", " | ")
FILLER = ("~",) * 14 + (
    "~,",
    "~,",
    "~. ^",
    "~. ^",
    "~. ^. ^",
    "^,",
    "^ ^",
    "|",
    "~-~",
    "~'s",
)


def generate_training_examples(
    spark: SparkSession, per_sentence: int = 24, seed: int = 0
) -> DataFrame:
    """Generate texts and their ``spans`` by filling each sentence template and adding filler text."""
    rng = random.Random(seed)
    rows = [
        _generate_example(template, rng)
        for template in SENTENCE_TEMPLATES
        for _ in range(per_sentence)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _generate_example(template: str, rng: random.Random) -> dict:
    text, spans = _generate_filler(rng) + " ", []
    for literal, field, _, _ in string.Formatter().parse(template):
        text += literal
        value = _fill_template(rng.choice(VALUE_TEMPLATES[field]), rng) if field else ""
        if field in KINDS:
            spans.append(Span(field, len(text), len(text) + len(value))._asdict())
        text += value
    return {"text": f"{text} {_generate_filler(rng)}", "spans": spans}


def _generate_filler(rng: random.Random) -> str:
    """Generate a few random words, occasionally in upper or title case or with extra punctuation."""
    text = _fill_template(" ".join(rng.choices(FILLER, k=rng.randrange(9))), rng)
    apply_case = rng.choices([str, str.upper, str.title], [8, 1, 1])[0]
    return apply_case(text).replace(
        " ", rng.choices(SEPARATORS, [14, 2, 1, 1, 1, 1])[0]
    )


def _fill_template(template: str, rng: random.Random) -> str:
    alphabets = {
        "#": string.digits,
        "%": "0123456789abcdef",
        "*": string.ascii_letters + "0123",
    }

    def fill_placeholder(match: re.Match) -> str:
        if match[0] in alphabets:
            return rng.choice(alphabets[match[0]])
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        return word.capitalize() if match[0] == "^" else word

    return re.sub(r"[#%*~^]", fill_placeholder, template)
