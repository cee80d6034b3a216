"""Synthetic training data for the PII tagger, for teams without labelled data of their own.

All values are generated from random letters and digits. The tagger only sees word shapes, so
coverage of PII formats and hard negatives matters, not the surrounding words.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tallyboard.llm.pii_patterns import Span

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# In a template, # is a digit, ~ a word, ^ a capitalised word, & a hexadecimal group, ¤ a long
# random key and § an uppercase access key. Braces enclose the PII span.
_PII_TEMPLATES = {
    "email": (
        "{~@~.com}",
        "{~.~@~.~.org}",
        "{~.##@~#.~.com}",
        "{^_~##@~-~.net}",
        "{~ [at] ~ [dot] com}",
        "{~.~(at)~.org}",
        "{~[at]~.net}",
        "{~ (at) ~ dot com}",
    ),
    "ip": ("{&:&:&:&:&:&:&:&}", "{&:&::&:&}", "{&::&:&:&:&}"),
    "card": (
        "{################}",
        "{#### #### #### ####}",
        "{####-####-####-####}",
        "{#### ###### #####}",
    ),
    "phone": (
        "{+# (###) ###-####}",
        "{+## ## #### ####}",
        "{+###########}",
        "{(###) ###-####}",
        "{###-###-####}",
        "{###.###.####}",
        "{#-###-###-####}",
        "phone: {##########}",
        "Tel. {#### #######}",
        "call {###-####}",
    ),
    "national_id": ("{###-##-####}", "SSN {###-##-####}", "SSN: {#########}"),
    "secret": (
        'token = "{¤}"',
        "key={¤}",
        "password: {¤}",
        "secret = '{¤}'",
        "Bearer {¤}",
        "{§}",
    ),
    "name": ("Mr. {^ ^}", "Mrs. {^}", "Ms {^ ^}", "Dr. {^ ^}", "Prof. {^}"),
}
_HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "########",
    "##########",
    "#############",
    "####-####",
    "(####)",
    "###-###",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##:##",
    "$#,###.##",
    "#,###,###",
    "### ###",
    "#### ####",
    "## ## ## ##",
    "+#.#%",
    "#.###############",
    "v#.##.#",
    "#.#.##.####",
    "###.##.###.##",
    "###.###.##.###",
    "ISBN ###-#-##-######-#",
    "https://~.~.com/~/####",
    "~.~",
    "@~",
    "~##",
    "AB######",
    "commit ¤",
    '~ = "~"',
    "^ ^",
)
_FILLER_WORDS = (
    "at",
    "at",
    "at",
    "the",
    "of",
    "a",
    "in",
    "dot",
    "key",
    "token",
    "call",
    "phone",
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``text, spans`` rows, about half of which contain PII."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        [_generate_line(rng) for _ in range(count)], EXAMPLE_SCHEMA
    )


def _generate_line(rng: random.Random) -> tuple[str, list[Span]]:
    parts = [(None, _random_filler_word(rng)) for _ in range(rng.randint(0, 12))]
    templates = [
        (None, rng.choice(_HARD_NEGATIVE_TEMPLATES)) for _ in range(rng.randint(0, 2))
    ]
    for kind in rng.choices(list(_PII_TEMPLATES), k=rng.choice((0, 0, 1, 1, 2))):
        templates.append((kind, rng.choice(_PII_TEMPLATES[kind])))
    for kind, template in templates:
        parts.insert(rng.randint(0, len(parts)), (kind, _fill_template(template, rng)))

    is_uppercase = rng.random() < 0.05
    is_noisy = rng.random() < 0.15
    text, spans = "", []
    for kind, part in parts:
        if kind:
            spans.append(
                Span(kind, len(text) + part.index("{"), len(text) + part.index("}") - 1)
            )
        noise = rng.choice(string.punctuation) * rng.randint(1, 3)
        suffix = rng.choice(
            (noise, noise, " |") if is_noisy else ("", "", "", "", "", ",", ".")
        )
        text += (
            re.sub("[{}]", "", part.upper() if is_uppercase else part) + suffix + " "
        )
    return text.rstrip(), spans


def _random_filler_word(rng: random.Random) -> str:
    word = rng.choice(_FILLER_WORDS) if rng.random() < 0.3 else _random_letters(rng)
    if rng.random() < 0.05:
        word += (
            rng.choice("...,-'/") + _random_letters(rng)[: rng.choice((2, 3, 3, 12))]
        )
    return word.capitalize() if rng.random() < 0.15 else word


def _random_letters(rng: random.Random) -> str:
    length = rng.randint(1, 40) if rng.random() < 0.15 else rng.randint(2, 10)
    return "".join(rng.choices(string.ascii_lowercase, k=length))


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: _random_letters(rng),
        "^": lambda: _random_letters(rng).capitalize(),
        "&": lambda: f"{rng.getrandbits(16):x}",
        "¤": lambda: "".join(rng.choices(string.hexdigits, k=rng.randint(14, 40))),
        "§": lambda: "".join(rng.choices(string.ascii_uppercase + string.digits, k=20)),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
