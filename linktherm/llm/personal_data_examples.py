"""A labelled table of made-up sentences with personal data, for training the chain field.

It is built from the forms in which people write numbers, addresses and keys, mostly those that fixed patterns miss,
and from everyday numbers that are nobody's data. ``#`` stands for a digit, ``&`` for a small letter, ``^`` for a capital
letter or digit, and ``~`` for a hexadecimal digit.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

FORMS = {
    "email": ["&&&&&.&&&&&&@&&&&&&", "&&&&##@&&&&", "&&&&_&&&@&&&&&-&&&", "&&&&.&&&&@&&&&&&.&&&", "&&&&&&@"],
    "ip": ["~~~~:~~~:~~:~~~~:~~~~:~:~~:~~~#", "~~~~:~~~::~~~~:~#~~", "10.#.##.###", "19#.1##.#.##"],
    "card": ["4###.####.####.####", "5###_####_####_####", "4###/####/####/####", "4###############"],
    "phone": ["### ### ####", "(###) ###-####", "###-###-####", "###-####", "###.###.####", "00 4## ### ### ###",
              "(0##) #### ####", "0### / ######", "### ### ###", "(0) ### ### ####"],
    "secret": ['"' + 40 * "~" + '"', "AKIA" + 16 * "^", 32 * "~", "password=#~~#~&&#~~~#&~~#", "key=&&#&&&#&#&&&&#&&#&&&&#", "ghp_" + 30 * "^"],
    None: ["19##", "20##", "##", "#", "#.#", "#.#.", "#.#.#", "$#.##", "##%", "#:##", "##:##", "20##-0#-1#", "#,###", "##,###,###", "(##)",
           "(###)", "(19##)", "1#.#.20##", "#th", "##-##", "19##-20##", "v#.#", "@&&&&&&", "978-3-##-######-#", "#/#", "###", "####",
           "§ ##", "A#", "&&&#", "################", "# ### ###"],
}
ENDS = ["", "", "", "", ".", ",", "!!", "?", ")", ";", "###", "%%%"]


def _luhn(word: str) -> str:
    """``word`` with its last digit changed so that the check of card numbers holds."""
    digits = [int(c) for c in word if c.isdigit()][:-1]
    total = sum(digits[-2::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::-2])
    return word[:-1] + str(-total % 10)


def sentences(count: int, seed: int) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """``count`` texts with their spans (kind, start, end)."""
    draw = random.Random(seed)
    letters = {"#": "0123456789", "&": "abcdefghijklmnopqrstuvwxyz", "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "~": "0123456789abcdef"}
    found = []
    for _ in range(count):
        text, spans = "", []
        for _ in range(draw.randint(1, 4)):
            text += "".join("".join(draw.choices(letters["&"], k=draw.randint(2, 9))) + " " for _ in range(draw.randint(0, 3)))
            kind = draw.choice([*FORMS, None, None])
            word = "".join(draw.choice(letters[c]) if c in letters else c for c in draw.choice(FORMS[kind]))
            if kind == "card":
                word = _luhn(word)
            if kind:
                quoted = word.startswith('"')
                spans.append((kind, len(text) + quoted, len(text) + len(word) - quoted))
            text += word + draw.choice(ENDS) + " "
        found.append((text.rstrip(), spans))
    return found


def examples(spark: SparkSession, count: int = 1500, seed: int = 3) -> DataFrame:
    """The labelled table: text and spans (kind, start, end; in code points, end exclusive)."""
    return spark.createDataFrame(sentences(count, seed), "text string, spans array<struct<kind: string, start: int, end: int>>")
