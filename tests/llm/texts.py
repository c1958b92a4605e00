"""Synthetic texts and text generators for the tests."""

import random

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    " two  spaces\n\n\tand a tab \r\n",
    "It's 'quoted', isn't it?! 3.14 a1b2",
    "nul\0 and \x1c controls \x85 \xa0no-break em　wide  ",
    "ΣΟΦΟΣ. İstanbul é ́ ﬁ ≮ ß",
    "価格表 😀👩‍🔬 ﻿ \U0010ffff",
    "a \N{LOWER ONE EIGHTH BLOCK}marked word <s> <0x41>  <|endoftext|>x<|StartOfText|>",
]


def random_words(seed, count):
    """Sample `count` words from a vocabulary large enough that different seeds rarely overlap."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**7)}" for _ in range(count)]


def replace_random_words(words, seed, n_replacements):
    """Return a copy of `words` with `n_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), list(words)
    for position in rng.sample(range(len(words)), n_replacements):
        words[position] = f"x{rng.randrange(10**7)}"
    return words


def make_templated_text(seed, choices=30):
    """Build a 200-word templated text where every tenth word is one of `choices` variants."""
    rng = random.Random(seed)
    words = random_words("letter", 200)
    words[5::10] = (f"{word}-{rng.randrange(choices)}" for word in words[5::10])
    return " ".join(words)


LONG_TEXT = " ".join(random_words("long", 150_000))
