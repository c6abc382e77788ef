"""Made-up texts for the tests of the corpus operators."""

import random


def word(number):
    """A five-letter word of its own for each number below 26**5."""
    number = number * 7919 % 26**5
    return "".join(chr(97 + number // 26**k % 26) for k in range(5))


def sentences(seed, n, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(word(draw.randrange(vocabulary)) for _ in range(n))
