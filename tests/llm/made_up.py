"""Made-up prose for the tests of the corpus operators."""

import random

WORDS = "the a of and river stone lamp cloud paper green seven walk quiet table morning window salt iron glass road".split()


def prose(seed: int, n: int) -> str:
    """Made-up prose of ``n`` words, the same for the same seed."""
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(60)) for _ in range(n))
