"""Synthetic text generators for tests."""

import random
import string

DOCS_SCHEMA = "doc_id bigint, text string"


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. In practice, different seeds share no word sequences."""
    rng = random.Random(seed)
    lengths = (rng.randint(2, 9) for _ in range(num_words))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def replace_random_words(words: list[str], seed: int, edits: int) -> str:
    """Join `words` into a text, replacing `edits` of them with random words."""
    positions = random.Random(seed).sample(range(len(words)), edits)
    replacements = dict(zip(positions, generate_words(-seed - 10**6, edits)))
    return " ".join(
        replacements.get(position, word) for position, word in enumerate(words)
    )
