"""Test corpus helpers. All text is synthetic, and the malformed samples are intentional."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ka lo mi ren tu sha ver in on est ul dra é ñu pe tion Qui Ba".split()


def words(seed, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed, n_words: int) -> str:
    return " ".join(words(seed, n_words))


def edited(text: str, seed, n_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.getrandbits(32)}"
    return " ".join(tokens)


SMALL_EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "one"),
    (None, generate_text("anonymous", 70)),
    (None, generate_text("shared", 70)),
    (None, None),
    (6, generate_text("twice", 80)),
    (6, generate_text("twice", 80)),
    (7, generate_text("same id", 60)),
    (7, generate_text("other text", 60)),
    (
        -8,
        "It's 12½ ° — ÉTÉ été İ K 東京タワー 😀 no break\x00nul <|endoftext|> we'll  \n\n  end ",
    ),
    (2**62, generate_text("shared", 70)),
    (9, "a " * 300),
    (10, "a" * 400),
    (11, "#1 | $2 <b> & *\n\n \nline\nline\r\nline\n \n#1 | $2 <b> & *"),
]

# The last text exceeds the chunk size that a task processes at a time.
EDGE_CASE_ROWS = [
    *SMALL_EDGE_CASE_ROWS,
    (12, "x" * 5000),
    (13, generate_text("long", 160_000)),
]
