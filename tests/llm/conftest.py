"""Documents invented for these tests: prose, odd rows, copies, junk and made-up credentials."""

import random

import pytest

WORDS = {
    "en": "the of and river stone walks quietly under morning light while seven birds carry small letters home again".split(),
    "de": "der die und fluss stein geht leise unter morgen licht während sieben vögel kleine briefe heim tragen schnell".split(),
}


def prose(rng: random.Random, n: int, lang: str = "en") -> str:
    """Lines of made-up words, so that chance repeats are rare."""
    out = []
    for _ in range(n):
        out.append(rng.choice(WORDS[lang]) + ("" if rng.random() < 0.5 else rng.choice(WORDS[lang])[:3] + str(rng.randrange(99))))
        out.append("\n" if rng.random() < 0.05 else " ")
    return "".join(out).strip()


def odd_texts(rng: random.Random) -> list:
    """Null, empty, white space of many kinds, special tokens, very long words and texts."""
    return [
        None,
        "",
        "   ",
        "\n\n \t\r\x0b\x0c",
        "a",
        "Ünï cödé spaces\x1cand\x85more  double   triple \n mixed \t end ",
        "<|endoftext|> it's we'll <|startoftext|>x <|endoftext|>",
        "é ́combining \U0001f600\U0001f600 emoji 中文字符没有空格",
        "x" * 30_000,
        "ab12" * 5000 + " " * 5000 + "tail",
        prose(rng, 6000),
        " ".join(["again and again"] * 400),
        "same line of words here\n" * 50,
    ]


@pytest.fixture(scope="session")
def texts() -> list:
    rng = random.Random(3)
    plain = [prose(rng, rng.randrange(1, 400), rng.choice(["en", "de"])) for _ in range(120)]
    copies = [plain[0], plain[0], plain[1] + " end", plain[2].replace(" ", "  "), plain[3].upper()]
    return odd_texts(rng) + plain + copies


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with ids out of order, null sources, a column that clashes with the operators' names, and a repeated row."""
    rows = [((i * 37) % 1009, t, [None, "b", "a", "é"][i % 4], i) for i, t in enumerate(texts)]
    rows.append(rows[-1])
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long").repartition(5)
