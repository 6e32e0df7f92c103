"""Small made-up texts for the tests, odd ones included."""

import random


def sentence(rng, words, alphabet="abcdefghij"):
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(words))


def documents(seed=1):
    """(doc_id, text) rows: copies, edited copies, shared passages, and odd texts."""
    rng = random.Random(seed)
    base = [sentence(rng, rng.randint(30, 160)) for _ in range(12)]
    passage = sentence(rng, 60)
    texts = [*base, base[0], base[0], passage, f"{base[1]} {passage}", f"{passage} {base[2]}", base[3] + " " + base[3]]
    for text in base[4:9]:
        words = text.split()
        words[rng.randrange(len(words))] = "zz"
        texts.append(" ".join(words))
    texts += [None, "", " \n\t ", "one", "One", "two words", "é" * 300, "a" * 900, "ab" * 400, "x y " * 200,
              "Ünï \U0001F600 ç\n" * 40, sentence(rng, 20000)]
    return list(enumerate(texts))


def frame(spark, rows=None):
    """The rows as a table, with one row repeated, one without an id, and columns whose names
    operators also use for their own results."""
    rows = documents() if rows is None else rows
    odd = [rows[0], (None, "no id here")] if rows else []
    return spark.createDataFrame([(i, t, 1, "x", 0.5) for i, t in rows + odd],
                                 "doc_id long, text string, id int, digest string, score double")
