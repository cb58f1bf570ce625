"""The secret model finds formats that no pattern knows.  All credentials here are random and made up for the test."""

import random
import string

from seoframe.llm.secrets import MODEL, learn_secrets, secret_spans

WORDS = ["the", "shop", "keeps", "old", "books", "about", "history,", "maps", "and", "travel.\n", "Llibres", "raros", "4", "1998"]
PLAIN = ["10.0.3.17", "maria.puig@mail.example.com", "https://shop.example/es/12-historia-universal", "antidisestablishment", "2026-03-01"]
FORMATS = [("ghp_", string.ascii_letters + string.digits, 36), ("Bearer ", string.ascii_letters + string.digits + "-_", 40),
           ("AIza", string.ascii_letters + string.digits + "-_", 35), ("", string.ascii_uppercase + "234567", 32)]


def prose(rng, extra):
    words = rng.choices(WORDS, k=rng.randint(20, 120)) + [extra] * bool(extra) + rng.choices(WORDS, k=20)
    return " ".join(words)


def test_other_formats_are_found_and_plain_texts_left_alone(spark):
    rng = random.Random(8)
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    known = [prose(rng, f'token = "{draw("0123456789abcdef", 40)}"') for _ in range(60)]
    plain = [prose(rng, rng.choice([*PLAIN, ""])) for _ in range(700)]
    schema = "doc_id long, text string"
    field = learn_secrets(spark.createDataFrame(list(enumerate(known + plain[:500])), schema))

    hidden = [prose(rng, start + draw(letters, n)) for start, letters, n in FORMATS for _ in range(25)]
    found = secret_spans(spark.createDataFrame(list(enumerate(hidden + plain[500:])), schema), field).collect()
    by_model = {r.doc_id: [s for s in r.spans if s.kind == MODEL] for r in found}
    recall = sum(bool(by_model[i]) for i in range(len(hidden))) / len(hidden)
    false = sum(bool(by_model[i]) for i in range(len(hidden), len(found)))
    assert recall >= 0.9 and false <= 2, (recall, false)
