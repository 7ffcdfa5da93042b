"""All personal data here is made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents
from tonelab.llm import pii

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def _luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def _digits(match):
    return re.sub("[^0-9]", "", match)


def _certain(text):
    text = text or ""
    checks = [("email", EMAIL, lambda m: True), ("ip", IP, lambda m: all(int(p) <= 255 for p in m.split("."))),
              ("card", CARD, lambda m: 12 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
              ("phone", PHONE, lambda m: 9 <= len(_digits(m)) <= 15)]
    return sorted(((m.start(), rank, kind, m.end()) for rank, (kind, pattern, good) in enumerate(checks)
                   for m in re.finditer(pattern, text) if good(m.group())))


def test_certain_kinds_match_the_plain_patterns(spark):
    pick = random.Random(11)
    parts = ["a@b.c", "x.y@z-1.org.", "@", ".", "1.2.3.4", "300.1.1.1", "0001.002.3.4", "+49 (30) 1234-567", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "é", " ", "-", "+", "7", "99", "\n", "a.b", "%", "😀", "5500005555555559"]
    texts = ODD_TEXTS + ["".join(pick.choice(parts) for _ in range(pick.randrange(1, 25))) for _ in range(400)]
    for r in pii.find_personal_data(documents(spark, texts)).collect():
        found = [(s.start, s.rank, s.kind, s.end) for s in r.pii if s.kind in pii.CERTAIN]
        assert found == _certain(texts[r.doc_id]), texts[r.doc_id]


def test_checksums_and_context_decide_on_the_other_kinds(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32 thanks", "IBAN GB83 WEST 1234 5698 7654 32 thanks", "my ssn is 123-45-6789",
             "part number 123-45-6789", "call 555-123-4567 now", "see 555-123-4567 now"]
    found = {r.doc_id: [s.kind for s in r.pii] for r in pii.find_personal_data(documents(spark, texts)).collect()}
    assert found == {0: ["iban"], 1: [], 2: ["social_id"], 3: [], 4: ["local_phone"], 5: []}


def test_secrets_need_randomness_and_context(spark):
    # Made-up keys, for the test only.
    key = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"
    texts = [f'x token = "{key}" y', f"commit {key}", "token = aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa1", "token internationalisations-and-more",
             f"API_KEY: {key.upper()}", f"the password is {key[:19]}"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.pii] for r in pii.find_personal_data(documents(spark, texts)).collect()}
    assert found == {0: [("secret", 11, 51)], 1: [], 2: [], 3: [], 4: [("secret", 9, 49)], 5: []}


def test_masking(spark):
    rows = pii.find_personal_data(documents(spark, ["é write to ann@example.org or 10.0.0.1.", None, "none"]))
    masked = {r.doc_id: r.m for r in rows.select("doc_id", pii.mask(F.col("text"), F.col("pii")).alias("m")).collect()}
    assert masked == {0: "é write to <email> or <ip>.", 1: None, 2: "none"}


def test_very_many_spans_and_empty_table(spark):
    rows = documents(spark, ["a@b.c " * 5000])
    assert pii.find_personal_data(rows).select(F.size("pii"), F.element_at("pii", -1)["end"]).first()[:] == (5000, 29999)
    assert pii.find_personal_data(rows.limit(0)).count() == 0
