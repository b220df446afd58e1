"""All keys, tokens and passwords in this file are fake test data."""

import hashlib
import random
import re
import uuid
from string import ascii_letters, ascii_lowercase, digits

import pyspark
import pytest

from docktally.llm import queries
from docktally.llm.randomness import chi_squared_tail
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose


def random_string(seed: int, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


HEX = random_string(1, "0123456789abcdef", 40)
OPAQUE = random_string(2, ascii_letters + digits, 36)
FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
TEXTS = [
    *EDGE_CASE_TEXTS,
    f'\U0001f4e6 é Token = "{HEX}" and API_KEY\':  {FAKE_ACCESS_KEY} then {HEX[:23]} {HEX[:24]}',
    f"password=short secret=token=abcdef passwd:\tnot_after_a_tab toKen:abcde apikey={FAKE_ACCESS_KEY[:-1]}",
    "paſſword=unicode_case to\u212aen=unicode_case",
    f"Send it with {OPAQUE} to https://files.example.com/v1/upload/reports/monthly/summary/{OPAQUE}/status",
    generate_prose(1, 500),
]


def reference_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_chi_squared_tail_matches_tabulated_critical_values():
    p_values = [
        chi_squared_tail(*args)
        for args in ((3.841, 1), (5.991, 2), (24.996, 15), (82.529, 63))
    ]
    assert p_values == pytest.approx([0.05] * 4, abs=0.004)


BASE62 = ascii_letters + digits
KEY_GENERATORS = {
    "bare": lambda n: random_string(n, BASE62, 32),
    "prefixed": lambda n: f"key-{random_string(n, ascii_lowercase + digits, 32)}",
    "dashed": lambda n: f"bot-{random_string(n, digits, 11)}-{random_string(-n, digits, 12)}-{random_string(n, BASE62, 24)}",
    "uuid": lambda n: str(uuid.UUID(int=random.Random(n).getrandbits(128), version=4)),
}
