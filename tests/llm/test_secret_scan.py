"""Secret scan against plain patterns, on texts and credentials made up for the test."""

import random
import re
import string

from ridelake.llm.secret_scan import find_secrets, scan_secrets

RANDOM = "x8Kq2ZpL0vWm3TnR7yBd"


def plain(text):
    """Spans of the known forms by the patterns as they read, on characters."""
    forms = {
        "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[1]) >= 12),
        "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
        "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16)}
    found = [(*m.span(), kind) for kind, (pattern, keeps) in forms.items() for m in pattern.finditer(text) if keeps(m)]
    return sorted(found, key=lambda s: (s[0], list(forms).index(s[2])))


def test_known_forms_match_the_plain_patterns():
    pick = random.Random(6)
    pieces = ["password", "Passwd", "SECRET", "token", "api_key", "apikey", "ſecret", '"', "'", " ", "  ", ":", "=", "AKIA", "ABCDEFGH12345678", "0123456789abcdef",
              "deadbeef", "é", "字", "short", "\n", "K7+/_.=-", "longer_value_here", "Akia"]
    for _ in range(3000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randrange(12)))
        assert [s for s in find_secrets(text) if s[2] != "novel"] == plain(text), text


def test_random_strings_are_reported_only_near_sensitive_words():
    assert find_secrets(f"the credential is {RANDOM}, keep it") == [(18, 38, "novel")]
    assert find_secrets(f"the picture is {RANDOM}, keep it") == []
    assert find_secrets("the credential is service-account-name-production-01 here") == []
    assert find_secrets(f"é bearer {RANDOM} and bearer {RANDOM}") == [(9, 29, "novel"), (41, 61, "novel")]


def test_most_random_keys_are_found():
    pick = random.Random(1)
    keys = ["".join(pick.choice(string.ascii_letters + string.digits) for _ in range(pick.randrange(20, 45))) + "7a" for _ in range(200)]
    assert sum(find_secrets(f"Use this bearer key: {k} from now on.") != [] for k in keys) >= 190


def test_long_texts_take_linear_time():
    assert find_secrets("token " * 200_000) == []
    assert len(find_secrets("token" + "secretToken1" * 100_000)) <= 1


def test_rows(spark):
    texts = [None, "", " ", f'password = "{RANDOM}"', f'password = "{RANDOM}"', "plain " * 100_000]
    df = spark.createDataFrame([(i, t, 3, "y") for i, t in enumerate(texts)], "doc_id bigint, text string, id int, spans string")
    found = [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in scan_secrets(df.union(df.where("doc_id = 3"))).collect()]
    known = [("assign", 0, 32)]
    assert sorted(found) == [(0, []), (1, []), (2, []), (3, known), (3, known), (4, known), (5, [])]
    assert scan_secrets(df.limit(0)).collect() == []
