"""Secrets in damaged encodings, and plain ones against a search from every position. All credentials are made up."""

from __future__ import annotations

import hashlib
import random
from urllib.parse import quote

import pytest

from quarry.llm import secrets

ASSIGNED = "password: made-up-value-1"


@pytest.mark.parametrize("before", ["%E9", "%C3", "%F0%9F", "\\xe9", "\\ud800", "\\udc00\\ud83d"])
def test_invalid_units_do_not_hide_what_follows_them(before):
    if before.startswith("%"):
        coded = quote(ASSIGNED).replace("-", "%2D") if before == "%E9" else "".join(f"%{b:02X}" for b in ASSIGNED.encode())
    else:
        coded = "".join(f"\\x{ord(c):02x}" if before[1] == "x" else f"\\u{ord(c):04x}" for c in ASSIGNED)
    text = f"see {before}{coded}{before} there"
    found = secrets.find_secrets(text)
    assert [(kind, encoded) for kind, *_, encoded in found] == [("assign", True)]
    assert 4 + len(before) == found[0][1] and found[0][2] == 4 + len(before) + len(coded)


def _longest(text, at, kind):
    """The end of what starts at ``at`` and is written like a secret of this kind, and the length that counts; or None."""
    def run(at, allowed, most=None):
        start = at
        while at < len(text) and text[at] in allowed and (most is None or at < start + most):
            at += 1
        return at

    if kind != "assign":
        start, allowed = ("AKIA", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") if kind == "access" else ("", "0123456789abcdef")
        end = run(at + len(start), allowed) if text.startswith(start, at) else at
        return (end, end - at) if end > at + len(start) else None
    for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
        if text[at : at + len(name)].lower() == name:
            k = run(run(at + len(name), "\"'", 1), " ")
            if text[k : k + 1] in (":", "="):
                k = run(run(k + 1, " "), "\"'", 1)
                end = run(k, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")
                return (end, end - k) if end > k else None
    return None


def _plain(text):
    out = []
    for order, (kind, least) in enumerate({"assign": 8, "access": 16, "hex": 32}.items()):
        at = 0
        while at < len(text):
            found = _longest(text, at, kind)
            if found and found[1] >= least:
                out.append((at, order, kind, found[0]))
            at = found[0] if found else at + 1
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def test_report_equals_search_from_every_position(spark, workdir):
    rng = random.Random(2)
    bits = ["Password", "passwd", "api_key", "TOKEN", "secret", "AKIA", "'", '"', " ", "  ", ":", "=", "==", "é", "\n", "Z9" * 7, "0af3" * 8, "0af3" * 7, "abcdefgh", "x", "-_."]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 25))) for _ in range(400)] + [None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    got = {r.doc_id: r for r in secrets.secrets_report(spark, workdir).collect()}
    assert len(got) == len(texts) and any(r.n_assign for r in got.values()) and any(r.n_access for r in got.values())
    for k, text in enumerate(texts):
        want = _plain(text or "")
        assert (got[k].n_assign, got[k].n_access, got[k].n_hex) == tuple(sum(w[0] == kind for w in want) for kind in ("assign", "access", "hex"))
        written = ",".join(":".join(map(str, w)) for w in want)
        assert got[k].base_sha256 == hashlib.sha256(written.encode()).hexdigest(), text
