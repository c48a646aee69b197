"""Tests for secret detection rules and the ledger that prevents rescanning. All credentials are fake."""

import hashlib

import pytest

from cartilha.llm.reports import secret_findings
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents

HEX = "0123456789abcdef" * 2
PEM = "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"

EXPECTED_FINDINGS = {
    f'😀 token = "{HEX}"': [("assign", f'token = "{HEX}'), ("hex", HEX)],
    "API_KEY':'abcdefgh' apikey=short": [("assign", "API_KEY':'abcdefgh")],
    "token: secret: abcdefghij": [],
    "to\u212aen=abcdefghij token\t=abcdefghij": [],
    "AKIA" + "X" * 11 + " AKIA" + "X" * 12: [("access", "AKIA" + "X" * 12)],
    f"{HEX[1:]} {HEX.upper()} x{HEX}0x": [("hex", HEX + "0")],
    f"key:\n{PEM}.": [("private_key", PEM)],
    "ghp_" + "Z" * 36: [("github_token", "ghp_" + "Z" * 36)],
    "xoxb-made-up-token": [("slack_token", "xoxb-made-up-token")],
    "eyJmadeupone.eyJmadeuptwo.madeupthree": [
        ("web_token", "eyJmadeupone.eyJmadeuptwo.madeupthree")
    ],
    "https://user:made-up@example.com:80/": [("url_password", "made-up")],
    "word " * 400_000 + HEX: [("hex", HEX)],
    **{text: [] for text in EDGE_CASE_TEXTS},
}


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    make_documents(spark, [f"é token={HEX} password=short"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (row,) = secret_findings(spark, str(tmp_path)).collect()
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (
        1,
        0,
        1,
        "assign:2:40,hex:8:40",
    )
    assert row.base_sha256 == hashlib.sha256(b"assign:2:40,hex:8:40").hexdigest()
