"""Regex rules for secret detection."""

from __future__ import annotations

import hashlib
import re
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. The pattern must be valid in both ``re`` and RE2.

    Matches are leftmost and non-overlapping. A match is reported if its capture ``group`` has at
    least ``least_length`` characters, and the reported span covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, so that the ledger treats an edited rule as a new one."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end offset of each secret, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.least_length
        ]


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a publicly documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:-?[\w+/=:,\s])+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"\beyJ[\w-]{8,512}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/@]{3,}@"),
    SecretRule("github_token", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{50,})"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
)

RULES = BASE_RULES + FORMAT_RULES
