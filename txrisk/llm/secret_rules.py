"""Regex rules for secret detection."""

import hashlib
import re
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Rule:
    """A regex rule that flags capture ``group`` if it has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. The pattern must behave the same in Python and RE2,
    so it cannot use lookarounds or backreferences. If ``reports_name`` is set, the reported span
    begins at the start of the full match, so that it includes the secret's name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    reports_name: bool = False

    @property
    def version(self) -> str:
        """A fingerprint of the rule's fields, so that any change to the rule triggers a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """Return the start, end and reported start of each secret, as code point offsets."""
        report_group = 0 if self.reports_name else self.group
        return [
            (*match.span(self.group), match.start(report_group))
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]

    def suspects(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of matching texts, an RE2 prefilter several times faster than ``find``."""
        return pc.match_substring_regex(texts, self.pattern).to_numpy(
            zero_copy_only=False
        )


# Credential assignments, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        reports_name=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Secrets identified by their published formats: PEM keys, passwords in URLs, HTTP bearer tokens,
# JSON web tokens, and vendor-prefixed tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{16,})+"
        r"(?:\s+[A-Za-z0-9+/=]*\s*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@\[\]]{3,})@", group=1),
    Rule("bearer", r"Bearer\x20+([A-Za-z0-9._~+/-]{20,}=*)", group=1),
    Rule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    Rule(
        "vendor_token",
        r"\b(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
)

RULES = BASE_RULES + FORMAT_RULES
