"""Regex rules for detecting secrets in text."""

import hashlib
import re
from dataclasses import astuple, dataclass, replace
from functools import cached_property


@dataclass(frozen=True)
class Rule:
    """Detection rule for one `kind` of secret, reporting `group` of each leftmost, non-overlapping match.

    `min_length` applies to `measured_group` if set, and to `group` otherwise.
    The pattern must behave identically in RE2, which prefilters the texts, and in Python's `re`.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    measured_group: int | None = None

    @cached_property
    def version(self) -> str:
        """Fingerprint of every field that can affect the rule's findings."""
        field_values = tuple(value for value in astuple(self) if value is not None)
        return f"{self.kind}@{hashlib.sha256(repr(field_values).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end offset of each secret, in code points."""
        length_group = (
            self.group if self.measured_group is None else self.measured_group
        )
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span(self.group)
            for match in matches
            if len(match[length_group] or "") >= self.min_length
        ]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Credentials with a publicly documented format.
SHAPED_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]|-[^-])*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    Rule(
        "service_token",
        r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{20,})",
    ),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 1, 6),
)
DEFAULT_RULES = BASE_RULES + SHAPED_RULES
# Redaction masks only the assigned value, whereas reports span the whole assignment, including the name.
REPORT_RULES = tuple(
    replace(rule, group=0, measured_group=rule.group) if rule.kind == "assign" else rule
    for rule in DEFAULT_RULES
)
