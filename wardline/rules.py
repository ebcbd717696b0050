"""Detection rules: window thresholds, attack patterns and severity weights."""

from dataclasses import dataclass

MEBIBYTE = 1024 * 1024

# Points each alert adds to an IP's threat score, in descending order of severity.
SEVERITY_WEIGHTS = {"critical": 20, "high": 10, "medium": 5, "low": 2}


@dataclass(frozen=True)
class WindowRule:
    """Raises an alert when a total reaches `threshold` within a window of `seconds`."""

    alert_type: str
    severity: str
    seconds: int
    threshold: int

    def __post_init__(self) -> None:
        if self.seconds < 1 or self.threshold < 1:
            raise ValueError(
                f"{self.alert_type}: window length and threshold must be positive"
            )


@dataclass(frozen=True)
class RuleFamily:
    """Raises one alert per log row whose `field` contains a match for any of `patterns`."""

    alert_type: str
    severity: str
    field: str
    patterns: tuple[str, ...]
    ignore_case: bool = False


BRUTE_FORCE = WindowRule("brute force", "high", seconds=60, threshold=5)
VOLUME = WindowRule("volume_attack", "high", seconds=10, threshold=10 * MEBIBYTE)

# Names of attack tools, as they appear in user agents.
TOOLS = RuleFamily(
    "tool_based_attack",
    "medium",
    field="user_agent",
    ignore_case=True,
    patterns=(
        "sqlmap",
        "sqlninja",
        "sqldict",
        "dirb",
        "gobuster",
        "nikto",
        "nmap.*script",
    ),
)

# SQL statements, tautologies and comments. The rules are broad: "?color=red" matches too.
SQL_INJECTION = RuleFamily(
    "SQL_INJECTION",
    "critical",
    field="request_path",
    ignore_case=True,
    patterns=(
        r"\bselect\b.*\bfrom\b",
        r"\binsert\b.*\binto\b",
        r"\bupdate\b.*\bset\b",
        r"\bdelete\b.*\bfrom\b",
        r"\bdrop\b.*\b(table|database)\b",
        r"\bcreate\b.*\b(table|database)\b",
        r"\balter\b.*\b(table|database)\b",
        r"\btruncate\b.*\btable\b",
        r"or\b.*=.*\b",
        r"and\b.*=.*\b",
        r"\b1\s*=\s*1\b",
        r"\b1\s*=\s*2\b",
        r"\btrue\b.*\b=true\b",
        r"\bfalse\b.*\b=false\b",
        r"--+",
        r"/\*.*\*/",
        r"\b#\b",
    ),
)

# Script tags and URL schemes that run code in a browser.
XSS = RuleFamily(
    "XSS_PATTERNS",
    "high",
    field="request_path",
    patterns=(
        "<script[^>]*>.*?</script>",
        "<script[^>]*>",
        "</script>",
        "javascript:",
        "vbscript:",
        "data:text/html",
    ),
)

# Parent directory sequences: plain, percent-encoded and double-encoded.
PATH_TRAVERSAL = RuleFamily(
    "PATH_TRAVERSAL",
    "high",
    field="request_path",
    patterns=(
        r"\.\./",
        r"\.\.\\",
        r"\.\.%2f",
        r"\.\.%5c",
        r"%2e%2e%2f",
        r"%2e%2e%5c",
        r"\.\.%252f",
        r"\.\.%255c",
    ),
)

PATH_FAMILIES = (SQL_INJECTION, XSS, PATH_TRAVERSAL)
FAMILIES = (TOOLS, *PATH_FAMILIES)


@dataclass(frozen=True)
class RuleSet:
    """Configuration for all three detectors; override fields with `dataclasses.replace`."""

    brute_force: WindowRule = BRUTE_FORCE
    volume: WindowRule = VOLUME
    families: tuple[RuleFamily, ...] = FAMILIES

    @property
    def severities(self) -> dict[str, str]:
        """Mapping of alert type to severity."""
        rules = (self.brute_force, self.volume, *self.families)
        return {rule.alert_type: rule.severity for rule in rules}

    def windows_only(self) -> "RuleSet":
        """Return a copy with only the window rules and no pattern families."""
        return RuleSet(self.brute_force, self.volume, families=())


DEFAULT_RULES = RuleSet()
