"""String cleansing: trimming for storage and normalisation for comparison."""

from string import ascii_lowercase, ascii_uppercase

_WHITESPACE_CHARS = " \t\N{NO-BREAK SPACE}"


def trimmed_sql(expr: str) -> str:
    """Build SQL that trims surrounding spaces, yielding null if empty. Case and other whitespace are preserved."""
    return f"nullif(trim({expr}), '')"


def normalised_sql(expr: str) -> str:
    """Build SQL that removes spaces and tabs from a code (e.g. a postcode) and uppercases a-z; null if empty."""
    # `translate` deletes the characters that have no replacement.
    return f"nullif(translate({expr}, '{ascii_lowercase}{_WHITESPACE_CHARS}', '{ascii_uppercase}'), '')"
