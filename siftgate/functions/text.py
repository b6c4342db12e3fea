"""Whitespace trimming and case conversion."""

from string import ascii_lowercase, ascii_uppercase

# Unicode whitespace, plus the separators U+001C to U+001F. U+200B is not whitespace.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing whitespace. Spark's default `trim` removes only U+0020."""
    return f"trim(BOTH '{WHITE_SPACE}' FROM {text})"


def trim_to_null(text: str) -> str:
    """Trim a string, replacing blanks with null."""
    return f"IF({is_blank(text)}, NULL, {trim_whitespace(text)})"


def is_blank(text: str) -> str:
    """Check whether a string is empty or all whitespace. Null input returns null."""
    return f"(trim(LEADING '{WHITE_SPACE}' FROM {text}) = '')"


def ascii_upper(text: str) -> str:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
